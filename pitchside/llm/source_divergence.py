"""How much the word use of each source differs from the other sources of its language.

Every source of a language gives each kept term a share in billionths,
smoothed by one.  The distance of share p from share q is (p - q)^2 / q,
rounded down, and two sources are as far apart as the sum over all kept terms.

Most terms are rare, so the count columns of the sources hold long stretches
of equal counts once the vocabulary is put in order of its counts.  Terms that
have the same count in every source are first merged into one row with their
number.  Each column is then run-length encoded, and a pair of columns is
compared once for each stretch in which both keep their count, times the
number of terms in it.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm import words
from pitchside.llm.stored import stored
from pitchside.sources.tables import read_table

# Documents of a language that a term must occur in to be kept.
LEAST_DOCUMENTS = 3
# Terms listed for each source.
LISTED_TERMS = 200
# Rows of the ordered vocabulary that one task compares at once.
SEGMENT_ROWS = 20_000
# Bytes of text whose terms are counted together before they are sent on.
COUNTED_BYTES = 2 << 20

LETTERS = np.zeros(256, bool)
LETTERS[0x80:] = True
for _first, _last in ("AZ", "az"):
    LETTERS[ord(_first):ord(_last) + 1] = True

COUNTS = "lang string, source string, term string, n long, docs long"
PAIRS = "lang string, source string, item string, value long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and the documents it is in, by language and source, for some texts at a time."""
    for batch in batches:
        for piece in words.slices(batch, limit=COUNTED_BYTES):
            found = words.find_words(piece.column("text"), LETTERS, fold=True)
            if not len(found.starts):
                continue
            owners, hashes = found.owners(), found.hashes()
            codes = {}
            group = np.array([codes.setdefault(pair, len(codes)) for pair in zip(piece.column("lang").to_pylist(), piece.column("source").to_pylist())])
            group = group[owners]
            order = np.lexsort((owners, group, hashes))
            hashes, group, owners = hashes[order], group[order], owners[order]
            other = np.ones(len(order), bool)
            other[1:] = (hashes[1:] != hashes[:-1]) | (group[1:] != group[:-1])
            fresh = other.copy()
            fresh[1:] |= owners[1:] != owners[:-1]
            first = np.flatnonzero(other)
            names = list(codes)
            yield pa.record_batch([
                pa.array([names[g][0] for g in group[first].tolist()], pa.string()),
                pa.array([names[g][1] for g in group[first].tolist()], pa.string()),
                pa.array(found.bytes_at(order[first]), pa.binary()).cast(pa.string()),
                pa.array(np.diff(np.append(first, len(order))), pa.int64()),
                pa.array(np.add.reduceat(fresh.astype(np.int64), first), pa.int64()),
            ], names=["lang", "source", "term", "n", "docs"])


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, total, counts): each kept term with its occurrences in the language and in each source that has it."""
    counted = docs.select("lang", "source", "text").mapInArrow(_count, COUNTS)
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .where(F.col("docs") >= least_documents).drop("docs"))


def _billionths(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10^9 * counts / total) by long division, three digits at a time, which stays within 64 bits."""
    share, rest = counts // total, counts % total
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + (CAST({count} + 1 AS DECIMAL(20, 0)) * 1000000000) DIV {total}")


def _runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and its value."""
    starts = np.flatnonzero(np.diff(column, prepend=column[0] - 1))
    return starts, column[starts]


def _compare(segment: pa.Table, sources: pa.Table) -> pa.Table:
    """Sum the distances between all sources of a language over one segment of its vocabulary."""
    sources = sources.sort_by("source")
    lang, names, totals = sources.column("lang")[0].as_py(), sources.column("source"), sources.column("total").to_pylist()
    values = np.zeros((len(names), len(names)), np.int64)
    if len(segment):
        counts = segment.column("counts").combine_chunks()
        bounds = np.append(0, np.cumsum(pc.list_value_length(counts).to_numpy()))
        entries = counts.flatten()
        source = pc.index_in(entries.field("source"), value_set=names.combine_chunks()).to_numpy().astype(np.int64)
        number = entries.field("n").to_numpy()
        # Rows with the same first source and count there, then the same next one, and so on, come to lie together.
        keys = np.stack([source, number], axis=1).astype(">i8").tobytes()
        order = sorted(range(len(segment)), key=lambda row: keys[16 * bounds[row]:16 * bounds[row + 1]])
        place = np.empty(len(segment), np.int64)
        place[order] = np.arange(len(segment))
        row = np.repeat(place, np.diff(bounds))
        before = np.append(0, np.cumsum(segment.column("terms").to_numpy()[order]))
        by_source = np.argsort(source, kind="stable")
        cuts = np.searchsorted(source[by_source], np.arange(len(names) + 1))
        columns = []
        for k, total in enumerate(totals):
            mine = by_source[cuts[k]:cuts[k + 1]]
            column = np.zeros(len(segment), np.int64)
            column[row[mine]] = number[mine]
            starts, run = _runs(column)
            columns.append((starts, _billionths(run + 1, total)))
        for a, (starts_a, share_a) in enumerate(columns):
            for b, (starts_b, share_b) in enumerate(columns[:a]):
                starts = np.union1d(starts_a, starts_b)
                p = share_a[np.searchsorted(starts_a, starts, "right") - 1]
                q = share_b[np.searchsorted(starts_b, starts, "right") - 1]
                terms = np.diff(before[np.append(starts, len(segment))])
                square = (p - q) ** 2
                values[a, b] = (square // q * terms).sum()
                values[b, a] = (square // p * terms).sum()
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)),
                     "value": values[a, b]})


def source_pairs(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value): the distance of each source from every other one of its language.

    ``terms`` is a stored result of ``kept_terms``; ``sources`` has each
    (lang, source) with ``total``, its occurrences of kept terms plus their number.
    """
    merged = terms.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    segments = 1 + terms.count() // SEGMENT_ROWS
    left = merged.withColumn("segment", F.pmod(F.xxhash64("counts"), F.lit(segments)))
    right = sources.select("lang", "source", "total", F.expr(f"explode(sequence(0L, {segments - 1}L)) AS segment"))
    parts = left.groupBy("lang", "segment").cogroup(right.groupBy("lang", "segment")).applyInArrow(_compare, PAIRS)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, listed_terms: int = LISTED_TERMS) -> DataFrame:
    """Compare the sources of each language, and list the terms that each uses more than its language does.

    Takes documents (text, lang, source) and returns lang, source, part, item,
    value and rank.  Part ``pair`` has a row for every other source of the
    language; part ``term`` has the ``listed_terms`` terms whose share lies
    furthest above the language's.  Nulls count as ''.  A term is a run of
    letters or non-ASCII characters with A-Z lower-cased, and counts if at
    least ``least_documents`` rows of its language have it; repeated rows are
    documents of their own.  A source without any term is compared like the
    others, and in a language without kept terms all distances are 0.  Equal
    values rank by item.  An empty table gives an empty result, and other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    terms = stored(kept_terms(docs, least_documents), "terms")
    by_lang = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_total"))
    used = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    sources = (docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(by_lang, "lang", "left")
               .select("lang", "source", F.expr("coalesce(n, 0) + coalesce(kept, 0)").alias("total"),
                       F.expr("lang_total + kept").alias("lang_total")))
    sources = stored(sources, "sources")
    pairs = source_pairs(terms, sources).withColumn("part", F.lit("pair"))

    shares = (terms.select("lang", "total", F.col("term").alias("item"), F.explode("counts").alias("c"))
              .select("lang", "item", "c.source", "c.n", F.col("total").alias("lang_n"))
              .join(sources, ["lang", "source"])
              .select("lang", "source", "item", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")))
    above = shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) DIV q").alias("value"), F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, above)]
    return (ranked[0].unionByName(ranked[1].where(F.col("rank") <= listed_terms))
            .select("lang", "source", "part", "item", "value", "rank"))


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit all documents: which sources write unlike the others of their language, and by which terms."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
