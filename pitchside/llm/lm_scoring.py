"""Document probabilities from a lattice of subword pieces.

A word's probability is the sum over all its segmentations into pieces.  The
pieces are those of an existing vocabulary and the whole words of the training
documents.  A whole word weighs its share of the corpus less a discount, and
the vocabulary's pieces share out what the discounts leave.  Among them the
vocabulary's own scores decide, as far as the corpus doesn't say otherwise:
they count like ``VOCABULARY_USES`` uses, to which a few rounds of expectation
and maximisation over the distinct words add those of the corpus.

There is one such model for each group of documents (each language, say), and
a document's probability is the mean over the groups, weighted by their size;
no label is needed to score a document.  The pieces in a word are looked up
once for all groups.  Words are handled in portions of so many bytes, so that
text written without spaces needs no more memory than any other.

Each document also gets the smoothed word-unigram score as a baseline.  Words
that make up at least ``FREQUENT_SHARE`` of the corpus (there can be at most
1 / share of them) are looked up in broadcast arrays; all rarer words are
joined, which no single word can skew.  The share grows with the number of
groups, so that the arrays do not; scores are the same either way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import words
from pitchside.llm.folds import fold
from pitchside.llm.lattice import PieceModel
from pitchside.llm.stored import stored
from pitchside.sources.tables import read_table

FREQUENT_SHARE = 1e-6
# With more groups than this the share grows in proportion.
FREQUENT_GROUPS = 8
ROUNDS = 3
VOCABULARY_USES = 300


def vocabulary_pieces(name: str = "piece_bpe_32k.model", folder: str | None = None) -> list[bytes]:
    """The pieces of a SentencePiece file, best first; a leading space marks those that open a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    usable.sort(key=lambda i: -model.get_score(i))
    pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in usable]
    return [p for p in pieces if b" " not in p[1:]]


def _count_words(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Distinct lower-cased words with their counts in each group's training documents and in all others (group -1)."""
    for batch in batches:
        for piece in words.slices(batch):
            found = words.find_words(piece.column("text"), fold=True)
            coded = pa.array(found.hashes()).dictionary_encode()
            codes = np.asarray(coded.indices).astype(np.int64)
            example = np.zeros(len(coded.dictionary), np.int64)
            example[codes] = np.arange(len(codes))
            group = np.asarray(pc.index_in(piece.column("group"), pa.array(names, pa.string())).fill_null(-1))[found.owners()]
            both, counts = np.unique(codes * (len(names) + 1) + group + 1, return_counts=True)
            code, group = np.divmod(both, len(names) + 1)
            yield pa.record_batch([pa.array(found.bytes_at(example[code]), pa.binary()), pa.array(group - 1), pa.array(counts)],
                                  names=["word", "group", "n"])


def _group_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, group and count of each entry of a batch's ``counts``."""
    column = batch.column("counts")
    flat = column.flatten()
    return np.asarray(pc.list_parent_indices(column)), np.asarray(flat.field("group")), np.asarray(flat.field("n"))


def _expect(batches: Iterator[pa.RecordBatch], models) -> Iterator[pa.RecordBatch]:
    uses = {}
    for batch in batches:
        row, group, _ = _group_counts(batch)
        for g in np.unique(group).tolist():
            own = batch.column("word").take(pa.array(row[group == g])).to_pylist()
            # Every word leaves the same discount to the lattice, however often it occurs.
            uses[g] = uses.get(g, 0) + models.value[g].expected_uses(own, np.ones(len(own)))
    for g, used in uses.items():
        some = np.flatnonzero(used)
        yield pa.record_batch([pa.array(np.full(len(some), g)), pa.array(some), pa.array(used[some])], names=["group", "piece", "uses"])


def fit_pieces(counted: DataFrame, models: list[PieceModel], rounds: int = ROUNDS) -> list[PieceModel]:
    """Fit each group's piece probabilities to the distinct words that it has, beginning with the given ones."""
    given = [VOCABULARY_USES * np.exp(model.log_p) for model in models]
    for _ in range(rounds):
        shared = counted.sparkSession.sparkContext.broadcast(models)
        rows = (counted.drop("n").mapInArrow(partial(_expect, models=shared), "group long, piece long, uses double")
                .groupBy("group", "piece").agg(F.sum("uses").alias("uses")).toArrow())
        group, piece, more = (np.asarray(rows.column(c)) for c in ("group", "piece", "uses"))
        fitted = []
        for g, model in enumerate(models):
            uses = given[g].copy()
            uses[piece[group == g]] += more[group == g]
            fitted.append(replace(model, log_p=np.log(uses / uses.sum())))
        models = fitted
    return models


@dataclass
class GroupModel:
    """A group's word model: discount, words and documents seen, and what the lattice shares out."""

    pieces: PieceModel
    discount: float
    tokens: int
    distinct: int
    documents: int

    def log_p(self, counts: np.ndarray, in_pieces: np.ndarray) -> np.ndarray:
        """log10 of each word's probability from its count and its log probability in vocabulary pieces.

        An unseen word and an end are counted once more than they occurred.
        """
        whole = np.maximum(counts - self.discount, 0)
        spare = np.log(self.discount * self.distinct + 1) + in_pieces
        return (np.logaddexp(np.log(np.maximum(whole, 1e-300)), spare) - np.log(self.tokens + self.documents + 2)) / np.log(10)

    def log_end(self) -> float:
        return float(np.log10((self.documents + 1) / (self.tokens + self.documents + 2)))


def _score_words(batches: Iterator[pa.RecordBatch], models) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch.column("word")
        data, offsets = words.text_buffer(items)
        keys = words.Words(data, offsets, offsets[:-1], offsets[1:], np.arange(len(items) + 1)).hashes()
        row, group, n = _group_counts(batch)
        counts = np.zeros((len(models.value), len(items)), np.int64)
        counts[group, row] = n
        in_pieces = models.value[0].pieces.log_likelihoods(items.to_pylist(), [m.pieces.log_p for m in models.value])
        log_p = _lists([m.log_p(c, p) for m, c, p in zip(models.value, counts, in_pieces)])
        yield pa.record_batch([pa.array(keys.view(np.int64)), batch.column("n"), pa.array(counts.sum(axis=0)), log_p],
                              names=["key", "n", "n_train", "log_p"])


def _lists(columns: list[np.ndarray], empty: int = 0) -> pa.ListArray:
    """A list of each row's values in all columns, and ``empty`` empty lists after them."""
    values = np.stack(columns, axis=1)
    ends = np.arange(len(values) + 1) * len(columns)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([ends, np.full(empty, ends[-1])]), pa.int32()), pa.array(values.ravel()))


def _sums(owners: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Each owner's sum; ``bincount`` alone gives whole numbers where there is nothing to add."""
    return np.bincount(owners, values, size).astype(float)


def _score_texts(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    """A row for each text with the sums over its frequent words, and one for each rarer word in it."""
    keys, known, base, log_p = frequent.value
    for batch in batches:
        for piece in words.slices(batch):
            found = words.find_words(piece.column("text"), fold=True)
            hashes, owners, size = found.hashes(), found.owners(), len(piece)
            at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            mine, at, rare = owners[hit], at[hit], np.flatnonzero(~hit)
            padded = lambda own: pa.array(np.concatenate([own, np.zeros(len(rare), own.dtype)]))
            source = pa.array(np.concatenate([np.arange(size), owners[rare]]))
            yield pa.record_batch([
                piece.column("doc_id").take(source), piece.column("row").take(source),
                # A text's own row has a key that only spreads it over the join.
                pa.array(np.concatenate([np.asarray(piece.column("row")), hashes[rare].view(np.int64)])),
                padded(np.ones(size, np.int64)), padded(found.counts()), padded(np.bincount(mine[known[at]], minlength=size)),
                padded(_sums(mine, base[at], size)), _lists([_sums(mine, v[at], size) for v in log_p], len(rare)),
            ], names=["doc_id", "row", "key", "texts", "n_words", "n_known", "base", "own_log_p"])


def score_documents(docs: DataFrame, train: Column, group: Column | None = None, pieces: list[bytes] | None = None,
                    rounds: int = ROUNDS) -> DataFrame:
    """Score documents (doc_id, text) by a piece lattice fitted to those where ``train`` is true.

    ``group`` tells training documents apart by language or the like; every
    group gets a model, and documents without one form a group of their own.
    Returns doc_id, n_tokens (words and one
    end), n_known (tokens that occur in training documents), train_tokens,
    base_score (smoothed word unigrams) and score (piece lattice), both log10
    probabilities of the whole text.  Words are lower-cased (A-Z).  A null text
    is just an end.  Repeated rows are scored alike and all returned.
    """
    spark = docs.sparkSession
    train, group = F.coalesce(train, F.lit(False)), F.coalesce(group.cast("string"), F.lit("")) if group is not None else F.lit("")
    sizes = docs.where(train).groupBy(group.alias("group")).count().orderBy(F.desc("count"), "group").collect()
    names, ends = [row["group"] for row in sizes] or [""], [row["count"] for row in sizes] or [0]
    groups = range(len(names))
    marked = docs.select("text", F.when(train, group).alias("group"))
    counted = stored(marked.mapInArrow(partial(_count_words, names=names), "word binary, group long, n long")
                     .groupBy("word", "group").agg(F.sum("n").alias("n"))
                     .groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.when(F.col("group") >= 0, F.struct("group", "n"))).alias("counts")),
                     "word-counts")
    facts = counted.agg(F.sum("n").alias("n"), F.count_if(F.size("counts") > 0).alias("distinct")).first()
    seen = {row[0]: row[1:] for row in counted.select(F.inline("counts")).groupBy("group").agg(
        F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).collect()}
    # The end is a token like the words; it is a distinct one if any document trains.
    documents = sum(ends)
    tokens, kinds = sum(row[0] for row in seen.values()) + documents, facts["distinct"] + (documents > 0)
    base_of = lambda count: np.log10((count + 0.5) / (tokens + 0.5 * (kinds + 1)))

    start = PieceModel.of(pieces or vocabulary_pieces())
    models = []
    for g, fitted in enumerate(fit_pieces(counted, [start] * len(groups), rounds)):
        total, distinct, once, twice = seen.get(g, (0, 0, 0, 0))
        models.append(GroupModel(fitted, once / (once + 2 * twice) if once and twice else 0.5, total, distinct, ends[g]))
    scored = stored(counted.mapInArrow(partial(_score_words, models=spark.sparkContext.broadcast(models)),
                                       "key long, n long, n_train long, log_p array<double>"), "word-scores")
    often = F.col("n") >= FREQUENT_SHARE * max(1, len(names) / FREQUENT_GROUPS) * (facts["n"] or 0)
    table = scored.where(often).toArrow()
    key = np.asarray(table.column("key")).view(np.uint64)
    order = np.argsort(key)
    count = np.asarray(table.column("n_train"))[order]
    log_p = np.asarray(table.column("log_p").combine_chunks().flatten()).reshape(-1, len(names))[order]
    frequent = spark.sparkContext.broadcast((key[order], count > 0, base_of(count), np.ascontiguousarray(log_p.T)))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(
        partial(_score_texts, frequent=frequent),
        f"doc_id {id_type}, row long, key long, texts long, n_words long, n_known long, base double, own_log_p array<double>")
    own = F.col("texts") == 1
    rare_base = F.log10((F.coalesce("n_train", F.lit(0)) + 0.5) / (tokens + 0.5 * (kinds + 1)))
    sums = parts.join(scored.where(~often).drop("n"), "key", "left").groupBy("doc_id", "row").agg(
        F.sum("texts").alias("texts"), F.sum("n_words").alias("n_words"),
        F.sum(F.when(own, F.col("n_known")).otherwise((F.col("n_train") > 0).cast("long"))).alias("n_known"),
        F.sum(F.when(own, F.col("base")).otherwise(rare_base)).alias("base"),
        *[F.sum(F.when(own, F.get("own_log_p", F.lit(g))).otherwise(F.get("log_p", F.lit(g)))).alias(f"p{g}") for g in groups])
    # Equal rows were summed together; give each its share back.
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("texts"))))
    weight = [float(np.log10((m.documents + 1) / (documents + len(models)))) + m.log_end() for m in models]
    ways = F.array(*[F.col(f"p{g}") / F.col("texts") + w for g, w in enumerate(weight)])
    best = F.array_max(ways)
    mixed = best + F.log10(F.aggregate(F.transform(ways, lambda x: F.pow(F.lit(10.0), x - best)), F.lit(0.0), lambda a, x: a + x))
    return each.select(
        "doc_id", (F.expr("n_words div texts") + 1).alias("n_tokens"), (F.expr("n_known div texts") + int(documents > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") / F.col("texts") + float(base_of(documents))).alias("base_score"),
        mixed.alias("score"))


def run_lm_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each document under a model that has not seen the held-out fifth."""
    scored = score_documents(read_table(spark, tables_dir, "documents"), fold(5) != 1, F.col("lang"))
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
