"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority vote of its shingles'
hashes, so near copies differ in few bits.  Fingerprints within ``max_bits``
are found by the generalised pigeonhole principle: the bits are dealt into m
parts with thresholds that add up to max_bits - m + 1, and any close pair is
within the threshold of at least one part.  Bits that go up and down together
share a part, and the thresholds are the ones with the least work, by how many
pairs of all fingerprints agree on each part.  Every candidate is verified on all 64 bits.

Documents with equal fingerprints collapse before anything is compared, and a
bucket reports a spanning set of links instead of all its pairs, so groups of
thousands of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import words
from pitchside.llm.components import connected_components
from pitchside.llm.stored import stored
from pitchside.sources.tables import read_table

BITS = 64
HASH_SEED = 42
# Beyond this many fingerprints a bucket looks neighbours up by flipping bits, which is linear in its size.
FLIP_ROWS = 50_000


def _shingle_hashes(found: words.Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``width`` space-joined words (a shorter text is one run), and each text's first run."""
    lengths = found.ends - found.starts
    starts = np.cumsum(lengths + 1) - (lengths + 1)
    # The words again, each followed by one space.
    joined = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
    within = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))
    source = np.repeat(found.starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))
    joined[within] = found.data[source]
    counts = found.counts()
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(found.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    last = np.minimum(first + width, np.repeat(found.bounds[1:], runs)) - 1
    buffer, digest = joined.tobytes(), xxhash.xxh64_intdigest
    values = (digest(buffer[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), (starts[last] + lengths[last]).tolist()))
    return np.fromiter(values, np.uint64, int(bounds[-1])), bounds


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in words.slices(batch):
            hashes, bounds = _shingle_hashes(words.find_words(piece.column("text"), fold=True), width)
            runs = np.diff(bounds)
            prints = np.zeros(len(piece), np.uint64)
            filled = np.flatnonzero(runs)
            if len(filled):
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                votes = np.add.reduceat(bits, bounds[filled], axis=0, dtype=np.int64)
                ones = (2 * votes > runs[filled, None]).astype(np.uint8)
                prints[filled] = np.packbits(ones, axis=1, bitorder="little").view(np.uint64).ravel()
            yield pa.record_batch([piece.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and the 64-bit fingerprint (as a signed long) of each lower-cased text; zero for a text without words."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_fingerprints, width=shingle_words), "doc_id long, fingerprint long")


def _bit_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((BITS, BITS))
    for batch in batches:
        bits = np.unpackbits(np.asarray(batch.column("fingerprint")).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.astype(np.float32).T @ bits.astype(np.float32)
    row, column = np.divmod(np.arange(BITS * BITS), BITS)
    yield pa.record_batch([pa.array(row), pa.array(column), pa.array(total.ravel())], names=["i", "j", "n"])


def bit_correlation(prints: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """How often each bit is set, the absolute correlation of each two bits over all fingerprints, and their number."""
    sums = prints.select("fingerprint").mapInArrow(_bit_sums, "i long, j long, n double").groupBy("i", "j").agg(F.sum("n").alias("n"))
    together = np.zeros((BITS, BITS))
    for i, j, n in sums.collect():
        together[i, j] = n
    count = prints.count()
    share = np.diag(together) / max(count, 1)
    covariance = together / max(count, 1) - np.outer(share, share)
    spread = np.sqrt(np.clip(share * (1 - share), 1e-12, None))
    return share, np.abs(covariance / np.outer(spread, spread)), count


def correlated_parts(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of equal size, each time adding the bit that follows a part's bits most."""
    free, dealt = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        part = [max(free, key=lambda b: (correlation[b, sorted(free)].sum(), -b))]
        free.remove(part[0])
        while len(part) < size:
            best = max(free, key=lambda b: (correlation[b, part].sum(), -b))
            part.append(best)
            free.remove(best)
        dealt.append(sorted(part))
    return dealt


def _mask(bits) -> int:
    return sum(1 << int(b) for b in bits)


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _flips(part: list[int], threshold: int) -> list[int]:
    """The masks that change up to ``threshold`` bits of a part; none for a part that is not probed."""
    return [_mask(c) for k in range(threshold + 1) for c in combinations(part, k)]


def agreeing_pairs(prints: DataFrame, parts: list[list[int]], count: int) -> np.ndarray:
    """For each part, the share of the pairs of all ``count`` fingerprints that have equal bits there."""
    values = F.array(*[F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(_mask(part)))).alias("value"))
                       for k, part in enumerate(parts)])
    sizes = prints.select(F.inline(values)).groupBy("part", "value").agg(F.count("*").cast("double").alias("n"))
    agreeing = np.zeros(len(parts))
    for part, pairs in sizes.groupBy("part").agg(F.sum(F.col("n") * (F.col("n") - 1))).collect():
        agreeing[part] = pairs / max(count * (count - 1), 1)
    return agreeing


def allocate_thresholds(parts: list[list[int]], max_bits: int, agreeing: Sequence[float], share: np.ndarray, count: int) -> tuple[float, list[int]]:
    """Thresholds from -1 (not probed) up that add up to max_bits - parts + 1, with the least estimated work.

    ``agreeing`` has the share of pairs that agree on each part.
    """
    def work(part: list[int], threshold: int, seen: float) -> float:
        flips = _flips(part, threshold)
        if not flips:
            return 0.0
        chance = float(np.prod(share[part] ** 2 + (1 - share[part]) ** 2))
        return count * len(flips) + len(flips) * max(seen, chance) * count * count / 2
    best = {0: (0.0, [])}
    for part, seen in zip(parts, agreeing):
        further: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for threshold in range(-1, max_bits - used + 1):
                option = (cost + work(part, threshold, float(seen)), [*chosen, threshold])
                key = used + threshold + 1
                further[key] = min(further.get(key, option), option)
        best = further
    return best[max_bits + 1]


def close_pairs(prints: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs within one group that differ in at most ``max_bits`` bits; ``groups`` is sorted."""
    left, right = [], []
    places = np.arange(len(prints))
    for gap in range(1, len(prints)):
        places = places[:np.searchsorted(places, len(prints) - gap)]
        places = places[groups[places] == groups[places + gap]]
        if not len(places):
            break
        near = places[np.bitwise_count(prints[places] ^ prints[places + gap]) <= max_bits]
        left.append(near)
        right.append(near + gap)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def _flipped_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for one large group, by looking up every fingerprint within reach."""
    order = np.argsort(prints)
    ranked, left, right = prints[order], [], []
    for mask in _flips(list(range(BITS)), max_bits)[1:]:
        wanted = prints ^ np.uint64(mask)
        at = np.minimum(np.searchsorted(ranked, wanted), len(ranked) - 1)
        hit = np.flatnonzero(ranked[at] == wanted)
        left.append(hit)
        right.append(order[at[hit]])
    return np.concatenate(left), np.concatenate(right)


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least place that each of ``size`` places reaches over the pairs."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[left], root[right])
        fresh = root.copy()
        np.minimum.at(fresh, root[left], least)
        np.minimum.at(fresh, root[right], least)
        while not np.array_equal(fresh, fresh[fresh]):
            fresh = fresh[fresh]
        if np.array_equal(fresh, root):
            return root
        root = fresh


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("members")
        sizes = np.diff(np.asarray(members.offsets))
        flat = members.flatten()
        prints, nodes = np.asarray(flat.field("fingerprint")).view(np.uint64), np.asarray(flat.field("node"))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        groups = np.repeat(np.arange(len(sizes)), sizes)
        small = sizes[groups] <= FLIP_ROWS
        places = np.flatnonzero(small)
        a, b = close_pairs(prints[places], groups[places], max_bits)
        left, right = [places[a]], [places[b]]
        for g in np.flatnonzero(sizes > FLIP_ROWS):
            a, b = _flipped_pairs(prints[bounds[g]:bounds[g + 1]], max_bits)
            left.append(a + bounds[g])
            right.append(b + bounds[g])
        root = _roots(len(prints), np.concatenate(left), np.concatenate(right))
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.record_batch([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of each document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the least doc_id that a document reaches over
    links, itself included.  Null and wordless texts have fingerprint zero and
    link like any other.  A row without doc_id links nothing; its component_id
    is that of equal fingerprints, if there are any, else null.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    share, correlation, count = bit_correlation(nodes)
    dealt = [correlated_parts(correlation, number) for number in range(1, max_bits + 2)]
    agreeing = iter(agreeing_pairs(nodes, [part for parts in dealt for part in parts], count))
    options = [(*allocate_thresholds(parts, max_bits, [next(agreeing) for _ in parts], share, max(count, 1)), parts) for parts in dealt]
    _, thresholds, parts = min(options, key=lambda option: option[0])

    probes = F.array(*[
        F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(_mask(part))))
                 .bitwiseXOR(F.lit(_signed(flip))).alias("value"))
        for k, (part, threshold) in enumerate(zip(parts, thresholds)) for flip in _flips(part, threshold)])
    buckets = (nodes.select("fingerprint", "node", F.explode(probes).alias("probe"))
               .groupBy("probe").agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
               .where(F.size("members") > 1).select("members"))
    links = buckets.mapInArrow(partial(_links, max_bits=max_bits), "a long, b long")
    components = connected_components(links)
    classes = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def run_simhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of each document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
