import hashlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
import samples
from pitchside.llm import components, simhash_dedup, substring_dedup

ROWS = samples.documents()


def brute_kept_words(rows, window=13):
    least = {}
    for doc_id, text, *_ in rows:
        words = samples.words(text)
        for k in range(len(words) - window + 1) if doc_id is not None else ():
            key = tuple(words[k:k + window])
            least[key] = min(least.get(key, doc_id), doc_id)
    result = []
    for doc_id, text, *_ in rows:
        words = samples.words(text)
        gone = [False] * len(words)
        for k in range(len(words) - window + 1) if doc_id is not None else ():
            if least[tuple(words[k:k + window])] < doc_id:
                gone[k:k + window] = [True] * window
        result.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return result


def test_repeated_passages_are_cut_from_later_documents(spark):
    rows = [*ROWS, (None, ROWS[0][1], "en", "x", 1)]
    left = substring_dedup.remove_repeats(samples.frame(spark, rows))
    got = [(r["doc_id"], r["n_words"], r["n_removed"], " ".join(samples.words(r["text"]))) for r in left.collect()]
    assert Counter(got) == Counter(brute_kept_words(rows))
    assert sum(r[2] for r in got) > 300


def test_untouched_texts_keep_their_white_space_and_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, " a\n b ", 7, "own"), (2, None, 8, "own")], "doc_id long, text string, n_words int, source string")
    assert sorted(map(tuple, substring_dedup.remove_repeats(docs).select("doc_id", "text", "source", "n_words").collect())) == [
        (1, " a\n b ", "own", 2), (2, "", "own", 0)]


def test_a_passage_of_exactly_the_window_is_found_at_any_alignment(spark):
    passage = " ".join(f"w{k}" for k in range(13))
    rows = [(i, " ".join(f"a{i}x{k}" for k in range(i)) + " " + passage, "en", "x", 1) for i in range(15)]
    left = substring_dedup.remove_repeats(samples.frame(spark, rows)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in left} == {i: 13 if i else 0 for i in range(15)}


def test_an_even_window_is_refused(spark):
    with pytest.raises(ValueError):
        substring_dedup.remove_repeats(samples.frame(spark, ROWS), window=12)


def fingerprint(text):
    words = samples.words((text or "").translate(samples.LOWER))
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(nodes, near):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and near(a, b):
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_all_pairs(spark):
    got = simhash_dedup.near_duplicates(samples.frame(spark, ROWS)).collect()
    prints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in ROWS]
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64) for r in got) == Counter(prints)
    label = least_reachable(sorted({p for _, p in prints}), lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for doc_id, p in prints:
        least[label[p]] = min(least.get(label[p], doc_id), doc_id)
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == Counter((doc_id, least[label[p]]) for doc_id, p in prints)


def test_thresholds_find_every_close_pair_for_any_parts():
    rng = np.random.default_rng(1)
    correlation = np.abs(rng.normal(size=(64, 64)))
    for number in (1, 2, 3):
        parts = simhash_dedup.correlated_parts(correlation, number)
        assert sorted(sum(parts, [])) == list(range(64))
        sample = rng.integers(0, 2**63, 500, dtype=np.uint64)
        _, thresholds = simhash_dedup.allocate_thresholds(parts, 2, sample, np.full(64, 0.5), 10**6)
        assert sum(thresholds) == 2 - number + 1
        for _ in range(300):
            flipped = set(rng.choice(64, 2, replace=False).tolist())
            assert any(len(flipped & set(part)) <= t for part, t in zip(parts, thresholds))


def test_agreeing_pairs_are_counted_over_all_fingerprints(spark):
    # More fingerprints than a sample would hold; two of them agree on the high bits, all on the low ones.
    prints = spark.range(1, 30_001).select(F.shiftleft("id", 20).alias("fingerprint")).union(spark.createDataFrame([((7 << 20) + 1,)], "f long"))
    got = simhash_dedup.agreeing_pairs(prints, [list(range(20, 64)), list(range(1, 20))], 30_001)
    assert got.tolist() == pytest.approx([2 / (30_001 * 30_000), 1.0], rel=1e-12)


def test_large_groups_are_looked_up_by_flipping_bits(monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 5, dtype=np.uint64)
    prints = np.unique(np.concatenate([base ^ np.uint64(1 << int(b)) for b in rng.integers(0, 60, 40)]))
    pairs = lambda found: {frozenset(p) for p in zip(*(x.tolist() for x in found))}
    assert pairs(simhash_dedup._flipped_pairs(prints, 2)) == pairs(simhash_dedup.close_pairs(prints, np.zeros(len(prints)), 2)) != set()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, k) for k in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(51)}, **{k: 100 for k in range(100, 140)}, 300: 300, 301: 300}


def test_different_texts_that_share_an_id_all_stay(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(1, text("a")), (1, text("b")), (1, text("b")), (2, text("a")), (2, text("c")), (3, text("c")), (None, text("a"))]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows], samples.SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert Counter((r["doc_id"], r["text"][0]) for r in kept.collect()) == Counter([(1, "a"), (1, "b"), (2, "c"), (None, "a")])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], samples.SCHEMA)
    assert simhash_dedup.near_duplicates(docs).count() == 0
    assert substring_dedup.remove_repeats(docs).count() == 0
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
