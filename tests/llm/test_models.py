import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import samples
from pitchside.llm import boosted_trees, decontamination, language_id, lattice, lm_scoring, quality_classifier
from pitchside.llm.folds import fold
from pitchside.llm.lattice import PieceModel
from pitchside.llm.words import find_words

ROWS = samples.documents(count=300)


def rule_counts(text):
    text = text or ""
    words, seen, repeated_lines = samples.words(text), set(), 0
    for line in text.split("\n"):
        if samples.words(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = {}
    for k in range(len(words) - 7):
        windows.setdefault(tuple(words[k:k + 8]), []).append(k)
    inside = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(inside)


def test_languages_are_told_apart_on_held_out_documents(spark):
    docs = samples.frame(spark, ROWS)
    model = language_id.train_language_model(docs.where(fold(3) != 1))
    rows = language_id.identify_language(docs.where(fold(3) == 1), model).collect()
    sure = [r for r in rows if len(r["text"] or "") > 30 and r["doc_id"] < 900]
    assert len(sure) > 50 and np.mean([r["lang"] == r["lang_pred"] for r in sure]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)
    odd = spark.createDataFrame([(1, None, 0.5), (2, "12 !?", 0.5), (3, "the thing", 0.5)], "doc_id long, text string, score double")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(odd, model).collect()} == {1: "und", 2: "und", 3: "en"}
    nothing = spark.createDataFrame([], samples.SCHEMA)
    assert language_id.train_language_model(nothing) is None
    assert {r["lang_pred"] for r in language_id.identify_language(odd, None).collect()} == {"und"}


def test_temperature_makes_probabilities_honest():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4000, 3))
    chance = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
    labels = np.array([rng.choice(3, p=p) for p in chance])
    assert language_id.fit_temperature(scores * 5, labels) == pytest.approx(5, rel=0.2)


def test_trees_learn_an_interaction_and_walk_all_rows_alike():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 2] > 0.5)).astype(float)
    model = boosted_trees.train(rows[:2000], labels[:2000])
    assert np.mean((model.scores(rows[2000:]) > 0.5) == labels[2000:]) > 0.97
    assert model.scores(rows[:5]).tolist() == [model.scores(r[None])[0] for r in rows[:5]]
    assert boosted_trees.train(rows, np.ones(len(rows))).scores(rows[:1])[0] > 0.99


def test_quality_is_learned_from_labels(spark):
    rows = [(i, r[1] if i % 3 else " | ".join(samples.words(r[1])).upper(), None, None, None) for i, r in enumerate(ROWS)]
    docs = samples.frame(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, label int")
    scored = quality_classifier.score_quality(docs, quality_classifier.train_quality(docs, labels)).where("doc_id >= 200").collect()
    long = [r for r in scored if len(samples.words(r["text"])) > 10]
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in long]) > 0.95
    nothing = quality_classifier.train_quality(docs, labels.limit(0))
    assert {r["score"] for r in quality_classifier.score_quality(docs, nothing).collect()} == {0.5}


def test_benchmark_passages_are_found_and_cut(spark):
    items = [(1, "One, two three FOUR five six seven eight nine ten eleven!"), (2, "tiny item"), (10, None), (3, "..."), (2, "tiny item"), (None, "nameless here")]
    docs = [(1, "x one-two three four five six seven eight nine ten y", "a"), (2, "one two three", "a"), (3, "A Tiny\nItem. tiny item", "a"),
            (4, None, "a"), (5, "one two three four five six seven eight nine ten eleven nameless here", "a"), (5, "b", "a")]
    found = decontamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string, items string"),
                                               spark.createDataFrame(items, "item_id long, text string")).collect()
    got = Counter((r["doc_id"], r["text"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found)
    assert got == Counter([(1, "x y", 12, 10, ("1",)), (2, "one two three", 3, 0, ()), (3, "A ", 5, 4, ("2",)), (4, "", 0, 0, ()),
                           (5, "", 13, 13, ("", "1")), (5, "b", 1, 0, ())])


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 200)
    items = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(30)], "item_id long, text string")
    found = decontamination.find_contamination(items.withColumnRenamed("item_id", "doc_id"), items).collect()
    assert {(r["doc_id"], *r["items"], r["n_hit"]) for r in found} == {(i, str(i), 12) for i in range(30)}


def test_lattice_sums_over_all_segmentations():
    model = PieceModel.of([b" the", b" th", b"e", b"th", b"he", b" t", "é".encode()])
    pieces = [b" the", b" th", b"e", b"th", b"he", b" t", "é".encode(), *(bytes([b]) for b in range(256))]
    pieces = list(dict.fromkeys(pieces))
    weight = {p: 1 / (i + 10) for i, p in enumerate(pieces)}
    total = sum(weight.values())

    def chance(word):
        result = 0
        for cuts in product([False, True], repeat=len(word) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
            result += math.prod(weight.get(word[a:b], 0) / total for a, b in zip([0, *ends], ends))
        return math.log(result)

    words = [b"the", b"thethe", "thé".encode(), b"x"]
    assert model.log_likelihood(words).tolist() == pytest.approx([chance(b" " + w) for w in words])
    assert len(model.keys) == len(pieces)


def test_long_pieces_count_too():
    word = "достопримечательность"
    piece = f" {word}".encode()
    model = PieceModel.of([piece])
    assert len(model.keys) == 257
    assert model.log_likelihood([word.encode()])[0] == pytest.approx(model.log_p.max())
    assert model.expected_uses([word.encode()], np.ones(1)).max() == pytest.approx(1)


def test_long_words_are_walked_like_short_ones(monkeypatch):
    rng = np.random.default_rng(3)
    model = PieceModel.of([b" a", b"ab", b"ba", b"bab", b"aa"])
    items = [bytes(rng.choice([97, 98], n).tolist()) for n in (1, 2, 3, 700, 701, 40)]
    plain = []
    for word in items:
        ways = [0.0]
        for end in range(1, len(word) + 2):
            known = dict(zip(model.keys.tolist(), model.log_p.tolist()))
            keys = {a: int(lattice._whole([(b" " + word)[a:end]]).hashes()[0]) for a in range(max(0, end - 3), end)}
            ways.append(np.logaddexp.reduce([ways[a] + known[k] for a, k in keys.items() if k in known]))
        plain.append(ways[-1])
    uses = model.expected_uses(items, np.ones(6))
    for pieces in (0, 10**9):
        monkeypatch.setattr(lattice, "SCALAR_PIECES", pieces)
        assert model.log_likelihood(items).tolist() == pytest.approx(plain)
        assert model.expected_uses(items, np.ones(6)) == pytest.approx(uses)
    monkeypatch.setattr(lattice, "CHUNK_BYTES", 50)
    assert model.log_likelihood(items).tolist() == pytest.approx(plain)


def test_score_is_the_sum_over_all_segmentations(spark):
    rows = [(1, "ab ab ba", None), (2, "ab abab", None), (3, "ba ab bb", None), (4, None, None), (5, "ab aab éb", None)]
    given = [b" ab", b"ab", b" b", b"b"]
    pieces = list(dict.fromkeys([*given, *(bytes([b]) for b in range(256))]))
    weight = {p: 1 / (i + 10) for i, p in enumerate(pieces)}
    share = {p: w / sum(weight.values()) for p, w in weight.items()}
    seen = Counter(w for _, text, _ in rows[:4] for w in samples.words(text or ""))
    once, twice = (sum(n == k for n in seen.values()) for k in (1, 2))
    discount, total = once / (once + 2 * twice), sum(seen.values()) + 4 + 2

    def chance(word):
        data, result = b" " + word.encode(), max(seen[word] - discount, 0)
        for cuts in product([False, True], repeat=len(data) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(data)]
            result += (discount * len(seen) + 1) * math.prod(share.get(data[a:b], 0) for a, b in zip([0, *ends], ends))
        return math.log10(result / total)

    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    scored = lm_scoring.score_documents(docs, F.col("doc_id") < 5, pieces=given, rounds=0).collect()
    want = {i: sum(map(chance, samples.words(text or ""))) + math.log10(5 / total) for i, text, _ in rows}
    assert {r["doc_id"]: r["score"] for r in scored} == pytest.approx(want)


def test_document_scores(spark):
    train = fold(5) != 1
    rows = [*ROWS, (None, "no id", "en", "x", 1)]
    scored = lm_scoring.score_documents(samples.frame(spark, rows), train, F.col("lang")).collect()
    tokens = lambda text: [*samples.words((text or "").translate(samples.LOWER)), "\n"]
    counts = Counter(t for i, text, *_ in rows if zlib.crc32(str("" if i is None else i).encode()) % 5 != 1 for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    base = lambda text: sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens(text))
    key = lambda doc_id, n, known, score: (-9 if doc_id is None else doc_id, n, known, round(score, 4))
    assert sorted(key(r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"]) for r in scored) == sorted(
        key(i, len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), base(text)) for i, text, *_ in rows)
    assert {r["train_tokens"] for r in scored} == {total}
    held_out = [r for r in scored if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 1 and (r["doc_id"] or 0) < 900]
    assert all(r["score"] < 0 for r in scored)
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_every_language_has_a_model_however_many_there_are(spark):
    # Twelve made-up languages; the last has a tenth of the documents of each other one.
    rows = [(1000 * g + i, " ".join(f"l{g}w{(i + k) % 40}" for k in range(20)), f"l{g}", "x", 1) for g in range(12) for i in range(4 if g == 11 else 40)]
    rows += [(-1, " ".join(f"l11w{k}" for k in range(20)), "l11", "x", 1)]
    scored = lm_scoring.score_documents(samples.frame(spark, rows), F.col("doc_id") >= 0, F.col("lang")).where("doc_id = -1").first()
    # Among its own language's 80 training words each of these has about one in 25; among all 8,880 one in 2,200.
    assert scored["score"] / scored["n_tokens"] > -1.8
