"""The pipeline's stages on small made-up documents, with columns named like those the operators use themselves."""

from collections import Counter

import corpus_pipeline
import samples
from pyspark.sql import functions as F

from pitchside.session import fresh_dir

CLASHING = ["hits", "found", "row", "score", "n_words", "n_hit", "items", "n_removed", "key", "label"]
PASSAGE = " ".join(f"common{k}" for k in range(20))
TEST_ITEM = " ".join(f"quiz{k}" for k in range(12))


def words(name, count=60):
    return " ".join(f"{name}{k}" for k in range(count))


def tables(spark, rows, labels=()):
    folder = fresh_dir(spark, "tables")
    docs = spark.createDataFrame([(i, text, "en", "x", len(text or "")) for i, text in rows], samples.SCHEMA)
    docs = docs.select("*", *[F.concat(F.lit(f"own {c} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))).alias(c) for c in CLASHING])
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, TEST_ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, label string").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), folder


def check(spark, stage, rows, expected, labels=()):
    docs, folder = tables(spark, rows, labels)
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    got = result.collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(expected)
    assert all(r[c] == f"own {c} {'-' if r['doc_id'] is None else r['doc_id']}" for r in got for c in CLASHING)
    assert stage(spark, docs.limit(0), folder).count() == 0
    return got


def test_quality_stage_drops_what_the_classifier_rejects(spark):
    good = [(i, words("word", 30 + i % 40)) for i in range(0, 200, 2)]
    bad = [(i, "# $ | " * (20 + i % 30)) for i in range(1, 200, 2)]
    rows = [*good, *bad, good[0], (None, good[1][1])]
    labels = [(i, int(i % 2 == 0), "unused") for i in range(150)]
    check(spark, corpus_pipeline.keep_good, rows, [*good, good[0], (None, good[1][1])], labels)


def test_near_duplicate_stage_keeps_the_least_id(spark):
    a, b = words("a"), words("b")
    rows = [(3, a), (2, a), (2, a), (5, b), (6, None), (7, " "), (None, a), (None, a)]
    check(spark, corpus_pipeline.keep_one_of_each_group, rows, [(2, a), (5, b), (6, None), (None, a), (None, a)])


def test_repeated_passages_are_cut_from_later_documents(spark):
    rows = [(1, f"{words('a', 5)} {PASSAGE}"), (2, f"{PASSAGE} {words('b', 5)}"), (3, PASSAGE), (4, None), (None, PASSAGE), (1, words("a", 5))]
    got = check(spark, corpus_pipeline.cut_repeated_passages, rows,
                [rows[0], (2, words("b", 5)), (4, ""), (None, PASSAGE), (1, words("a", 5))])
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_benchmark_stage_drops_whole_documents(spark):
    rows = [(1, f"x {TEST_ITEM.upper()}"), (2, words("a")), (2, words("a")), (3, None), (None, TEST_ITEM)]
    check(spark, corpus_pipeline.drop_benchmark_text, rows, [rows[1], rows[2], rows[3]])


def test_all_stages_in_a_row(spark):
    clean = [(i, words(f"w{i}x", 40)) for i in range(30)]
    rows = [*clean, (100, clean[3][1]), (101, f"{words('z', 30)} {TEST_ITEM}"), (102, f"{words('y', 30)} {clean[4][1]}"), (103, None)]
    _, folder = tables(spark, rows)
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} == {*range(30), 102, 103}
    tokens = {r["doc_id"]: r["doc_tokens"] for r in pieces}
    assert Counter({i: sum(r["length"] for r in pieces if r["doc_id"] == i) for i in tokens}) == Counter(tokens)
    # What document 102 shares with an earlier one is gone.
    assert tokens[103] == 1 and tokens[102] < 0.7 * (tokens[4] + tokens[102])
