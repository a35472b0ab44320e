"""Conversation repair against every possible sequence of edits; all chat turns here are made up for the tests."""

import itertools
import random
import re

from pyspark.sql import functions as F

from pitchside.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"


def all_repairs(turns):
    """(cost, edits) of every way to a well-formed conversation with up to two inserted turns in a row."""
    found = []

    def go(row, roles, cost, edits, inserted):
        if row == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if inserted < 2:
            for role in "ua":
                go(row, roles + role, cost + 2, edits + "I", inserted + 1)
        if row < len(turns):
            turn = turns[row]
            go(row + 1, roles, cost + 3, edits + "D", 0)
            if turn != "-":
                extra = turn.isupper()
                go(row + 1, roles + turn.lower(), cost + extra, edits + "K", 0)
                for role in "ua":
                    go(row + 1, roles + role, cost + 2 + extra, edits + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_finds_the_cheapest_and_first_edits():
    rng = random.Random(1)
    every = [turns for length in range(3) for turns in itertools.product("suaxSUA-", repeat=length)]
    for turns in every + [rng.choices("suaxSUA-", k=3) for _ in range(25)]:
        assert repair.cheapest_edits("".join(turns)) == all_repairs(turns), turns


def test_blocks_give_the_same_edits(monkeypatch):
    rng = random.Random(4)
    for _ in range(150):
        turns = "".join(rng.choices("suaSUA-x", k=rng.randint(5, 40)))
        monkeypatch.setattr(repair, "BLOCK", 100)
        whole = repair.cheapest_edits(turns)
        for block in (1, 3, 7):
            monkeypatch.setattr(repair, "BLOCK", block)
            assert repair.cheapest_edits(turns) == whole


def test_very_long_conversation():
    cost, edits = repair.cheapest_edits("s" + "ua" * 20000 + "-" + "uu" + "a")
    assert cost == 3 + 2 and edits.startswith("KKK") and len(edits) == 40006


def test_faults_and_messages(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 1, "user", "Hello!"), (1, 4, "assistant", "Well and you"), (1, 5, "user", " \t"),
            (2, None, None, "What?"), (2, 3, "user", None),
            (None, None, "user", "Yes? "), (None, None, "assistant", "No."),
            (3, 0, "tool", "x."), (3, 1, "assistant", "y.")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("cost", F.lit("clash")).withColumn("messages", F.lit(0))
    got = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    assert {k: tuple(v)[1:8] for k, v in got.items()} == {
        1: (2, 1, 1, 1, 1, 7, "KKDKD"), 2: (0, 1, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 4, "IKKI"), 3: (0, 0, 0, 0, 1, 2, "RK")}
    assert [tuple(m) for m in got[1].messages] == [("system", "Be kind."), ("user", "Hello!"), ("assistant", "Well and you")]
    assert [tuple(m) for m in got[None].messages] == [("user", ""), ("assistant", "No."), ("user", "Yes? "), ("assistant", "")]
    assert [tuple(m) for m in got[3].messages] == [("user", "x."), ("assistant", "y.")]


def test_report_has_every_conversation(spark):
    turns = spark.createDataFrame([(5, 0, "user", "a."), (5, 1, "assistant", "b.")], SCHEMA)
    ids = spark.createDataFrame([(5,), (6,), (6,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair.repair_report(turns, ids).collect()}
    assert len(got) == 3 and got[5].audit == "KK"
    assert tuple(got[6])[1:8] == tuple(got[None])[1:8] == (0, 0, 0, 0, 0, 0, "")
    assert got[6].repaired_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert repair.repair_report(turns.limit(0), ids.limit(0)).count() == 0


def test_conversations_survive_the_end_of_a_batch(spark):
    rows = [(c, t, "ua"[t % 2].replace("u", "user").replace("a", "assistant"), f"{t}.") for c in range(40) for t in range(c)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.conv_id: len(r.messages) for r in got} == {c: c + c % 2 for c in range(1, 40)}
