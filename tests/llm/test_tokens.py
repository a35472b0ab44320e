import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import samples
from pitchside.llm import packing, sequence_records, token_counts, tokens
from pitchside.llm.lm_scoring import vocabulary_pieces

ROWS = samples.documents()


@pytest.fixture(scope="module")
def definition():
    return tokens.tokenizer_file()


@pytest.fixture(scope="module")
def plain(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda texts: [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoder_equals_the_tokenizer_on_any_text(definition, plain):
    rng = random.Random(3)
    signs = list("ab c\n\t'’.,!1é× 　\x85日s|<>A_") + [" "] * 4
    texts = ["", None, "a  b", " a ", "it's we'll 'tis", "x<|endoftext|>y", "l'été  12,5", "日本 語"]
    texts += ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(3000)] + [r[1] for r in ROWS]
    encoder = tokens.TokenEncoder(definition)
    for _ in range(2):  # the second time from memory
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == plain(texts)


def test_records_come_back_in_order(spark, plain, tmp_path):
    rows = [*ROWS, (None, "no id", "en", "x", 1)]
    shards = sequence_records.write_records(samples.frame(spark, rows), f"{tmp_path}/records", end_id=2)
    back = sequence_records.read_records(spark, f"{tmp_path}/records", shards).orderBy("start").collect()
    want = {(doc_id, tuple(ids) + (2,)) for (doc_id, *_), ids in zip(rows, plain([r[1] for r in rows]))}
    got = [(r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in back]
    assert set(got) == want and len(got) == len(rows)
    known = [doc_id for doc_id, _ in got[1:]]
    assert got[0][0] is None and known == sorted(known)
    start = 0
    for row in back:
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]) // 4)
        start += row["n_tokens"]
    # Any shard can be read in another order through its index.
    name = shards.first()["shard"]
    mixed = [(d, tuple(ids.tolist())) for d, ids in sequence_records.read_shuffled(f"{tmp_path}/records", name, seed=1)]
    assert len(mixed) == shards.first()["records"] and set(mixed) <= want


def test_damaged_records_are_noticed():
    record = bytearray(sequence_records.frame(b"payload"))
    assert sequence_records.read_record(bytes(record), 0) == b"payload"
    for place in (0, 9, 14, len(record) - 1):
        damaged = record.copy()
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            sequence_records.read_record(bytes(damaged), 0)


def test_every_token_is_packed_once_with_little_padding(spark, plain):
    packed = packing.pack_documents(samples.frame(spark, ROWS, parts=1), end_id=1, sequence_tokens=256).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4")))
    filled = []
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        filled.append(at)
    assert max(filled) <= 256
    padded = sum(n if n & (n - 1) == 0 else 256 for n in filled)
    assert sum(filled) > 0.97 * padded
    ids = plain([r[1] for r in ROWS])
    assert sum(filled) == sum(len(i) + 1 for i in ids)
    single = {r[0]: i for r, i in zip(ROWS, ids) if [x[0] for x in ROWS].count(r[0]) == 1}
    for doc_id, want in single.items():
        assert np.concatenate([p for _, p in sorted(texts[doc_id], key=lambda p: p[0])]).tolist() == [*want, 1]


def test_column_generation_reaches_the_least_number_of_sequences():
    # Lengths 3, 4 and 5 of 12: the patterns 4x3, 3x4 and 3+4+5 fill a sequence.
    demand = np.zeros(12)
    demand[[2, 3, 4]] = [9, 9, 5]
    _, uses = packing.plan_patterns(demand)
    assert uses.sum() == pytest.approx((9 * 3 + 9 * 4 + 5 * 5) / 12, abs=1e-6)
    value, pattern = packing.price_pattern(np.array([0.1, 0.35, 0.5, 0.6]))
    assert value == pytest.approx(0.7) and pattern.tolist() == [0, 2, 0, 0]


def greedy(word, opening, inner):
    count = start = 0
    while start < len(word):
        for end in range(len(word), start, -1):
            if word[start:end] in (inner if count else opening):
                break
        else:
            if count or "" not in opening:
                return 0
            end = start
        count, start = count + 1, end
    return count


def test_automaton_equals_greedy_matching():
    rng = random.Random(1)
    some = lambda n: {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(n)}
    for _ in range(500):
        opening, inner = some(rng.randint(1, 7)), some(rng.randint(0, 7))
        examples = some(20)
        for first in (opening, opening | {""}):
            automaton = token_counts.PieceAutomaton(first, inner)
            for word in examples:
                assert automaton.count(word) == greedy(word, first, inner)


def test_words_that_only_the_bare_opening_piece_begins_are_split(spark):
    docs = spark.createDataFrame([(1, "2024"), (2, "ñandú"), (3, "été ça 7")], "doc_id int, text string")
    pieces = {p.decode() for p in vocabulary_pieces()}
    opening, inner = {p[1:] for p in pieces if p.startswith(" ")}, {p for p in pieces if not p.startswith(" ")}
    counts = {r["doc_id"]: (r["n_tokens"], r["n_unknown"]) for r in token_counts.count_tokens(docs).collect()}
    assert counts == {i: (sum(greedy(w, opening, inner) for w in text.split()), 0) for i, text in docs.collect()}
    assert counts[1] == (5, 0)


def test_token_counts_of_documents(spark):
    docs = spark.createDataFrame([(1, "Abab c\nxx"), (2, None), (3, "ab " * 5 + "ab" * 60)], "doc_id int, text string")
    counts = token_counts.count_tokens(docs, [b" ab", b"ab", b" a", b" c"]).collect()
    # Long words are split like any other.
    assert sorted(map(tuple, counts)) == [(1, 3, 4, 1), (2, 0, 0, 0), (3, 6, 65, 0)]


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], samples.SCHEMA)
    assert token_counts.count_tokens(docs).count() == packing.pack_documents(docs, end_id=1).count() == 0
    assert sequence_records.write_records(docs, f"{tmp_path}/none", end_id=2).count() == 0
