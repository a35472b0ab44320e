"""The corpus jobs over a small table folder, digests and held-out marks included, against plain Python."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import samples
from test_dedup import brute_kept_words, fingerprint, least_reachable
from pitchside.llm import (decontamination, language_id, lm_scoring, packing, quality_classifier, sequence_records,
                           simhash_dedup, substring_dedup, tokens)
from pitchside.session import fresh_dir

ROWS = list({r[0]: r for r in samples.documents(count=90)}.values())
ITEMS = [("b2", " ".join(samples.words(ROWS[3][1])[:12])), ("b10", "Same, same!"), ("b3", None), ("b1", ROWS[8][1])]


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_dir(spark, "tables")
    samples.frame(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(r[0], r[0] % 2) for r in ROWS], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_str(tokens.tokenizer_file())
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in ROWS}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(values):
    return zlib.crc32(np.array(values, "<u4").tobytes())


def held_out(doc_id, folds, chosen):
    return zlib.crc32(str(doc_id).encode()) % folds == chosen


def columns(df, *names):
    return sorted(map(tuple, df.select(*names).collect()))


def test_records(spark, folder, ids):
    want, start = [], 0
    for doc_id in sorted(ids):
        own = [*ids[doc_id], 2]
        want.append((doc_id, start, len(own), crc32(own)))
        start += len(own)
    assert columns(sequence_records.run_sequence_records(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == want


def test_packing(spark, folder, ids):
    pieces = packing.run_packing(spark, folder).collect()
    for doc_id, own in ids.items():
        own, at = [*own, 1], 0
        for p in sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"], p["ids_crc32"]) == (at, len(own), crc32(own[at:at + p["length"]]))
            at += p["length"]
        assert at == len(own)
    for sequence in {p["sequence_id"] for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 2048


def test_contamination(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(samples.LOWER))
    windows = {}
    for item, text in ITEMS:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(item)
    want = []
    for doc_id, text, *_ in ROWS:
        own, hit, items = words(text), set(), set()
        for width in {len(w) for w in windows}:
            for k in range(len(own) - width + 1):
                if found := windows.get(tuple(own[k:k + width])):
                    hit.update(range(k, k + width))
                    items |= found
        want.append((doc_id, len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)))
    assert sum(w[-1] for w in want) >= 3
    got = decontamination.run_decontamination(spark, folder)
    assert columns(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(want)


def test_repeated_passages(spark, folder):
    want = sorted((doc_id, n, removed, sha256(kept)) for doc_id, n, removed, kept in brute_kept_words(ROWS))
    assert columns(substring_dedup.run_substring_dedup(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == want


def test_near_duplicates(spark, folder):
    prints = {r[0]: fingerprint(r[1]) for r in ROWS}
    label = least_reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    want = sorted((doc_id, f"{p:016x}", label[doc_id]) for doc_id, p in prints.items())
    assert columns(simhash_dedup.run_simhash_dedup(spark, folder), "doc_id", "fingerprint", "component_id") == want


def test_held_out_marks_of_learned_scores(spark, folder):
    found = columns(language_id.run_language_id(spark, folder), "doc_id", "held_out", "lang_pred", "score")
    letters = {r[0]: any(c.isalpha() for c in r[1] or "") for r in ROWS}
    assert Counter((d, h) for d, h, *_ in found) == Counter((r[0], held_out(r[0], 3, 1)) for r in ROWS)
    assert all((lang == "und") != letters[d] and 0 <= score <= 1 for d, _, lang, score in found)
    found = columns(quality_classifier.run_quality_classifier(spark, folder), "doc_id", "held_out", "score", "predicted")
    assert Counter((d, h) for d, h, *_ in found) == Counter((r[0], held_out(r[0], 5, 0)) for r in ROWS)
    assert all(predicted == (score >= 0.3) and 0 <= score <= 1 for *_, score, predicted in found)
    found = columns(lm_scoring.run_lm_scoring(spark, folder), "doc_id", "held_out", "n_tokens")
    assert found == sorted((r[0], held_out(r[0], 5, 1), len(samples.words(r[1])) + 1) for r in ROWS)
