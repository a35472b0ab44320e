"""The audit of sources against a plain version of the same sums."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import samples
from pitchside.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least=3, listed=200):
    counts, docs, seen = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall((text or "").translate(samples.LOWER))
        seen[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, sources in seen.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        shares, base = {s: share(counts[lang, s]) for s in sources}, share(whole)
        for s in sources:
            far = [(-sum((shares[s][t] - shares[o][t]) ** 2 // shares[o][t] for t in kept), o.encode()) for o in sources if o != s]
            own = [(-((shares[s][t] - base[t]) ** 2 // base[t]), t.encode()) for t in kept if counts[lang, s][t] and shares[s][t] > base[t]]
            for part, items in (("pair", sorted(far)), ("term", sorted(own)[:listed])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def spread(rows):
    """The sample rows over several sources, with some of their languages and sources missing."""
    return [(i, text, None if i % 29 == 0 else lang, None if i % 17 == 0 else f"s{i * i % 5}", n)
            for i, (_, text, lang, _, n) in enumerate(rows)]


@pytest.mark.parametrize("least,listed", [(3, 200), (1, 4)])
def test_equals_plain_sums(spark, least, listed):
    rows = spread(samples.documents())
    rows += [(900, "12 34", "en", "no terms", 5), (901, "", "xx", "alone", 0), (902, None, "yy", "a", 0), (903, "once", "yy", "b", 4)]
    got = source_divergence.source_divergence(samples.frame(spark, rows), least, listed)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(rows, least, listed)


def test_many_segments_add_up(spark, monkeypatch):
    rows = spread(samples.documents(seed=8))
    monkeypatch.setattr(source_divergence, "SEGMENT_ROWS", 20)
    assert sorted(map(tuple, source_divergence.source_divergence(samples.frame(spark, rows)).collect())) == plain(rows)


def test_empty_table_and_other_columns(spark):
    docs = samples.frame(spark, [(1, "a b", "en", "x", 3)])
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0
    crowded = docs.select("*", *(F.lit("?").alias(c) for c in ("term", "n", "total", "value", "rank", "segment")))
    assert source_divergence.source_divergence(crowded, 1).count() == source_divergence.source_divergence(docs, 1).count() == 0


def test_shares_stay_exact_for_large_counts():
    import numpy as np
    counts, total = np.array([1, 7, 10**12 + 1, 123456789012345]), 123456789012346
    assert source_divergence._billionths(counts, total).tolist() == [1 + 10**9 * c // total for c in counts.tolist()]
