"""Hand-worked edge cases and properties, on small rows built here (all values are made up for the tests)."""

import math
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pitchside.functions import geo as geo_fn
from pitchside.functions.nested import append_if_absent, literal_scalar, literal_true_keys
from pitchside.functions.numeric import percent_of
from pitchside.functions.text import strip_tokens, term_counts, word_tokens
from pitchside.operators import geo, profile, recommend, sampling, sentiment, stats, text
from pitchside.operators.dedup import earliest_per_key, latest_per_key, one_per_key
from pitchside.plans.directory import clean_businesses

VENUES = [(0, "West Field", 0.0, 0.0), (1, "East Field", 0.0, 0.02), (2, "Far Field", 40.0, 100.0)]


def venues_df(spark, rows=VENUES):
    return spark.createDataFrame(rows, "venue_ord int, venue string, latitude double, longitude double")


def test_haversine_and_cosine_law_reference_values(spark):
    row = spark.range(1).select(geo_fn.haversine(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("mi"),
                                geo_fn.cosine_law(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("km")).first()
    assert round(row["mi"], 6) == 69.094094
    assert round(row["km"], 6) == 111.194927


def test_nearest_venue_limit_tie_and_missing_coordinates(spark):
    # The place at longitude 0.01 is exactly halfway between the two venues 0.02 degrees apart.
    limit = 2 * 3958.8 * math.asin(math.sin(math.radians(0.005)))
    places = spark.createDataFrame([(1, 0.0, 0.01), (2, None, 0.0), (3, 10.0, 10.0), (4, 0.0, -0.001)],
                                   "seq long, latitude double, longitude double")
    out = {r["seq"]: r for r in geo.nearest_venue(places, venues_df(spark), max_distance=limit + 1e-9).collect()}
    assert set(out) == {1, 4}
    assert out[1]["nearest_venue"] == "East Field"  # equal distances go to the later venue
    assert out[4]["nearest_venue"] == "West Field"


def _brute_force_nearest(points, venues, limit):
    best = {}
    for seq, lat, lon in points:
        cands = []
        for ord_, name, vlat, vlon in venues:
            p1, p2 = math.radians(lat), math.radians(vlat)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(vlon - lon) / 2) ** 2
            d = 2 * 3958.8 * math.asin(math.sqrt(min(h, 1.0)))
            if d <= limit:
                cands.append((d, -ord_, name))
        if cands:
            best[seq] = min(cands)[2]
    return best


def test_grid_nearest_venue_equals_brute_force_everywhere(spark):
    rng = random.Random(7)
    venues = [(i, f"v{i}", rng.uniform(-89.9, 89.9), rng.uniform(-180, 180)) for i in range(40)]
    venues += [(40, "pole", 89.95, 0.0), (41, "dateline", 10.0, 179.99), (42, "dateline-w", 10.0, -179.99)]
    points = []
    for seq in range(3000):
        v = venues[rng.randrange(len(venues))]
        points.append((seq, max(-90.0, min(90.0, v[2] + rng.uniform(-0.5, 0.5))),
                       ((v[3] + rng.uniform(-0.6, 0.6) + 180) % 360) - 180))
    df = spark.createDataFrame(points, "seq long, latitude double, longitude double")
    got = {r["seq"]: r["nearest_venue"] for r in geo.nearest_venue(df, venues_df(spark, venues), 20.0).collect()}
    assert got == _brute_force_nearest(points, venues, 20.0)


def test_bounding_box_keeps_every_point_in_the_circle():
    rng = random.Random(3)
    for _ in range(200):
        lat, lon = rng.uniform(-89, 89), rng.uniform(-180, 180)
        lat_min, lat_max, ranges = geo_fn.bounding_box(lat, lon, 5.0, geo_fn.EARTH_RADIUS_KM)
        for _ in range(50):
            plat = lat + rng.uniform(-0.05, 0.05)
            plon = ((lon + rng.uniform(-0.1, 0.1) + 180) % 360) - 180
            p1, p2 = math.radians(lat), math.radians(plat)
            x = math.cos(p1) * math.cos(p2) * math.cos(math.radians(plon - lon)) + math.sin(p1) * math.sin(p2)
            if 6371 * math.acos(max(-1, min(1, x))) <= 5.0:
                assert lat_min - 1e-9 <= plat <= lat_max + 1e-9
                assert any(lo - 1e-9 <= plon <= hi + 1e-9 for lo, hi in ranges)


def test_search_boundaries_and_category_matching(spark):
    sites = spark.createDataFrame([
        ("a", "Restaurant", "$", "West Field", 5.0, 4.0, 3.0, 0.0, 0.0),
        ("b", "Mexican restaurant, Bar", "$", "West Field", 1.0, 3.0, 3.5, 0.0, 0.0),
        ("c", "Hotel", "$", "West Field", 1.0, 5.0, 4.9, 0.0, 0.0),
    ], "gmap_id string, category string, price string, nearest_venue string, distance_miles double, "
       "avg_rating double, predicted_rating double, latitude double, longitude double")
    strict = recommend.recommend_by_venue(sites, "West Field", "Restaurant", "$", 5.0)
    assert [r["gmap_id"] for r in strict.collect()] == ["b"]  # a is exactly at the limit: out
    no_filters = recommend.recommend_by_venue(sites, "", None, "", None)
    assert [r["gmap_id"] for r in no_filters.orderBy("rank").collect()] == ["c", "b", "a"]
    exact = recommend.recommend_by_radius(sites, 0.0, 0.0, "Restaurant", "$", 5.0)
    assert [r["gmap_id"] for r in exact.collect()] == ["a"]


def test_python_literal_attributes(spark):
    df = spark.createDataFrame([("u'casual'", "{'a': True, 'b': False, 'c': None}"), ("'casual'", "{}"),
                                ("casual", None), ("None", "{u'menu': True}"), (None, "None")], "s string, d string")
    rows = df.select(literal_scalar("s").alias("s"), literal_true_keys("d").alias("k")).collect()
    assert [r["s"] for r in rows] == ["casual", "casual", "casual", None, None]
    assert [r["k"] for r in rows] == [["a"], [], None, ["menu"], None]


def test_append_if_absent(spark):
    df = spark.createDataFrame([(["a"], "b"), (["a"], "a"), ([], "b"), (None, "b"), (["a"], None)],
                               "arr array<string>, v string")
    assert [r[0] for r in df.select(append_if_absent("arr", "v")).collect()] == [["a", "b"], ["a"], ["b"], None, ["a"]]


def test_state_filter_runs_before_latest_row(spark):
    biz = spark.createDataFrame([("x", "PA", 1, None), ("x", "AZ", 2, None), ("y", None, 3, None)],
                                "business_id string, state string, seq long, attributes map<string,string>")
    for c in ["name", "address", "city", "postal_code", "categories"]:
        biz = biz.withColumn(c, F.lit("t"))
    for c in ["latitude", "longitude", "stars"]:
        biz = biz.withColumn(c, F.lit(1.0))
    biz = biz.withColumn("review_count", F.lit(1).cast("long"))
    fixes = spark.createDataFrame([("y", " tx ", "2020-01-01 00:00:00"), ("y", "zz", "2019-01-01 00:00:00")],
                                  "business_id string, state string, noted_at string")
    out = {r["business_id"]: r["state"] for r in clean_businesses(biz, fixes).collect()}
    assert out == {"x": "PA", "y": "TX"}


def test_dedup_helpers(spark):
    df = spark.createDataFrame([("k", None, "n"), ("k", "2019-01-01", "a"), ("k", "2020-01-01", "b")],
                               "key string, date string, v string")
    assert earliest_per_key(df, ["key"], "date").first()["v"] == "n"
    seq = spark.createDataFrame([("k", 1, "old"), ("k", 2, "new")], "key string, seq long, v string")
    assert latest_per_key(seq, ["key"], "seq").first()["v"] == "new"
    copies = spark.createDataFrame([("k", 1), ("k", 1), ("k", 0)], "key string, v long")
    assert one_per_key(copies, ["key"]).collect() == [Row(key="k", v=0)]
    assert one_per_key(one_per_key(copies, ["key"]), ["key"]).collect() == one_per_key(copies, ["key"]).collect()


def test_duplicate_profile_reference_case(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x"), (2, "x")], "a int, b string")
    out = {r["column_name"]: (r["dup_cells"], r["dup_pct"]) for r in profile.duplicate_profile(df).collect()}
    assert out == {"a": (1, 25.0), "b": (0, 0.0)}


def test_rating_percentages_round_half_even(spark):
    counts = [85923, 51825, 144194, 318436, 1049622]
    rows = [("s", i + 1) for i, n in enumerate(counts) for _ in range(n)]
    df = spark.createDataFrame(rows, "state string, rating int")
    got = [r["pct"] for r in stats.value_distribution(df, "state", "rating").orderBy("rating").collect()]
    assert got == [5.21, 3.14, 8.74, 19.3, 63.61]


def test_tokenizers(spark):
    df = spark.createDataFrame([("Don't stop, café 😀 x_y",)], "text string")
    row = df.select(word_tokens("text").alias("w"), strip_tokens("text").alias("s")).first()
    assert row["w"] == ["don", "t", "stop", "café", "x_y"]
    assert row["s"] == ["dont", "stop", "café", "x_y"]


def test_adjacent_pairs_never_span_documents(spark):
    docs = spark.createDataFrame([(["a", "b", "a"],), (["b"],), ([],)], "t array<string>")
    got = {(r["first_word"], r["second_word"]): r["n"] for r in text.pair_counts(docs, F.col("t")).collect()}
    assert got == {("a", "b"): 1, ("b", "a"): 1}


def test_term_counts_and_cooccurrence_weight(spark):
    docs = spark.createDataFrame([(["pizza", "pizza", "beer"],)], "t array<string>")
    counted = term_counts(docs, F.col("t"))
    assert counted.first()["terms"] == [Row(term="beer", tf=1), Row(term="pizza", tf=2)]
    top = text.top_cooccurrences(counted, "terms", k=5).collect()
    assert [(r["word_a"], r["word_b"], r["weight"]) for r in top] == [("beer", "pizza", 2)]


def test_pruned_cooccurrence_equals_brute_force(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(60)]
    docs = [[rng.choice(vocab[: rng.randint(2, 60)]) for _ in range(rng.randint(0, 25))] for _ in range(300)]
    weights = {}
    for d in docs:
        tf = {}
        for w in d:
            tf[w] = tf.get(w, 0) + 1
        for a in tf:
            for b in tf:
                if a < b:
                    weights[(a, b)] = weights.get((a, b), 0) + tf[a] * tf[b]
    want = sorted(weights.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    df = term_counts(spark.createDataFrame([(d,) for d in docs], "t array<string>"), F.col("t"))
    got = [((r["word_a"], r["word_b"]), r["weight"]) for r in text.top_cooccurrences(df, "terms", 5, 3).collect()]
    assert got == want


def test_sentiment_scores_and_bins(spark):
    lex = spark.createDataFrame([("good", 0.5, 2.0), ("bad", -0.5, -2.0)], "term string, polarity double, valence double")
    docs = spark.createDataFrame([("s", "good"), ("s", "nothing here"), ("s", "bad"), ("s", "not good"), ("s", "  "),
                                  ("s", None)], "state string, text string")
    pol = [r["polarity"] for r in sentiment.polarity(docs, lex).collect()]
    assert pol == [0.5, 0.0, -0.5, -0.25, None, None]
    comp = [r["compound"] for r in sentiment.compound(docs, lex).collect()]
    assert comp[0] == pytest.approx(2 / math.sqrt(4 + 15)) and comp[1] == 0.0
    three = spark.createDataFrame([("s", 0.5), ("s", 0.0), ("s", -0.5)], "state string, polarity double")
    shares = {r["label"]: r["share"] for r in sentiment.sentiment_distribution(three).collect()}
    assert shares == {"positive": pytest.approx(1 / 3), "neutral": pytest.approx(1 / 3), "negative": pytest.approx(1 / 3)}
    polar = sentiment.polar_shares(three).first()
    assert (polar["positive_share"], polar["negative_share"]) == (0.5, 0.5)
    b = sentiment.binned(three.withColumnRenamed("polarity", "compound")).first()
    assert (b["positive"], b["negative"]) == (1, 2)


def test_sample_is_exact_repeatable_and_partitioning_free(spark):
    df = spark.createDataFrame([(i % 37, f"t{i}") for i in range(500)], "a long, b string")
    one = sorted(sampling.sample_n(df, 20, 1).collect())
    again = sorted(sampling.sample_n(df.repartition(7), 20, 1).collect())
    assert len(one) == 20 and one == again
    assert len(sampling.sample_n(df.limit(5), 20, 1).collect()) == 5


def test_exact_quantiles_match_interpolated_quantiles(spark):
    rng = random.Random(5)
    rows = [("g", rng.gauss(0, 1)) for _ in range(2001)] + [("h", float(v)) for v in (1, 2, 3, 4)]
    rows += [("one", 7.5)] * 3 + [("one", None)] + [(None, float(v // 40)) for v in range(100)]
    got = {r["g"]: (r["q0"], r["q1"]) for r in stats.exact_quantiles(
        spark.createDataFrame(rows, "g string, v double"), "g", "v", [0.5, 0.9]).collect()}

    def q(vals, p):
        vals = sorted(vals)
        pos = (len(vals) - 1) * p
        lo = math.floor(pos)
        return vals[lo] + (vals[min(lo + 1, len(vals) - 1)] - vals[lo]) * (pos - lo)
    for g in ("g", "h", "one", None):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g][0] == pytest.approx(q(vals, 0.5)) and got[g][1] == pytest.approx(q(vals, 0.9))


FORBIDDEN_PLAN_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(__import__("oracle").discover()))
def test_plans_stay_in_the_jvm_without_pairing_joins(spark, small_dir, name):
    import oracle
    run, _ = oracle.discover()[name]
    plan = run(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


def test_times_do_not_depend_on_the_session_time_zone(spark, small_dir):
    import oracle
    from pitchside.functions.time import parse_wall_time
    from pitchside.plans import place_reviews
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2018-03-11 02:30:00",), ("2018-13-01 00:00:00",), ("2018-01-01T00:00:00",)],
                                   "s string")
        got = [r[0] for r in df.select(parse_wall_time("s")).collect()]
        assert [g.isoformat() if g else None for g in got] == ["2018-03-11T02:30:00", None, None]
        cols, rows = oracle.spark_rows(place_reviews.run_monthly_counts(spark, small_dir))
        assert oracle.same_rows(rows, oracle.duck_rows(oracle.duck_connection(small_dir),
                                                       place_reviews.MONTHLY_COUNTS_SQL)[1])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hot_keys_are_combined_before_the_shuffle(spark):
    # One key holds a third of the rows; every per-key operator must combine map-side.
    rows = [("hot" if i % 3 == 0 else f"k{i}", i, f"t{i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, seq long, text string")
    for out in (latest_per_key(df, ["key"], "seq"), earliest_per_key(df, ["key"], "seq"), one_per_key(df, ["key"]),
                text.top_words(df, F.split("text", " "), 5)):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan
    assert latest_per_key(df, ["key"], "seq").where("key = 'hot'").first()["seq"] == 2997


def test_copies_are_drawn_as_often_as_other_rows(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",)], "v string")
    drawn = [sampling.sample_n(rows, 1, seed).first()["v"] for seed in range(60)]
    assert 8 <= drawn.count("b") <= 32  # a third of the draws, not half
    assert sorted(r["v"] for r in sampling.sample_n(rows, 5, 1).collect()) == ["a", "a", "b"]


def test_a_sixtieth_second_is_no_time(spark):
    from pitchside.functions.time import parse_wall_time
    texts = spark.createDataFrame([("2020-01-01 00:00:60",), ("2020-01-01 00:00:59",)], "t string")
    assert [r[0] is None for r in texts.select(parse_wall_time("t")).collect()] == [True, False]


def test_wall_times_are_read_by_one_pattern_and_odd_texts_give_null(spark):
    from datetime import datetime
    from pitchside.functions.time import parse_wall_time
    good = datetime(2020, 2, 29, 4, 5, 6)
    texts = {"2020-02-29 04:05:06": good, "2020-02-29 04:05:06\n": good, "2021-02-29 04:05:06": None, "2020-02-29T04:05:06": None,
             " 2020-02-29 04:05:06": None, "2020-02-29": None, "2020-02-29 04:05:06Z": None, "2020-2-29 4:5:6": None,
             "2020-02-29 24:00:00": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_wall_time("t").alias("ts"))
    assert {r["t"]: r["ts"] for r in df.collect()} == texts
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1 and "regexp_extract" not in plan


def test_checkin_stream_counts_no_state_rows_and_resumes_state_that_did(spark, tmp_path):
    from pitchside.streaming import checkins
    provider = "spark.sql.streaming.stateStore.providerClass"
    counting = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    before = {k: spark.conf.get(k, None) for k in (provider, counting)}
    keys = spark.createDataFrame([("a",), ("b",)], "business_id string")
    first, second = "2020-01-01 00:00:00", "2020-01-02 00:00:00"
    arriving = [[("a", first), ("c", first)], [("a", f"{first}, {second}"), (None, first)], [("b", second), ("a", second), ("b", None)]]
    try:
        spark.conf.unset(provider)
        checkins.keep_stream_state_on_disk(spark)
        assert spark.conf.get(counting) == "false"
        for counts, rows in zip(("true", "false", "true"), arriving):
            spark.conf.set(counting, counts)
            spark.createDataFrame(rows, checkins.CHECKIN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
            checkins.run_incremental_checkins(spark, f"{tmp_path}/in", keys, f"{tmp_path}/checkpoint", f"{tmp_path}/out")
        got = sorted((r[0], str(r[1])) for r in checkins.read_checkins(spark, f"{tmp_path}/out").collect())
        assert got == [("a", first), ("a", second), ("b", second)]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_cooccurrence_weights_may_be_larger_than_any_integer_product(spark):
    big = 70_000
    docs = spark.createDataFrame([([("x", big), ("y", big), ("z", 1)],), ([("x", 2), ("z", 3)],), (None,)],
                                 "terms array<struct<term: string, tf: bigint>>")
    top = text.top_cooccurrences(docs, k=2, seed_words=2).collect()
    assert [tuple(r) for r in top] == [(1, "x", "y", big * big), (2, "x", "z", big + 6)]


def test_cooccurrence_shuffles_summed_pairs_but_no_documents(spark):
    docs = spark.createDataFrame([([("x", 1), ("y", 2)],), ([("y", 1), ("z", 3)],)], "terms array<struct<term: string, tf: bigint>>")
    plan = text.top_cooccurrences(docs, k=2)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("groups", [1, 2, 1 << 17])
def test_cooccurrence_of_odd_rows_and_of_words_that_share_a_limit(spark, monkeypatch, groups):
    monkeypatch.setattr(text, "WORD_GROUPS", groups)
    docs = spark.createDataFrame([([("y", 1), ("x", 2), ("x", 1), None, (None, 9)],), ([("z", 4), ("x", 1)],), ([("w", 1)],),
                                  ([],), (None,), ([("z", 1), ("y", 1)],), ([("z", 1), ("y", 1)],)],
                                 "terms array<struct<term: string, tf: bigint>>")
    for k, seeds in ((1, 2), (2, 3), (5, 30)):
        top = text.top_cooccurrences(docs, k=k, seed_words=seeds).collect()
        assert [tuple(r) for r in top] == [(1, "x", "z", 4), (2, "x", "y", 3), (3, "y", "z", 2)][:k]


def test_lexicon_scores_are_the_same_inlined_and_joined(spark, monkeypatch):
    docs = spark.createDataFrame([("not good good bad",), ("good",), ("never",), ("",), (None,)], "text string")
    lexicon = spark.createDataFrame([("good", 0.5), ("bad", -0.25)], "term string, polarity double")
    key = lambda rows: sorted((str(r["text"]), str(r["polarity"])) for r in rows)
    inlined = key(sentiment.polarity(docs, lexicon).collect())
    monkeypatch.setattr(sentiment, "INLINE_LEXICON_ROWS", 1)
    assert key(sentiment.polarity(docs, lexicon).collect()) == inlined
    assert ("good", "0.5") in inlined


def test_batch_answers_equal_single_searches(spark):
    rng = random.Random(4)
    sites = spark.createDataFrame(
        [(f"s{i:03}", rng.choice(["West", "East"]), rng.choice(["Pizza, Bar", "Cafe", None, "50% off"]), rng.choice(["$", None]),
          rng.randrange(0, 40) / 8, rng.choice([None, 3.5, 4.0, rng.random()])) for i in range(300)],
        "gmap_id string, nearest_venue string, category string, price string, distance_miles double, predicted_rating double")
    asked = [(None, None, None, None), ("West", "pizza", "$", 2.5), ("", "%", "", 1.0), ("East", "50%", None, 0.0), ("west", None, None, 5.0),
             (None, "cafe", "$", 0.3), ("West", None, None, -1.0), ("West", None, None, 2.5),
             (None, None, None, 1e10), ("East", None, None, 1e300), ("East", None, "$", float("inf")), (None, None, None, -1e10),
             ("West", "cafe", None, 4.01), ("West", None, None, 5.0001)]
    requests = spark.createDataFrame([(i, *a) for i, a in enumerate(asked)],
                                     "request_id int, venue string, category string, price string, max_miles double")
    got = {}
    for r in recommend.recommend_batch(requests, sites, k=3).orderBy("request_id", "rank").collect():
        got.setdefault(r["request_id"], []).append(r["gmap_id"])
    want = {i: [r["gmap_id"] for r in recommend.recommend_by_venue(sites, *a, k=3).collect()] for i, a in enumerate(asked)}
    assert got == {i: ids for i, ids in want.items() if ids}


def test_a_trend_only_compares_adjoining_months(spark):
    from pitchside.plans.activity import venue_rating_trend
    day = 86_400_000
    reviews = spark.createDataFrame([("g", 0, 4), ("g", 31 * day, 2), ("g", 100 * day, 5)], "gmap_id string, time long, rating int")
    sites = spark.createDataFrame([("g", "West Field")], "gmap_id string, nearest_venue string")
    trend = venue_rating_trend(sites, reviews, venues_df(spark)).orderBy("month").collect()
    assert [(r["previous_mean"], r["pct_change"]) for r in trend] == [(None, None), (4.0, -50.0), (None, None)]


def test_percentages_see_exact_halves(spark):
    counts = spark.createDataFrame([(203, 20_000), (201, 20_000), (1, 3), (0, 5), (5, 5), (1, 0)], "part long, whole long")
    assert [r[0] for r in counts.select(percent_of("part", "whole")).collect()] == [1.02, 1.0, 33.33, 0.0, 100.0, None]


def test_copies_are_counted_over_nested_and_missing_values(spark):
    rows = [(None, "a", [1]), ("a", None, [1]), (None, "a", [1]), (None, "a", None), (None, "a", []), ("", "a", [1])]
    df = spark.createDataFrame(rows, "x string, y string, z array<int>")
    got = profile.duplicate_count(df, {"all": ["x", "y", "z"], "y": ["y"]}).collect()
    assert sorted(map(tuple, got)) == [("all", 6, 1), ("y", 6, 4)]
    assert sorted(map(tuple, profile.duplicate_count(df.limit(0), {"all": ["x"]}).collect())) == [("all", 0, 0)]
    assert {r.column_name: r.dup_cells for r in profile.duplicate_profile(df).collect()} == {"x": 0, "y": 1, "z": 1}
    funnel = profile.usable_rows_funnel(df, ["y", "z"]).first()
    assert (funnel["rows"], funnel.complete_rows, funnel.distinct_rows) == (6, 4, 2)
