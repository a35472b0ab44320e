"""Recommendations for reviewers: the list walk against a plain version, and learned tastes on made-up ratings."""

import random

from pitchside.operators import taste


def test_best_unseen_equals_scoring_everyone(spark):
    rng = random.Random(3)
    sites = [f"s{i:02d}" for i in range(25)]
    scores = {(t, s): float(rng.choice([1, 2, 3, 5])) for t in range(3) for s in sites}
    tastes = {f"u{i}": rng.randrange(3) for i in range(30)}
    seen = {u: set(rng.sample(sites, rng.choice([1, 2, 7, 20, 25]))) for u in tastes}
    want = []
    for user, own in tastes.items():
        best = sorted((s for s in sites if s not in seen[user]), key=lambda s: (-scores[own, s], s))[:4]
        want += [(user, rank, s, scores[own, s]) for rank, s in enumerate(best, 1)]
    got = taste.best_unseen(spark.createDataFrame([(*k, v) for k, v in scores.items()], "taste int, gmap_id string, predicted_rating double"),
                            spark.createDataFrame(list(tastes.items()), "user_id string, taste int"),
                            spark.createDataFrame([(u, s) for u, own in seen.items() for s in own], "user_id string, gmap_id string"), 4)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_tables_that_grow_are_not_gathered_on_the_driver(spark):
    lists = spark.createDataFrame([(0, "s1", 4.0), (0, "s2", 3.0)], "taste int, gmap_id string, predicted_rating double")
    reviewers = spark.createDataFrame([("u1", 0)], "user_id string, taste int")
    best = taste.best_unseen(lists, reviewers, spark.createDataFrame([("u1", "s1")], "user_id string, gmap_id string"), 1)
    assert [tuple(r) for r in best.collect()] == [("u1", 1, "s2", 3.0)]
    assert "Broadcast" not in best._jdf.queryExecution().executedPlan().toString()


def test_learns_two_tastes(spark):
    rng = random.Random(5)
    rows = [(f"u{u}", f"s{s}", 5 if u % 2 == s % 2 else 1) for u in range(120) for s in rng.sample(range(40), 8)]
    rows += [("u1000", f"s{s}", 4) for s in range(40)] + [(None, "s1", 5), ("u1", None, 5), ("u1", "s39", None)]
    got = taste.recommend_for_reviewers(spark.createDataFrame(rows, "user_id string, gmap_id string, rating int"), tastes=8).collect()
    seen = {(u, s) for u, s, r in rows if r}
    assert not seen & {(r.user_id, r.gmap_id) for r in got}
    assert len(got) == 120 * 10 and all(1 <= r.predicted_rating <= 5 for r in got)
    first = [r for r in got if r["rank"] == 1]
    assert len(first) == 120 and sum(int(r.user_id[1:]) % 2 == int(r.gmap_id[1:]) % 2 for r in first) >= 108


def test_no_ratings_give_no_recommendations(spark):
    empty = spark.createDataFrame([], "user_id string, gmap_id string, rating double")
    assert taste.recommend_for_reviewers(empty).count() == 0
