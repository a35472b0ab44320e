"""Hand-worked demand reports and neighbours against all pairs, on small made-up rows."""

import math
import random

import pytest

from pitchside.operators import neighbours
from pitchside.operators.neighbours import nearest_alike
from pitchside.plans import demand

SITES = "gmap_id string, name string, avg_rating double, category string, latitude double, longitude double"


def km(a, b):
    p, q = math.radians(a[4]), math.radians(b[4])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[5] - a[5]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def nearest_of_all(rows):
    want = {}
    for a in rows:
        near = sorted((km(a, b), b[0]) for b in rows if a[3] and b[3] == a[3] and b[0] != a[0] and km(a, b) <= 5)[:5]
        want.update({(a[0], r): (b, round(d, 6)) for r, (d, b) in enumerate(near, 1)})
    return want


@pytest.mark.parametrize("crowd", [100, 8])
def test_nearest_alike_equals_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(neighbours, "CROWD", crowd)
    rng = random.Random(3)
    centres = [(40.0, -75.0, 0.05), (40.0, -75.0, 0.002), (66.0, 179.99, 0.05), (89.97, 10.0, 0.03), (-33.0, 18.0, 0.0)]
    rows = []
    for i in range(260):
        lat, lon, spread = rng.choice(centres)
        lon = (lon + rng.uniform(-1, 1) * spread * 3 + 180) % 360 - 180
        rows.append((f"s{i:03}", f"n{i}", 4.0, rng.choice(["Cafe", "Cafe", "Bar", "", None]), lat + rng.uniform(-1, 1) * spread, lon))
    got = nearest_alike(spark.createDataFrame(rows + [("x", "x", 1.0, "Cafe", None, 1.0)], SITES)).collect()
    assert {(r["gmap_id"], r["rank"]): (r["alternative_id"], round(r["distance_km"], 6)) for r in got} == nearest_of_all(rows)


def test_dense_places_are_searched_in_smaller_circles(spark):
    rng = random.Random(5)
    site = lambda i, lat, lon: (f"s{i:04}", "n", 4.0, "Cafe", lat, lon)
    close = [site(i, 40 + rng.uniform(0, 2e-3), -75 + rng.uniform(0, 2e-3)) for i in range(600)]
    radii = neighbours.search_radii(spark.createDataFrame(close, SITES), "category", 5.0)
    assert radii[-1] == 5.0 and 0.01 < radii[0] < 0.1
    # Sites at one point can't be told apart by any radius.
    assert neighbours.search_radii(spark.createDataFrame([site(i, 40.0, -75.0) for i in range(6)], SITES), "category", 5.0) == [5.0]


def test_complaint_phrases(spark):
    review = lambda user, text, rating=1, place="g": (user, "n", 1, rating, text, place, "GA")
    rows = [review("a", "The food was cold, very COLD food"), review("a", "The food was cold, very COLD food"), review("b", "food was cold"),
            review("c", "food was cold", 3), review("d", "food was cold", 1, "elsewhere"), review("e", "too short"), review("f", None)]
    reviews = spark.createDataFrame(rows, "user_id string, name string, time long, rating int, text string, gmap_id string, state string")
    sites = spark.createDataFrame([("g", "West")], "gmap_id string, nearest_venue string")
    top = demand.complaint_phrases(reviews, sites, ["the"], k=2).collect()
    assert [tuple(r) for r in top] == [("West", 1, "food was cold", 2), ("West", 2, "cold very cold", 1)]
    assert demand.complaint_phrases(reviews, sites, ["the"], length=1, k=1).first()["phrase"] == "cold"


def test_category_trends_fill_years_without_reviews(spark):
    year = lambda y: (y - 1970) * 31_557_600_000 + 10**10
    reviews = spark.createDataFrame([("g", year(2015)), ("h", year(2015)), ("g", year(2018)), ("h", year(2017))], "gmap_id string, time long")
    sites = spark.createDataFrame([("g", "West"), ("h", "West")], "gmap_id string, nearest_venue string")
    labels = spark.createDataFrame([("g", ["Bar", "Bar", None]), ("h", None)], "gmap_id string, labels array<string>")
    rows = demand.category_trends(sites, labels, reviews).orderBy("year").collect()
    assert [tuple(r) for r in rows] == [("West", "Bar", 2015, 1, 0.5, None), ("West", "Bar", 2016, 0, None, None),
                                        ("West", "Bar", 2017, 0, 0.0, None), ("West", "Bar", 2018, 1, 1.0, 1.0)]


def test_search_demand_gaps(spark):
    scored = spark.createDataFrame([("s", "West", "Pizza", "$", 1.0, 4.0)],
                                   "gmap_id string, nearest_venue string, category string, price string, distance_miles double, predicted_rating double")
    requests = spark.createDataFrame([(1, "West", "PIZZA", None, None), (2, "West", "pizza", "$$", None), (3, "", "", None, 0.5), (4, None, None, None, None)],
                                     "request_id long, venue string, category string, price string, max_miles double")
    rows = {(r["venue"], r["category"]): tuple(r)[2:] for r in demand.search_demand_gaps(requests, scored).collect()}
    assert rows == {("West", "pizza"): (2, 1, 0.5), (None, None): (2, 1, 0.5)}


def test_reviewers_near_two_venues_are_shared_once(spark):
    from pitchside.plans.activity import reviewer_overlap
    venues = spark.createDataFrame([("C", 1, 0.0, 0.0), ("A", 2, 0.0, 1.0), ("B", 3, 0.0, 2.0)], "venue string, venue_ord int, latitude double, longitude double")
    sites = spark.createDataFrame([("c1", "C"), ("c2", "C"), ("a1", "A")], "gmap_id string, nearest_venue string")
    rows = [("u", "c1", 5), ("u", "c2", 1), ("u", "a1", 2), ("u", "a1", 2), ("v", "c1", 3), ("w", "a1", None), (None, "a1", 4), ("x", "far", 4)]
    reviews = spark.createDataFrame(rows, "user_id string, gmap_id string, rating int")
    got = {(r.venue_a, r.venue_b): (round(r.distance_miles), r.reviewers_a, r.reviewers_b, r.shared_reviewers)
           for r in reviewer_overlap(sites, reviews, venues).collect()}
    assert got == {("C", "A"): (69, 2, 1, 1), ("C", "B"): (138, 2, 0, 0), ("A", "B"): (69, 1, 0, 0)}
