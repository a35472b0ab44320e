"""Search: best places for one request, for a table of requests, and by radius."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.geo import EARTH_RADIUS_KM, bounding_box, cosine_law, in_box
from pitchside.session import collect_bounded, sized_broadcast

# LIKE escape character: one that never occurs in typed text, so a backslash in
# a search term is matched literally while % and _ stay wildcards.
LIKE_ESCAPE = "\u0001"
DIMENSION_ROWS = 100_000


def contains_ignore_case(text: Column, term) -> Column:
    """``text`` contains ``term`` ignoring case; % in the term matches any run and _ any one character."""
    term_c = term if isinstance(term, Column) else F.lit(term)
    return F.ilike(text, F.concat(F.lit("%"), term_c, F.lit("%")), F.lit(LIKE_ESCAPE))


def _given(value) -> bool:
    return value is not None and value != ""


def search_filter(venue: str | None = None, category: str | None = None, price: str | None = None,
                  max_miles: float | None = None) -> Column:
    """AND of the supplied criteria only; a null or empty criterion filters nothing."""
    cond = F.lit(True)
    if _given(venue):
        cond = cond & (F.col("nearest_venue") == F.lit(venue))
    if _given(category):
        cond = cond & contains_ignore_case(F.col("category"), category)
    if max_miles is not None:
        cond = cond & (F.col("distance_miles") < F.lit(float(max_miles)))
    if _given(price):
        cond = cond & (F.col("price") == F.lit(price))
    return cond


def recommend_by_venue(scored_sites: DataFrame, venue: str | None, category: str | None, price: str | None,
                       max_miles: float | None, k: int = 10) -> DataFrame:
    """Top k sites by predicted rating (nulls last, then gmap_id) that meet the request."""
    top = (scored_sites.where(search_filter(venue, category, price, max_miles))
           .orderBy(F.col("predicted_rating").desc_nulls_last(), F.col("gmap_id").asc())
           .limit(k))
    w = Window.orderBy(F.col("predicted_rating").desc_nulls_last(), F.col("gmap_id").asc())
    # The window runs over at most k rows (after the top-k limit).
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def recommend_by_radius(sites: DataFrame, lat0: float, lon0: float, category: str | None, price: str | None,
                        radius_km: float, k: int = 5) -> DataFrame:
    """Top k sites by listed rating with exact category and price within ``radius_km`` (inclusive).

    A bounding box around the centre is tested first, so the trigonometry
    only runs for nearby candidates.
    """
    box = bounding_box(lat0, lon0, radius_km, EARTH_RADIUS_KM)
    cond = in_box("latitude", "longitude", box)
    if category is not None:
        cond = cond & (F.col("category") == F.lit(category))
    if price is not None:
        cond = cond & (F.col("price") == F.lit(price))
    near = (sites.where(cond)
            .withColumn("distance_km", cosine_law(F.lit(lat0), F.lit(lon0), F.col("latitude"), F.col("longitude")))
            .where(F.col("distance_km") <= F.lit(float(radius_km))))
    order = [F.col("avg_rating").desc_nulls_last(), F.col("gmap_id").asc()]
    top = near.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


BUDGET_SIGNS = {"$ (0-9)": "$", "$$ (10-99)": "$$", "$$$ (100-999)": "$$$", "$$$$ (+1000)": "$$$$"}
RADIUS_BANDS_KM = {"0-1 km": 1.0, "1-5 km": 5.0, "5-10 km": 10.0}


def resolve_requests(requests: DataFrame, venues: DataFrame) -> DataFrame:
    """Form choices to search parameters: city coordinates, price signs and radius in km.

    Cities are matched exactly (case and spaces count).  Unknown budget labels
    give null; unknown radius bands give 0.
    """
    cities = (venues.groupBy("city")
              .agg(F.min_by(F.struct("latitude", "longitude"), F.col("venue_ord")).alias("pos"))
              .select(F.col("city").alias("__city"), F.col("pos.latitude").alias("latitude"),
                      F.col("pos.longitude").alias("longitude")))
    cities = sized_broadcast(cities, DIMENSION_ROWS)
    signs = F.create_map(*[x for kv in BUDGET_SIGNS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    bands = F.create_map(*[x for kv in RADIUS_BANDS_KM.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return (requests.join(cities, requests["city"] == cities["__city"], "left")
            .select("request_id", "latitude", "longitude", "category",
                    F.try_element_at(signs, F.col("budget_label")).alias("price_signs"),
                    F.coalesce(F.try_element_at(bands, F.col("radius_band")), F.lit(0.0)).alias("radius_km")))


def _value_list(values: list) -> Column:
    if not values:
        return F.array(F.lit(None).cast("string"))
    return F.array(*[F.lit(v).cast("string") for v in values])


def recommend_batch(requests: DataFrame, scored_sites: DataFrame, k: int = 10) -> DataFrame:
    """Answer a whole table of requests at once; each equals a single :func:`recommend_by_venue` call.

    Requests are first reduced to their distinct criteria, so popular
    searches are answered once.  Sites lie in cells of one venue, price,
    category text and whole mile, and only the k best of a cell can be among
    the k best of a request whose limit covers the whole mile.  A request
    therefore meets k sites of each cell inside its radius, however many
    sites the cell holds, and all sites only of the mile in which a
    fractional limit falls.  Criteria are equi-joined on venue, price and
    mile: a missing venue or price expands to every value the sites hold, and
    a distance limit to the miles below it.  Answers are joined back to every
    request with the same criteria, nulls matching nulls.
    """
    crit_cols = ["venue", "category", "price", "max_miles"]
    sites = scored_sites.select("gmap_id", "nearest_venue", "category", "price", "distance_miles",
                                "predicted_rating", F.floor("distance_miles").cast("int").alias("__bucket"))
    venue_values = [r[0] for r in collect_bounded(sites.select("nearest_venue").distinct(), DIMENSION_ROWS, "venues")]
    price_values = [r[0] for r in collect_bounded(sites.select("price").distinct(), DIMENSION_ROWS, "prices")]
    top_bucket = sites.agg(F.max("__bucket")).first()[0]
    top_bucket = -1 if top_bucket is None else int(top_bucket)
    no_venue = F.col("venue").isNull() | (F.col("venue") == "")
    no_price = F.col("price").isNull() | (F.col("price") == "")
    # Miles 0 .. floor(limit) - 1 lie within the limit altogether.  No limit means every mile, and so does any limit beyond them.
    limit = F.greatest(F.lit(0.0), F.least(F.col("max_miles").cast("double"), F.lit(top_bucket + 1.0)))
    last = F.floor(limit).cast("int")
    miles = F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))
    criteria = (requests.select(*crit_cols).distinct()
                .withColumn("__v", F.explode(F.when(no_venue, _value_list(venue_values))
                                             .otherwise(F.array(F.col("venue")))))
                .withColumn("__p", F.explode(F.when(no_price, _value_list(price_values))
                                             .otherwise(F.array(F.col("price"))))))
    by_rating = [F.col("predicted_rating").desc_nulls_last(), F.col("gmap_id").asc()]
    cell = Window.partitionBy("nearest_venue", "price", "category", "__bucket").orderBy(*by_rating)
    best = sites.withColumn("__place", F.row_number().over(cell)).where(F.col("__place") <= k).drop("__place")

    def matching(criteria: DataFrame, sites: DataFrame) -> DataFrame:
        crit = criteria.select(*[F.col(c).alias(f"__c_{c}") for c in crit_cols], "__v", "__p", "__b")
        cat, mx = F.col("__c_category"), F.col("__c_max_miles")
        return crit.join(sites, (sites["nearest_venue"] == crit["__v"]) & sites["price"].eqNullSafe(crit["__p"])
                         & (sites["__bucket"] == crit["__b"])
                         & (cat.isNull() | (cat == "") | contains_ignore_case(sites["category"], cat))
                         & (mx.isNull() | (sites["distance_miles"] < mx)))

    edge = criteria.where(limit > last).withColumn("__b", last)
    matches = matching(criteria.withColumn("__b", F.explode(miles)), best).unionByName(matching(edge, sites))
    part = [F.col(f"__c_{c}") for c in crit_cols]
    w = Window.partitionBy(*part).orderBy(*by_rating)
    answers = (matches.withColumn("rank", F.row_number().over(w).cast("int"))
               .where(F.col("rank") <= k)
               .select(*part, "rank", "gmap_id", "nearest_venue", "distance_miles", "predicted_rating"))
    same = None
    for c in crit_cols:
        term = requests[c].eqNullSafe(answers[f"__c_{c}"])
        same = term if same is None else same & term
    return (requests.select("request_id", *crit_cols).join(answers, same, "inner")
            .select("request_id", "rank", "gmap_id", "nearest_venue", "distance_miles", "predicted_rating"))
