"""Sites for every reviewer, learned from all reviewers' ratings.

Ratings are factorised into a short vector for each reviewer and each site.
Scoring every reviewer against every site would grow with the product of the
two, so reviewers with much the same vector share one taste: the vectors are
clustered, each taste ranks the sites once, and a reviewer reads down the list
of their taste, past the sites they know.  Someone who has reviewed s sites
needs the first k + s places at most, so the work grows with reviewers and ratings.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.numeric import clip
from pitchside.operators.numbering import numbered_rows
from pitchside.session import fresh_dir
from pitchside.sources.sinks import write_table_and_read

FACTORS = 8
ROUNDS = 8
REGULARISATION = 0.1
# Tastes that reviewers are grouped into.
TASTES = 64
SEED = 7

LOWEST, HIGHEST = 1.0, 5.0


def _keep(df: DataFrame, name: str) -> DataFrame:
    return write_table_and_read(df.sparkSession, df, fresh_dir(df.sparkSession, name))


def _joined(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """A join of two sides that both grow with the ratings.

    Stored ids and places take little room in their files and many times more in
    memory, so Spark would take such a table for a small one and gather it on the driver.
    """
    return left.join(right.hint("merge"), on, how)


def best_unseen(lists: DataFrame, reviewers: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """The first ``k`` sites of each reviewer's list that they haven't seen.

    ``lists`` scores sites by taste (taste, gmap_id, predicted_rating),
    ``reviewers`` has everyone's taste (user_id, taste) and ``seen`` their
    distinct sites (user_id, gmap_id).  Equal ratings go by gmap_id.
    """
    order = [F.desc("predicted_rating"), F.asc("gmap_id")]
    known = seen.groupBy("user_id").agg(F.count("*").alias("known"))
    most = (known.agg(F.max("known")).first()[0] or 0) + k
    ranked = _keep(lists.withColumn("place", F.row_number().over(Window.partitionBy("taste").orderBy(*order))).where(F.col("place") <= most), "taste_lists")
    places = (_joined(reviewers, known, "user_id", "left")
              .select("user_id", "taste", F.explode(F.sequence(F.lit(1), (F.coalesce("known", F.lit(0)) + k).cast("int"))).alias("place")))
    unseen = _joined(_joined(places, ranked, ["taste", "place"]), seen, ["user_id", "gmap_id"], "left_anti")
    return (unseen.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("place"))).where(F.col("rank") <= k)
            .select("user_id", "rank", "gmap_id", "predicted_rating"))


def recommend_for_reviewers(ratings: DataFrame, k: int = 10, tastes: int = TASTES) -> DataFrame:
    """``k`` sites for every reviewer in ``ratings`` (user_id, gmap_id, rating) among the rated sites that are new to them.

    Returns user_id, rank, gmap_id and predicted_rating, which lies in [1, 5].
    A pair should occur once; rows with a null are left out.  A reviewer who
    knows all sites gets none, and one who knows nearly all gets fewer.
    """
    spark = ratings.sparkSession
    ratings = _keep(ratings.select("user_id", "gmap_id", F.col("rating").cast("double")).dropna(), "ratings")
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        return spark.createDataFrame([], "user_id string, rank int, gmap_id string, predicted_rating double")
    users = numbered_rows(ratings.select("user_id").distinct(), "user")
    sites = numbered_rows(ratings.select("gmap_id").distinct(), "site")
    pairs = _keep(_joined(_joined(ratings, users, "user_id"), sites, "gmap_id")
                 .select(F.col("user").cast("int"), F.col("site").cast("int"), (F.col("rating") - mean).alias("rating")), "numbered_ratings")
    model = ALS(rank=FACTORS, maxIter=ROUNDS, regParam=REGULARISATION, seed=SEED, userCol="user", itemCol="site", ratingCol="rating").fit(pairs)
    # Kept in files, so that a lost executor can't bring back slightly different vectors half-way.
    user_factors = _keep(model.userFactors.select("id", array_to_vector("features").alias("features")), "reviewer_factors")
    site_factors = _keep(model.itemFactors, "site_factors")

    clusters = KMeans(k=tastes, seed=SEED, featuresCol="features", predictionCol="taste").fit(user_factors)
    reviewers = _joined(clusters.transform(user_factors), users, F.col("id") == F.col("user")).select("user_id", "taste")
    centres = F.array(*[F.struct(F.lit(i).alias("taste"), F.array(*map(F.lit, map(float, centre))).alias("centre"))
                        for i, centre in enumerate(clusters.clusterCenters())])
    scored = site_factors.select("id", "features", F.inline(centres))
    match = sum((F.col("features")[i] * F.col("centre")[i] for i in range(FACTORS)), F.lit(mean))
    lists = _joined(scored.select("id", "taste", clip(match, LOWEST, HIGHEST).alias("predicted_rating")), sites,
                    F.col("id") == F.col("site")).select("taste", "gmap_id", "predicted_rating")
    return best_unseen(lists, reviewers, ratings.select("user_id", "gmap_id"), k)


def rated_sites(reviews: DataFrame, sites: DataFrame) -> DataFrame:
    """Each reviewer's mean rating of each site they reviewed, as input for the recommendations."""
    return (reviews.join(sites.select("gmap_id"), "gmap_id", "left_semi")
            .groupBy("user_id", "gmap_id").agg(F.avg("rating").alias("rating")))
