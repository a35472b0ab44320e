"""Place listings to the scored ``sites`` table, and the jobs that read it.

Each ``run_*`` function takes a session and a folder of raw Parquet tables
and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import geo, rating
from pitchside.operators.dedup import latest_per_key
from pitchside.session import collect_bounded, fresh_dir, work_dir
from pitchside.sources import storage
from pitchside.sources.sinks import write_parquet, write_table_and_read
from pitchside.sources.tables import Tables, table_path

SITE_COLUMNS = ["gmap_id", "name", "address", "description", "latitude", "longitude", "category",
                "avg_rating", "num_of_reviews", "price", "url", "nearest_venue", "distance_miles"]
RAW_SITE_COLUMNS = ["gmap_id", "name", "address", "description", "latitude", "longitude", "category",
                    "avg_rating", "num_of_reviews", "price", "url", "seq"]
VENUE_RADIUS_MILES = 20.0


def join_categories(c="category"):
    """A category list as ", "-joined text in list order; [] gives "" and null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_join(col, ", ")


def clean_sites(place_sites: DataFrame, venues: DataFrame, max_miles: float = VENUE_RADIUS_MILES) -> DataFrame:
    """Latest row per place (highest seq), nearest venue within ``max_miles``, flat category text.

    Deduplication runs over the whole input before the venue test, so a
    place whose latest row lacks coordinates or lies too far is absent even
    if an earlier row qualified.
    """
    latest = latest_per_key(place_sites.select(*RAW_SITE_COLUMNS), ["gmap_id"], "seq",
                            [c for c in RAW_SITE_COLUMNS if c != "gmap_id"])
    matched = geo.nearest_venue(latest, venues, max_miles)
    return matched.withColumn("category", join_categories("category")).select(*SITE_COLUMNS)


def sites_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return clean_sites(t.place_sites, t.venues)


def reused_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sites frame for jobs that scan it more than once (fit, then score): computed once into a reliable
    checkpoint in the shared work folder, which also cuts the lineage."""
    work_dir(spark)
    return sites_frame(spark, tables_dir).checkpoint()


def run_etl_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the listings and write the sites table (replacing earlier contents); return it."""
    return write_table_and_read(spark, sites_frame(spark, tables_dir), fresh_dir(spark, "sites"))


def run_nearest_venue_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw place row (repeats included) with its nearest venue within 20 miles."""
    t = Tables(spark, tables_dir)
    rows = t.place_sites.select("seq", "gmap_id", "latitude", "longitude")
    return (geo.nearest_venue(rows, t.venues, VENUE_RADIUS_MILES)
            .select("seq", "gmap_id", "venue_ord", "nearest_venue", "distance_miles"))


def run_venue_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return geo.venue_distances(t.place_sites.select("seq", "latitude", "longitude"), t.venues)


def run_shrinkage_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating.shrinkage_sweep(sites_frame(spark, tables_dir))


def run_fit_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = rating.fit_rating_model(sites_frame(spark, tables_dir))
    return rating.model_summary(model, spark)


def run_evaluate_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    sites = reused_sites(spark, tables_dir)
    return rating.evaluate_rating_model(sites, rating.fit_rating_model(sites))


def scored_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of sites with adjusted and predicted ratings.

    It is written once for each state of the raw places and venues, with the
    model's test error beside it; searches read it and fit nothing.
    """
    state = [storage.fingerprint(spark, table_path(tables_dir, t)) for t in ("place_sites", "venues")]
    folder = f"{work_dir(spark)}/scored_sites/{'-'.join(s[:16] for s in state)}"
    if not storage.exists(spark, folder):
        sites = reused_sites(spark, tables_dir)
        model = rating.fit_rating_model(sites)
        draft = fresh_dir(spark, "scored_sites_draft")
        write_parquet(rating.score_sites(sites, model), f"{draft}/sites")
        write_parquet(rating.evaluate_rating_model(sites, model), f"{draft}/test_error")
        storage.move_into(spark, draft, folder)
    return spark.read.parquet(f"{folder}/sites")


def run_score_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every site and write the scored sites table, with the test error beside it."""
    return scored_sites(spark, tables_dir).select(
        "gmap_id", "nearest_venue", "distance_miles", "avg_rating", "num_of_reviews",
        "adjusted_rating", "predicted_rating")


# Reference SQL (DuckDB dialect) stating what the jobs above return; the tests
# run it over the same Parquet tables, registered as views by table name.

HAVERSINE_MILES_SQL = ("2 * 3958.8 * asin(sqrt(least(pow(sin((radians(v.latitude) - radians(p.latitude)) / 2), 2)"
                       " + cos(radians(p.latitude)) * cos(radians(v.latitude))"
                       " * pow(sin((radians(v.longitude) - radians(p.longitude)) / 2), 2), 1.0)))")

NEAREST_VENUE_JOIN_SQL = f"""
SELECT seq, gmap_id, venue_ord, nearest_venue, distance_miles FROM (
  SELECT p.seq, p.gmap_id, v.venue_ord, v.venue AS nearest_venue, {HAVERSINE_MILES_SQL} AS distance_miles
  FROM place_sites p, venues v
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
) WHERE distance_miles <= 20
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY distance_miles, venue_ord DESC) = 1
"""

ETL_SITES_SQL = f"""
WITH latest AS (
  SELECT * FROM place_sites QUALIFY row_number() OVER (PARTITION BY gmap_id ORDER BY seq DESC) = 1
), matched AS (
  SELECT p.*, v.venue AS nearest_venue, v.venue_ord, {HAVERSINE_MILES_SQL} AS distance_miles
  FROM latest p, venues v
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
)
SELECT gmap_id, name, address, description, latitude, longitude, array_to_string(category, ', ') AS category,
       avg_rating, num_of_reviews, price, url, nearest_venue, distance_miles
FROM matched WHERE distance_miles <= 20
QUALIFY row_number() OVER (PARTITION BY gmap_id ORDER BY distance_miles, venue_ord DESC) = 1
"""

VENUE_DISTANCES_SQL = f"""
SELECT p.seq, v.venue_ord, {HAVERSINE_MILES_SQL} AS miles,
       6371 * acos(greatest(-1.0, least(1.0, cos(radians(p.latitude)) * cos(radians(v.latitude))
           * cos(radians(v.longitude) - radians(p.longitude)) + sin(radians(p.latitude)) * sin(radians(v.latitude))))) AS km
FROM place_sites p, venues v
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
"""

MODEL_DATA_SQL = f"""
WITH sites AS ({ETL_SITES_SQL}),
data AS (
  SELECT gmap_id, nearest_venue, distance_miles, avg_rating, num_of_reviews,
         greatest(1.0, least(5.0, avg_rating * num_of_reviews / (num_of_reviews + 5.0))) AS adjusted_rating,
         (('0x' || regexp_replace(split_part(gmap_id, ':', 2), '^0[xX]', ''))::UHUGEINT % 5) = 0 AS is_test
  FROM sites WHERE avg_rating IS NOT NULL
),
m AS (
  SELECT count(*) AS n, avg(avg_rating) AS m1, avg(num_of_reviews) AS m2, avg(adjusted_rating) AS my,
         var_samp(avg_rating) AS a, var_samp(num_of_reviews) AS b, covar_samp(avg_rating, num_of_reviews) AS c,
         covar_samp(avg_rating, adjusted_rating) AS p, covar_samp(num_of_reviews, adjusted_rating) AS u
  FROM data WHERE NOT is_test
),
coef AS (
  SELECT n, (p * b - u * c) / (a * b - c * c) AS b1, (u * a - p * c) / (a * b - c * c) AS b2, m1, m2, my FROM m
),
model AS (SELECT n AS train_rows, my - b1 * m1 - b2 * m2 AS intercept, b1, b2 FROM coef)
"""

FIT_RATING_MODEL_SQL = MODEL_DATA_SQL + """
SELECT train_rows, intercept, b1 AS coef_avg_rating, b2 AS coef_num_reviews FROM model
"""

EVALUATE_RATING_MODEL_SQL = MODEL_DATA_SQL + """
SELECT count(*) AS test_rows,
       avg(pow(adjusted_rating - (intercept + b1 * avg_rating + b2 * num_of_reviews), 2)) AS test_mse
FROM data, model WHERE is_test
"""

SCORE_SITES_SQL = MODEL_DATA_SQL + """
SELECT s.gmap_id, s.nearest_venue, s.distance_miles, s.avg_rating, s.num_of_reviews,
       CASE WHEN s.avg_rating IS NOT NULL
            THEN greatest(1.0, least(5.0, s.avg_rating * s.num_of_reviews / (s.num_of_reviews + 5.0))) END
         AS adjusted_rating,
       CASE WHEN s.avg_rating IS NOT NULL THEN round(greatest(1.0, least(5.0,
            intercept + b1 * s.avg_rating + b2 * s.num_of_reviews)), 4) END AS predicted_rating
FROM sites s, model
"""

SHRINKAGE_SWEEP_SQL = f"""
WITH sites AS ({ETL_SITES_SQL})
SELECT k::INTEGER AS k, count(*) AS sites,
       avg(pow(greatest(1.0, least(5.0, avg_rating * num_of_reviews / (num_of_reviews + k))) - avg_rating, 2)) AS mse
FROM sites, (VALUES (5), (10), (20), (30), (50), (100)) ks(k)
WHERE avg_rating IS NOT NULL
GROUP BY k
"""


class SitesStore:
    """A stored sites table that later batches of raw listings are merged into by gmap_id.

    Places are spread over ``buckets`` hash buckets of gmap_id.  Each bucket
    holds ``latest`` (the latest raw row of every place seen so far, kept or
    not) and ``sites`` (the cleaned rows derived from it).  A merge finds the
    batch rows that change some place's latest row, rewrites only the buckets
    those places fall in, and commits a new version whose manifest points
    every bucket at its current files; inserts, replacements and deletions
    become visible together when the manifest is written.  A batch that
    changes nothing (such as the same batch again) writes nothing.  Because
    the latest row of each place decides, the table always equals cleaning
    all listings at once.
    """

    MANIFEST = "_MANIFEST.json"

    def __init__(self, spark: SparkSession, root: str, venues: DataFrame, max_miles: float = VENUE_RADIUS_MILES,
                 buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.venues = venues
        self.max_miles = max_miles
        self.buckets = buckets

    def _bucket(self):
        return F.pmod(F.xxhash64("gmap_id"), F.lit(self.buckets)).cast("int")

    def _versions(self) -> list[str]:
        dirs = [d for d in storage.list_dirs(self.spark, self.root) if d.rsplit("/", 1)[-1].startswith("v=")]
        return sorted(d for d in dirs if storage.exists(self.spark, f"{d}/{self.MANIFEST}"))

    def current(self) -> str | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def manifest(self) -> dict[int, str]:
        import json
        cur = self.current()
        if cur is None:
            return {}
        return {int(k): v for k, v in json.loads(storage.read_text(self.spark, f"{cur}/{self.MANIFEST}")).items()}

    def _read(self, part: str, manifest: dict[int, str], only: set[int] | None = None) -> DataFrame | None:
        present: dict[str, set[str]] = {}
        for folder in set(manifest.values()):
            present[folder] = {d.rsplit("/", 1)[-1] for d in storage.list_dirs(self.spark, f"{folder}/{part}")}
        paths = [f"{folder}/{part}/bucket={b}" for b, folder in sorted(manifest.items())
                 if (only is None or b in only) and f"bucket={b}" in present[folder]]
        return self.spark.read.parquet(*paths) if paths else None

    def latest(self) -> DataFrame | None:
        return self._read("latest", self.manifest())

    def sites(self) -> DataFrame:
        df = self._read("sites", self.manifest())
        return df.select(*SITE_COLUMNS) if df is not None else self.spark.createDataFrame([], clean_sites_schema())

    def merge(self, batch: DataFrame) -> str | None:
        """Merge a batch of raw listings; returns the committed version folder (unchanged when nothing changes)."""
        import json
        manifest = self.manifest()
        incoming = latest_per_key(batch.select(*RAW_SITE_COLUMNS), ["gmap_id"], "seq",
                                  [c for c in RAW_SITE_COLUMNS if c != "gmap_id"])
        stored = self.latest()
        if stored is not None:
            known = stored.select("gmap_id", F.col("seq").alias("__stored_seq"))
            incoming = (incoming.join(known, "gmap_id", "left")
                        .where(F.col("__stored_seq").isNull() | (F.col("seq") > F.col("__stored_seq")))
                        .drop("__stored_seq"))
        changed = incoming.withColumn("bucket", self._bucket())
        touched = {r["bucket"] for r in collect_bounded(changed.select("bucket").distinct(), self.buckets, "buckets")}
        if not touched:
            return self.current()
        previous = self._read("latest", manifest, touched)
        merged = changed.drop("bucket") if previous is None else previous.select(*RAW_SITE_COLUMNS).unionByName(
            changed.drop("bucket"))
        latest = latest_per_key(merged, ["gmap_id"], "seq", [c for c in RAW_SITE_COLUMNS if c != "gmap_id"])
        number = 0 if not manifest else int(self.current().rsplit("=", 1)[-1]) + 1
        target = f"{self.root}/v={number:08d}"
        # One shuffle by bucket, so each bucket folder gets one file per version.
        write_parquet(latest.withColumn("bucket", self._bucket()).repartition("bucket"), f"{target}/latest",
                      partition_by=["bucket"])
        fresh = self.spark.read.parquet(f"{target}/latest")
        cleaned = (geo.nearest_venue(fresh.select(*RAW_SITE_COLUMNS, "bucket"), self.venues, self.max_miles)
                   .withColumn("category", join_categories("category")).select(*SITE_COLUMNS, "bucket"))
        write_parquet(cleaned.repartition("bucket"), f"{target}/sites", partition_by=["bucket"])
        new_manifest = dict(manifest)
        for b in touched:
            new_manifest[b] = target
        storage.write_text(self.spark, f"{target}/{self.MANIFEST}", json.dumps({str(k): v for k, v in new_manifest.items()}))
        return target


def clean_sites_schema() -> str:
    return ("gmap_id string, name string, address string, description string, latitude double, longitude double, "
            "category string, avg_rating double, num_of_reviews bigint, price string, url string, "
            "nearest_venue string, distance_miles double")
