"""Cleaning chain for the business directory: businesses, reviews, users, tips and check-ins.

Jobs run in dependency order and pass keys only through published key tables:

    businesses -> business_keys -> reviews, check-ins, tips
    reviews    -> reviewer_keys -> users, tips

Every written table lives under one output folder.  A marker is written when
a job finishes, so a restarted chain skips finished jobs, and every write
replaces the table, so a rerun never appends duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.nested import append_if_absent, literal_scalar, literal_true_keys, map_value
from pitchside.functions.time import parse_wall_time
from pitchside.operators.clean import fill_nulls, map_as_text, map_sentinel_to_null, project_leading_columns
from pitchside.operators.dedup import earliest_per_key, latest_per_key, one_per_key
from pitchside.session import fresh_dir, sized_broadcast
from pitchside.sources import storage
from pitchside.sources.sinks import publish_key_table, register_table, write_parquet
from pitchside.sources.tables import Tables, table_path

# Business states in scope (two-letter codes).
KEPT_STATES = ["GA", "MA", "TX", "MO", "CA", "FL", "NY", "NJ", "PA", "WA"]
BUSINESS_COLUMNS = ["business_id", "name", "address", "city", "state", "postal_code", "latitude", "longitude",
                    "stars", "review_count", "categories", "noise_level", "ambience", "parking"]
USER_COLUMNS = ["user_id", "name", "review_count", "useful", "funny", "cool", "average_stars"]
FIX_BROADCAST_ROWS = 1_000_000
# The directory export's own columns, business_id to hours, and its word for a missing value.
EXPORT_WIDTH = 14
MISSING = "None"


def latest_state_fixes(state_fixes: DataFrame) -> DataFrame:
    """One correction per business: the latest noted_at, ties to the greatest state; trimmed, upper case."""
    return (state_fixes
            .select("business_id", F.upper(F.trim("state")).alias("state"), "noted_at")
            .groupBy("business_id")
            .agg(F.max(F.struct("noted_at", "state")).alias("fix"))
            .select(F.col("business_id").alias("__fix_id"), F.col("fix.state").alias("__fix_state")))


def clean_businesses(businesses: DataFrame, state_fixes: DataFrame, states=tuple(KEPT_STATES)) -> DataFrame:
    """Fill missing states, keep the states in scope, keep the latest row per id, type the attributes.

    The state filter runs before deduplication, so an id first seen in a kept
    state and later elsewhere keeps its in-scope row.
    """
    fixes = sized_broadcast(latest_state_fixes(state_fixes), FIX_BROADCAST_ROWS)
    filled = (businesses.join(fixes, businesses["business_id"] == fixes["__fix_id"], "left")
              .withColumn("state", F.coalesce(F.col("state"), F.col("__fix_state")))
              .drop("__fix_id", "__fix_state"))
    kept = filled.where(F.col("state").isin(list(states)))
    attrs = F.col("attributes")
    typed = kept.select(
        "business_id", "name", "address", "city", "state", "postal_code", "latitude", "longitude", "stars",
        "review_count", "categories", "seq",
        literal_scalar(map_value(attrs, "RestaurantsAttire")).alias("attire"),
        literal_scalar(map_value(attrs, "NoiseLevel")).alias("noise_level"),
        literal_true_keys(map_value(attrs, "Ambience")).alias("ambience"),
        literal_true_keys(map_value(attrs, "BusinessParking")).alias("parking"))
    latest = latest_per_key(typed, ["business_id"], "seq")
    return (latest.withColumn("ambience", append_if_absent("ambience", "attire"))
            .select(*BUSINESS_COLUMNS))


def clean_reviews(reviews: DataFrame, business_keys: DataFrame) -> DataFrame:
    """Reviews of kept businesses with a known user, one row per review_id."""
    kept = (reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .join(business_keys, "business_id", "left_semi")
            .select(*reviews.columns))
    return one_per_key(kept, ["review_id"])


def clean_tips(tips: DataFrame, business_keys: DataFrame, reviewer_keys: DataFrame) -> DataFrame:
    """Earliest tip (null date first) per business and user, both of them kept."""
    kept = (tips.join(business_keys, "business_id", "left_semi")
            .join(reviewer_keys, "user_id", "left_semi")
            .select(*tips.columns))
    return earliest_per_key(kept, ["business_id", "user_id"], "date").select(*tips.columns)


def explode_checkins(checkins: DataFrame) -> DataFrame:
    """One row per check-in time of a comma-separated list; blank or invalid pieces are dropped."""
    piece = F.explode(F.split(F.col("date"), ",")).alias("piece")
    parsed = parse_wall_time(F.trim(F.col("piece")))
    return (checkins.where(F.col("date").isNotNull())
            .select("business_id", piece)
            .select("business_id", parsed.alias("checkin_ts"))
            .where(F.col("checkin_ts").isNotNull()))


def clean_checkins(checkins: DataFrame, business_keys: DataFrame) -> DataFrame:
    """Distinct (business_id, checkin_ts) events of kept businesses."""
    kept = checkins.join(business_keys, "business_id", "left_semi")
    return explode_checkins(kept).distinct()


def clean_users(users: DataFrame, reviewer_keys: DataFrame) -> DataFrame:
    """Users with a kept review, exact copies removed, sign-up and social columns dropped."""
    return users.join(reviewer_keys, "user_id", "left_semi").select(*USER_COLUMNS).distinct()


def checkin_hour_profile(events: DataFrame) -> DataFrame:
    """Check-in events by day of week (1 = Monday) and hour of day."""
    return (events.groupBy((F.weekday("checkin_ts") + 1).alias("dow"), F.hour("checkin_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("checkins"))
            .select(F.col("dow").cast("int"), F.col("hour").cast("int"), "checkins"))


def attribute_summary(businesses: DataFrame) -> DataFrame:
    """Per state, kind (ambience, parking) and tag: businesses whose list holds the tag."""
    kinds = F.array(F.struct(F.lit("ambience").alias("kind"), F.array_distinct("ambience").alias("tags")),
                    F.struct(F.lit("parking").alias("kind"), F.array_distinct("parking").alias("tags")))
    return (businesses.select("state", F.inline(kinds))
            .select("state", "kind", F.explode("tags").alias("tag"))
            .groupBy("state", "kind", "tag").agg(F.count(F.lit(1)).alias("businesses")))


def flatten_export(export: DataFrame) -> DataFrame:
    """The directory export as a flat table that any tool can load: text and numbers only, no nulls in text.

    The export carries its columns twice under the same names, the second time
    empty; the first ones are kept.  Attributes and opening hours become JSON
    text, where an attribute given as the text ``None`` is null.  All other
    missing text reads ``None``.  Repeated rows are all kept.
    """
    first = project_leading_columns(export, EXPORT_WIDTH)
    flat = (first.withColumn("attributes", map_as_text(map_sentinel_to_null("attributes", MISSING)))
            .withColumn("hours", map_as_text("hours")))
    return fill_nulls(flat, MISSING)


class DirectoryChain:
    """The five cleaning jobs, each reading the key tables that the jobs before it published under ``root``.

    A finished job is not run again unless one of its input tables, or of the
    jobs it builds on, has changed since.
    """

    #: Each job with the raw tables it reads and the jobs it needs.
    JOBS = {
        "business": (("businesses", "state_fixes"), ()),
        "reviews": (("biz_reviews",), ("business",)),
        "users": (("biz_users",), ("reviews",)),
        "tips": (("biz_tips",), ("business", "reviews")),
        "checkins": (("biz_checkins",), ("business",)),
    }

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, catalog_prefix: str | None = None):
        """``catalog_prefix``, when given, also names the two key tables in the session catalog
        (``<prefix>_business_keys``, ``<prefix>_reviewer_keys``) so other jobs can read them by name."""
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.root = root.rstrip("/")
        self.catalog_prefix = catalog_prefix

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _marker(self, job: str) -> str:
        return f"{self.root}/_done/{job}"

    def needed(self, job: str) -> list[str]:
        """A job and all it builds on, in order."""
        found = {job}
        for later in reversed(list(self.JOBS)):
            if later in found:
                found.update(self.JOBS[later][1])
        return [j for j in self.JOBS if j in found]

    def _inputs(self, job: str) -> str:
        """The state of every raw table that a job's result depends on."""
        tables = [t for j in self.needed(job) for t in self.JOBS[j][0]]
        return "\n".join(f"{t} {storage.fingerprint(self.spark, table_path(self.tables.tables_dir, t))}" for t in tables)

    def done(self, job: str) -> bool:
        marker = self._marker(job)
        return storage.exists(self.spark, marker) and storage.read_text(self.spark, marker) == self._inputs(job)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def run_business(self) -> None:
        t = self.tables
        write_parquet(clean_businesses(t.businesses, t.state_fixes), self.path("business"))
        publish_key_table(self.read("business"), "business_id", self.path("business_keys"))
        self._name("business_keys")

    def run_reviews(self) -> None:
        write_parquet(clean_reviews(self.tables.biz_reviews, self.read("business_keys")), self.path("reviews"))
        publish_key_table(self.read("reviews"), "user_id", self.path("reviewer_keys"))
        self._name("reviewer_keys")

    def _name(self, table: str) -> None:
        if self.catalog_prefix:
            register_table(self.spark, f"{self.catalog_prefix}_{table}", self.path(table))

    def run_users(self) -> None:
        write_parquet(clean_users(self.tables.biz_users, self.read("reviewer_keys")), self.path("users"))

    def run_tips(self) -> None:
        tips = clean_tips(self.tables.biz_tips, self.read("business_keys"), self.read("reviewer_keys"))
        write_parquet(tips, self.path("tips"))

    def run_checkins(self) -> None:
        write_parquet(clean_checkins(self.tables.biz_checkins, self.read("business_keys")), self.path("checkins"))

    def run(self, until: str | None = None, stop_after: str | None = None) -> None:
        """Run unfinished jobs in order: all of them, or only ``until`` and what it needs.

        ``stop_after`` ends the run after that job, as if the process had
        stopped there; a later call resumes with the next job.
        """
        for job in self.needed(until) if until else self.JOBS:
            if not self.done(job):
                inputs = self._inputs(job)
                getattr(self, f"run_{job}")()
                storage.write_text(self.spark, self._marker(job), inputs)
            if job == stop_after:
                return

    def counts(self) -> DataFrame:
        parts = []
        for table in ("business", "business_keys", "reviews", "reviewer_keys", "users", "tips", "checkins"):
            parts.append(self.read(table).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(table).alias("table_name"), "row_count"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _chain(spark: SparkSession, tables_dir: str, until: str) -> DirectoryChain:
    chain = DirectoryChain(spark, tables_dir, fresh_dir(spark, "directory"), catalog_prefix="directory")
    chain.run(until=until)
    return chain


def run_etl_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir, "business").read("business")


def run_etl_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir, "reviews").read("reviews")


def run_etl_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir, "users").read("users")


def run_etl_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir, "tips").read("tips")


def run_etl_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir, "checkins").read("checkins")


def run_biz_cleaning_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the chain with a stop after the reviews job, resume it, run it again; report row counts."""
    root = fresh_dir(spark, "directory")
    DirectoryChain(spark, tables_dir, root).run(stop_after="reviews")
    DirectoryChain(spark, tables_dir, root).run()
    chain = DirectoryChain(spark, tables_dir, root)
    chain.run()
    return chain.counts()


def run_business_attribute_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return attribute_summary(clean_businesses(t.businesses, t.state_fixes))


def run_checkin_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkin_hour_profile(run_etl_checkins(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the deterministic directory jobs.

ETL_BUSINESS_SQL = r"""
WITH fixes AS (
  SELECT business_id, arg_max(upper(trim(state)), (noted_at, upper(trim(state)))) AS fix_state
  FROM state_fixes GROUP BY business_id
), filled AS (
  SELECT b.* REPLACE (coalesce(b.state, f.fix_state) AS state)
  FROM businesses b LEFT JOIN fixes f ON b.business_id = f.business_id
), kept AS (
  SELECT * FROM filled WHERE state IN ('GA', 'MA', 'TX', 'MO', 'CA', 'FL', 'NY', 'NJ', 'PA', 'WA')
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) = 1
), typed AS (
  SELECT *,
    CASE WHEN trim(attributes['RestaurantsAttire']) = 'None' THEN NULL
         WHEN regexp_matches(attributes['RestaurantsAttire'], '^\s*u?[''"](.*)[''"]\s*$')
         THEN regexp_extract(attributes['RestaurantsAttire'], '^\s*u?[''"](.*)[''"]\s*$', 1)
         ELSE attributes['RestaurantsAttire'] END AS attire,
    CASE WHEN trim(attributes['NoiseLevel']) = 'None' THEN NULL
         WHEN regexp_matches(attributes['NoiseLevel'], '^\s*u?[''"](.*)[''"]\s*$')
         THEN regexp_extract(attributes['NoiseLevel'], '^\s*u?[''"](.*)[''"]\s*$', 1)
         ELSE attributes['NoiseLevel'] END AS noise_level,
    CASE WHEN regexp_matches(attributes['Ambience'], '^\s*\{.*\}\s*$')
         THEN regexp_extract_all(attributes['Ambience'], 'u?[''"]([^''"]*)[''"]\s*:\s*True\b', 1) END AS amb,
    CASE WHEN regexp_matches(attributes['BusinessParking'], '^\s*\{.*\}\s*$')
         THEN regexp_extract_all(attributes['BusinessParking'], 'u?[''"]([^''"]*)[''"]\s*:\s*True\b', 1) END AS parking
  FROM kept
)
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, categories,
       noise_level,
       CASE WHEN amb IS NOT NULL AND attire IS NOT NULL AND NOT list_contains(amb, attire)
            THEN list_append(amb, attire) ELSE amb END AS ambience,
       parking
FROM typed
"""

_KEPT_BUSINESS_IDS_SQL = f"(SELECT business_id FROM ({ETL_BUSINESS_SQL}))"

ETL_CHECKINS_SQL = f"""
SELECT DISTINCT business_id, ts AS checkin_ts FROM (
  SELECT business_id, try_strptime(trim(piece), '%Y-%m-%d %H:%M:%S') AS ts
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS piece
        FROM biz_checkins WHERE date IS NOT NULL AND business_id IN {_KEPT_BUSINESS_IDS_SQL})
) WHERE ts IS NOT NULL
"""

ETL_REVIEWS_SQL = f"""
SELECT * FROM biz_reviews
WHERE user_id IS NOT NULL AND business_id IN {_KEPT_BUSINESS_IDS_SQL}
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY user_id NULLS FIRST, business_id NULLS FIRST,
    stars NULLS FIRST, useful NULLS FIRST, funny NULLS FIRST, cool NULLS FIRST, text NULLS FIRST,
    date NULLS FIRST) = 1
"""

_KEPT_REVIEWER_IDS_SQL = f"(SELECT DISTINCT user_id FROM ({ETL_REVIEWS_SQL}))"

ETL_USERS_SQL = f"""
SELECT DISTINCT user_id, name, review_count, useful, funny, cool, average_stars
FROM biz_users WHERE user_id IN {_KEPT_REVIEWER_IDS_SQL}
"""

ETL_TIPS_SQL = f"""
SELECT user_id, business_id, text, date, compliment_count FROM biz_tips
WHERE business_id IN {_KEPT_BUSINESS_IDS_SQL} AND user_id IN {_KEPT_REVIEWER_IDS_SQL}
QUALIFY row_number() OVER (PARTITION BY business_id, user_id
                           ORDER BY date NULLS FIRST, text NULLS FIRST, compliment_count NULLS FIRST) = 1
"""

CHECKIN_HOUR_PROFILE_SQL = f"""
SELECT isodow(checkin_ts)::INTEGER AS dow, hour(checkin_ts)::INTEGER AS hour, count(*) AS checkins
FROM ({ETL_CHECKINS_SQL}) GROUP BY ALL
"""

BUSINESS_ATTRIBUTE_SUMMARY_SQL = f"""
WITH b AS ({ETL_BUSINESS_SQL}),
tags AS (
  SELECT state, 'ambience' AS kind, unnest(list_distinct(ambience)) AS tag FROM b
  UNION ALL
  SELECT state, 'parking' AS kind, unnest(list_distinct(parking)) AS tag FROM b
)
SELECT state, kind, tag, count(*) AS businesses FROM tags GROUP BY ALL
"""

BIZ_CLEANING_CHAIN_SQL = f"""
SELECT 'business' AS table_name, count(*) AS row_count FROM ({ETL_BUSINESS_SQL})
UNION ALL SELECT 'business_keys', count(DISTINCT business_id) FROM ({ETL_BUSINESS_SQL})
UNION ALL SELECT 'reviews', count(*) FROM ({ETL_REVIEWS_SQL})
UNION ALL SELECT 'reviewer_keys', count(*) FROM {_KEPT_REVIEWER_IDS_SQL}
UNION ALL SELECT 'users', count(*) FROM ({ETL_USERS_SQL})
UNION ALL SELECT 'tips', count(*) FROM ({ETL_TIPS_SQL})
UNION ALL SELECT 'checkins', count(*) FROM ({ETL_CHECKINS_SQL})
"""
