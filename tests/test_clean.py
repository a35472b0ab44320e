"""Cleaning helpers and catalog key tables, on small rows built here (made up for the tests)."""

from pyspark.sql import functions as F

from pitchside.operators import clean
from pitchside.plans import directory
from pitchside.plans.directory import DirectoryChain
from pitchside.session import fresh_dir


def test_leading_columns_nulls_and_placeholders(spark):
    df = spark.createDataFrame([(1, "a", None, 1), (2, None, "SD", 2)], "id int, s string, t string, id2 int")
    assert clean.project_leading_columns(df.toDF("id", "s", "t", "id"), 2).columns == ["id", "s"]
    assert clean.drop_nulls(df, ["s"]).count() == 1
    assert [r["s"] for r in clean.fill_nulls(df, "x", ["s"]).orderBy("id").collect()] == ["a", "x"]
    filled = clean.fill_where(df, "t", "none", F.col("id") == 1).orderBy("id").collect()
    assert [r["t"] for r in filled] == ["none", "SD"]
    assert [r["t"] for r in clean.sentinel_to_null(df, "t", "SD").collect()] == [None, None]


def test_widen_and_stringify_maps(spark):
    df = spark.createDataFrame([({"b": "2", "a": "1"},), (None,), ({},)], "m map<string,string>")
    wide = clean.widen_map(df, "m").collect()
    assert [(r["a"], r["b"]) for r in wide] == [("1", "2"), (None, None), (None, None)]
    assert df.select(clean.map_as_text("m")).first()[0] == '{"a":"1","b":"2"}'


def test_union_shards_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([("y", 2.0)], "s string, v double")
    rows = clean.union_shards([a, b, a]).collect()
    assert len(rows) == 3 and set(rows[0].asDict()) == {"id", "s", "v"}


def test_key_tables_are_named_in_the_catalog(spark, small_dir):
    chain = DirectoryChain(spark, small_dir, fresh_dir(spark, "named"), catalog_prefix="smoke")
    chain.run(until="reviews")
    assert spark.table("smoke_business_keys").count() == chain.read("business_keys").count()
    assert spark.table("smoke_reviewer_keys").count() == chain.read("reviewer_keys").count()


def test_sites_store_merge_equals_one_clean_and_repeats_are_no_ops(spark, small_dir):
    import oracle
    from pitchside.plans import sites
    from pitchside.sources.tables import Tables
    t = Tables(spark, small_dir)
    store = sites.SitesStore(spark, fresh_dir(spark, "store"), t.venues, buckets=4)
    first = store.merge(t.place_sites.where("seq % 3 = 0"))
    second = store.merge(t.place_sites)
    assert store.merge(t.place_sites) == second and second != first
    got = oracle.spark_rows(store.sites())[1]
    want = oracle.spark_rows(sites.sites_frame(spark, small_dir))[1]
    assert oracle.same_rows(got, want)


def test_only_needed_directory_jobs_run_and_changed_input_runs_them_again(spark, tmp_path):
    tables = str(tmp_path / "tables")
    business = spark.createDataFrame(
        [("b1", "GA", None, 1)], "business_id string, state string, attributes map<string,string>, seq long")
    checkins = spark.createDataFrame([("b1", "2020-01-01 00:00:00"), ("b2", "2020-01-01 00:00:00")], "business_id string, date string")
    runs = []

    class Recorded(DirectoryChain):
        def run_business(self):
            runs.append("business")
            business.select("business_id").write.mode("overwrite").parquet(self.path("business_keys"))

        def run_checkins(self):
            runs.append("checkins")
            super().run_checkins()

    for name, df in (("businesses", business), ("state_fixes", business), ("biz_checkins", checkins)):
        df.write.parquet(f"{tables}/{name}.parquet")
    chain = Recorded(spark, tables, str(tmp_path / "out"))
    chain.run(until="checkins")
    chain.run(until="checkins")
    assert runs == ["business", "checkins"]
    assert chain.read("checkins").count() == 1
    checkins.union(checkins.limit(1)).write.mode("overwrite").parquet(f"{tables}/biz_checkins.parquet")
    chain.run(until="checkins")
    assert runs == ["business", "checkins", "checkins"]


def test_flat_export_keeps_odd_values_as_json(spark):
    schema = ("business_id string, name string, address string, city string, state string, postal_code string, latitude double, "
              "longitude double, stars double, review_count long, is_open long, attributes map<string,string>, categories string, "
              "hours map<string,string>")
    text = 'a"b\\c/d\t\n\x01é😀 '
    rows = [("b", text, "", None, " ", "1", 1.0, None, 4.5, 2, 1, {"é": "None", "Z": " None", "a": None, "b": text}, None, {"Mon": "None", "Fri": None}),
            ("b", None, "x", "y", "z", "1", 1.0, 2.0, 4.5, 2, 1, {}, "c", None)]
    own = spark.createDataFrame(rows, schema)
    twice = own.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in own.schema])
    flat = directory.flatten_export(twice)
    assert flat.columns == own.columns
    odd, plain = flat.orderBy("city").collect()
    assert (odd.name, odd.address, odd.city, odd.state, odd.longitude, odd.categories) == (text, "", "None", " ", None, "None")
    assert odd.attributes == '{"Z":" None","a":null,"b":"a\\"b\\\\c/d\\t\\n\\u0001é😀 ","é":null}'
    assert odd.hours == '{"Fri":null,"Mon":"None"}'
    assert (plain.name, plain.attributes, plain.hours) == ("None", "{}", "None")
    assert directory.flatten_export(twice.limit(0)).count() == 0
