"""Round trips through the file and database sources, on small rows built here (made up for the tests)."""

import uuid

import pytest
from pyspark.sql import types as T

from pitchside.session import fresh_dir
from pitchside.sources import files, sinks, storage

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("note", T.StringType()), T.StructField("score", T.DoubleType())])
ROWS = [(1, "  padded ", 'says "hi", then\nleaves', 1.5), (2, "", None, None), (3, None, "<&> é 😀", -2.0)]


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_csv_round_trip_keeps_nulls_empty_text_and_padding(spark, df):
    path = fresh_dir(spark, "csv")
    sinks.write_quoted_csv_file(df, path)
    assert sorted(files.read_csv(spark, path, SCHEMA).collect()) == sorted(df.collect())
    other = fresh_dir(spark, "csv2")
    sinks.write_csv(df, other)
    assert sorted(files.read_csv(spark, other, SCHEMA).collect()) == sorted(df.collect())


def test_jsonl_round_trip_writes_nulls(spark, df):
    path = fresh_dir(spark, "jsonl")
    sinks.write_jsonl(df, path, explicit_nulls=True)
    text = "".join(r[0] for r in spark.read.text(path).collect())
    assert '"note":null' in text
    assert sorted(files.read_json_lines(spark, path, SCHEMA).collect()) == sorted(df.collect())


def test_xml_round_trip(spark, df):
    path = fresh_dir(spark, "xml")
    df.write.format("xml").option("rowTag", "row").option("rootTag", "rows").save(path)
    assert sorted(files.read_xml(spark, path, SCHEMA).collect()) == sorted(df.collect())


def test_mixed_folder_reads_by_extension_and_rejects_unknown(spark, df):
    folder = fresh_dir(spark, "mixed")
    stage = fresh_dir(spark, "stage")
    df.where("id = 1").coalesce(1).write.parquet(f"{stage}/p")
    df.where("id = 2").coalesce(1).write.option("ignoreNullFields", "false").json(f"{stage}/j")
    for src, ext in ((f"{stage}/p", "parquet"), (f"{stage}/j", "JSON")):
        data = [p for p in storage.list_files(spark, src) if p.rsplit("/", 1)[-1].startswith("part-")]
        storage.move_into(spark, data[0], f"{folder}/rows-{ext}.{ext}")
    assert sorted(r["id"] for r in files.read_mixed_folder(spark, folder, SCHEMA).collect()) == [1, 2]
    storage.write_text(spark, f"{folder}/notes.txt", "x")
    with pytest.raises(ValueError, match="notes.txt"):
        files.read_mixed_folder(spark, folder, SCHEMA)


def test_tolerant_reader_sets_aside_malformed_lines(spark):
    root = fresh_dir(spark, "tolerant")
    good = '{"id": 1, "name": "a", "note": null, "score": 1.0}'
    storage.write_text(spark, f"{root}/review-Ohio/1.json",
                       "\n".join([good, good[:20], "plain text", '{"id": "x"}', ""]) + "\n")
    rows, rejects = files.read_review_shards_tolerant(spark, root, SCHEMA)
    assert [(r["id"], r["state"], r["source_file"]) for r in rows.collect()] == [(1, "Ohio", "review-Ohio/1.json")]
    assert sorted(r["line"] for r in rejects.collect()) == sorted([good[:20], "plain text", '{"id": "x"}'])


def test_long_numeric_ids_stay_exact_in_json_documents(spark):
    path = fresh_dir(spark, "docs")
    storage.write_text(spark, f"{path}/a.json", '[\n{"user_id": 123456789012345678901, "n": 1},\n{"user_id": 2, "n": 2}\n]\n')
    got = files.read_json_documents(spark, path, T.StructType([T.StructField("user_id", T.StringType()),
                                                               T.StructField("n", T.LongType())])).collect()
    assert sorted(r["user_id"] for r in got) == ["123456789012345678901", "2"]


def test_json_documents_with_a_record_on_each_line_are_split_across_tasks(spark):
    path, schema = fresh_dir(spark, "docs"), "id string, n long, tags array<struct<name:string>>"
    schema = T.StructType.fromDDL(schema)
    record = '{"id": 1.%d0, "n": %d, "tags": [{"name": "}, {\\"["}, {"name": null}]}'
    lines = [record % (i, i) for i in range(90_000)]
    storage.write_text(spark, f"{path}/large.json", "[\n" + ",\n".join(lines) + "\n]\n")
    got = files.read_json_documents(spark, path, schema)
    assert got.rdd.getNumPartitions() > 1
    assert got.count() == 90_000 and got.select("id").distinct().count() == 90_000
    # Other layouts: several records on a line, a record over several lines, none, and a single line.
    for name, text in {"pairs": "[\n" + lines[0] + "," + lines[1] + ",\n" + lines[2] + "\n]", "spread": '[\n{\n"id": 7,\n"n": 5\n}\n]',
                       "none": "[\n]\n", "single": f"[{lines[3]},{lines[4]}]"}.items():
        storage.write_text(spark, f"{path}/{name}.json", text)
    got = files.read_json_documents(spark, path, schema)
    assert got.count() == 90_006
    assert [r["id"] for r in got.where("n = 3").collect()] == ["1.30", "1.30"]
    assert got.where("n = 3").first()["tags"][0]["name"] == '}, {"['


# Documents broken on purpose, made up for this test: cut off, with a value of the wrong type, and without a colon.
@pytest.mark.parametrize("text", ['[\n{"n": 1},\n{"n": 2},\n', '[\n{"n": 1},\n{"n": "x"}\n]\n', '[\n{"n": 1},\n{"n" 2}\n]\n'])
def test_malformed_json_documents_fail(spark, text):
    path = fresh_dir(spark, "docs")
    storage.write_text(spark, f"{path}/a.json", text)
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_json_documents(spark, path, T.StructType.fromDDL("n long")).collect()


def test_shards_below_an_odd_folder_name_report_relative_paths_and_bad_lines_fail(spark, tmp_path):
    folder = tmp_path / "all reviews+é%20x" / "review-New York"
    folder.mkdir(parents=True)
    (folder / "1.json").write_text('{"user_id": "1", "rating": 5}\n')
    root = str(folder.parent)
    row = files.read_review_shards(spark, root).first()
    assert (row["source_file"], row["state"], row["rating"]) == ("review-New York/1.json", "New York", 5)
    (folder / "2.json").write_text('{"user_id": broken\n')
    with pytest.raises(Exception, match="MALFORMED|Malformed|malformed"):
        files.read_review_shards(spark, root).collect()
