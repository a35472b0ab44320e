"""Every job that states its result as reference SQL must return exactly those rows."""

import os

import pytest

import oracle

JOBS = oracle.discover()


@pytest.fixture(scope="module")
def duck(small_dir):
    return oracle.duck_connection(small_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, small_dir, duck, name):
    run, sql = JOBS[name]
    got_cols, got = oracle.spark_rows(run(spark, small_dir))
    want_cols, want = oracle.duck_rows(duck, sql)
    assert got_cols == want_cols
    assert oracle.same_rows(got, want), oracle.diff(got, want)


ODD_JOBS = ["etl_sites", "etl_business", "etl_reviews", "etl_checkins", "etl_tips", "etl_users", "rating_distribution",
            "null_profile", "duplicate_profile", "top_words", "top_ngrams", "sentiment_polarity", "quality_rollup",
            "recommend_batch", "kpi_negative_reviews", "boxplot_stats", "top_cooccurrences"]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    run, sql = JOBS[name]
    got_cols, got = oracle.spark_rows(run(spark, odd))
    want_cols, want = oracle.duck_rows(oracle.duck_connection(odd), sql)
    assert got_cols == want_cols
    assert oracle.same_rows(got, want), oracle.diff(got, want)
