"""Ratings reports against SQL at sf0.01, plus worked cases on built rows."""

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import ratings as R
from cohortlens.plans import reference_sql
from cohortlens.sources.schemas import FILMS_SCHEMA, RATINGS_SCHEMA
from tests.oracle import assert_same_rows, duck_connection

CASES = [
    ("global_rating_counts", R.global_rating_counts_from_tables),
    ("item_rating_counts", R.item_rating_counts_from_tables),
    ("rating_histograms", R.rating_histograms_from_tables),
    ("film_rating_histograms", R.film_rating_histograms_from_tables),
    ("film_rating_summary", R.film_rating_summary_from_tables),
    ("top_rated_films", R.top_rated_films_from_tables),
    ("latest_user_film_ratings", R.latest_user_film_ratings_from_tables),
    ("rating_times_formatted", R.rating_times_formatted_from_tables),
    ("monthly_rating_counts", R.monthly_rating_counts_from_tables),
    ("delimited_ratings_round_trip", R.delimited_ratings_round_trip_from_tables),
    ("rating_validation_report", R.rating_validation_report_from_tables),
    ("user_rating_profiles", R.user_rating_profiles_from_tables),
    ("release_decade_histograms", R.release_decade_histograms_from_tables),
]


@pytest.mark.parametrize("name,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, fn):
    assert_same_rows(fn(spark, sf001), duck_connection(sf001), reference_sql(name))


@pytest.mark.parametrize("name,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, fn):
    assert_same_rows(fn(spark, odd), duck_connection(odd), reference_sql(name))


def _frames(spark, rows, films=((7, "Seven", "01-Jan-1990"), (8, "Eight", ""))):
    return (spark.createDataFrame(rows, RATINGS_SCHEMA),
            spark.createDataFrame(list(films), FILMS_SCHEMA))


def test_histogram_worked_case(spark):
    ratings, films = _frames(spark, [(1, 7, 1, 10), (2, 7, 1, 11), (3, 7, 5, 12), (4, 8, 3, 13),
                                     (5, 8, 5, 14), (6, 8, None, 15)])
    row = R.rating_histograms(ratings, films, item_id=7).collect()[0]
    assert row.hist_film == [2, 1] and row.hist_all == [2, 1, 2]
    row = R.rating_histograms(ratings, films, item_id=7, bins=(1, 2, 3, 4, 5)).collect()[0]
    assert row.hist_film == [2, 0, 0, 0, 1] and row.hist_all == [2, 0, 1, 0, 2]
    row = R.rating_histograms(ratings, films, item_id=99).collect()[0]
    assert row.hist_film == [] and row.hist_all == [2, 1, 2]


def test_histogram_laws_at_scale(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    row = R.rating_histograms_from_tables(spark, sf001).collect()[0]
    assert sum(row.hist_all) == ratings.where(F.col("rating").isNotNull()).count()
    assert all(x > 0 for x in row.hist_all + row.hist_film)
    counts = [r.n for r in R.item_rating_counts_from_tables(spark, sf001).orderBy("rating").collect()]
    assert counts == row.hist_film


def test_latest_ratings_merge_is_idempotent_and_order_free(spark, tmp_path):
    rows = [(1, 7, 3, 100), (1, 7, 4, 200), (1, 7, 2, 200), (1, 7, 4, 200), (2, 8, 5, None),
            (2, 8, 1, 50), (3, None, 2, 10)]
    ratings, _ = _frames(spark, rows)
    once = R.latest_user_film_ratings(spark, ratings, str(tmp_path / "a"))
    split = R.latest_user_film_ratings(spark, ratings, str(tmp_path / "b"), batches=3)
    want = {(1, 7, 4, 200, 3), (2, 8, 1, 50, 1)}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in split.collect()} == want
    again = R.latest_user_film_ratings(spark, ratings, str(tmp_path / "a"))
    assert {tuple(r) for r in again.collect()} == want


def test_validation_counts_sum_to_rows(spark, tmp_path):
    rows = [(1, 7, 3, 100), (1, 7, 3, 100), (1, 7, 3, 100), (1, None, 3, 1), (1, 9, 3, 1),
            (1, 7, None, 1), (1, 7, 0, 1), (1, 7, 2, None), (1, 7, 2, None)]
    ratings, films = _frames(spark, rows)
    report = dict(R.rating_validation_report(ratings, films).collect())
    assert report == {"valid": 1, "repeated_row": 2, "null_item": 1, "unknown_item": 1,
                      "null_rating": 1, "bad_rating": 1, "null_time": 2}
    assert R.write_rating_validation(ratings, films, f"{tmp_path}/bad", f"{tmp_path}/good") == report
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/good").collect()] == [(1, 7, 3, 100)]
    assert spark.read.parquet(f"{tmp_path}/bad").agg(F.sum("copies")).first()[0] == 8


def test_approximate_distinct_raters_within_bound(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    exact = dict(ratings.where("item_id IS NOT NULL AND rating IS NOT NULL").groupBy("item_id")
                 .agg(F.count_distinct("user_id")).collect())
    approx = dict(R.approx_distinct_raters_per_film(ratings).collect())
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= max(0.05 * v, 2) for k, v in exact.items())


def test_approximate_quantiles_within_rank_bound(spark, sf001):
    import math
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    times = {}
    for r in ratings.where("item_id IS NOT NULL AND rating IS NOT NULL AND unix_epoch_time IS NOT NULL") \
            .select("item_id", "unix_epoch_time").collect():
        times.setdefault(r[0], []).append(r[1])
    for r in R.approx_rating_time_quantiles(ratings).collect():
        t = sorted(times[r.item_id])
        n = len(t)
        assert r.n == n
        for value, p in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(t) if x == value]
            assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_release_year_forms(spark):
    df = spark.createDataFrame([("22-Oct-1989",), ("",), (None,), ("1989",), ("2-Oct-1989",)], "d string")
    got = [r[0] for r in df.select(R.release_year("d")).collect()]
    assert got == [1989, None, None, None, None]


def test_delimited_round_trip_keeps_nulls_and_empty_dates(spark, tmp_path):
    ratings, films = _frames(spark, [(1, None, 3, 100), (None, 7, None, None)],
                             films=((7, "Seven, The", ""), (8, "Пёс | x", None)))
    back_r, back_f = R.delimited_round_trip(spark, ratings, films, str(tmp_path))
    assert sorted(back_r.collect(), key=str) == sorted(ratings.collect(), key=str)
    assert sorted(map(tuple, back_f.collect())) == [(7, "Seven, The", None), (8, "Пёс | x", None)]


def test_failed_merge_folder_is_skipped_and_not_reused(spark, tmp_path):
    rows = [(1, 7, 3, 100), (1, 7, 4, 200)]
    ratings, _ = _frames(spark, rows)
    table = tmp_path / "t"
    R.latest_user_film_ratings(spark, ratings.limit(1), str(table))
    # A folder as a write that died before committing would leave it.
    (table / "snapshot=1").mkdir()
    (table / "snapshot=1" / "part-00000.parquet").write_bytes(b"not parquet")
    got = R.latest_user_film_ratings(spark, ratings, str(table))
    assert {tuple(r) for r in got.collect()} == {(1, 7, 4, 200, 2)}
    assert (table / "snapshot=2" / "_SUCCESS").exists()


def test_session_time_zone_formatting(spark):
    ratings, _ = _frames(spark, [(1, 7, 3, 0), (1, 7, 3, None)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        local = [r.rated_at for r in R.rating_times_formatted(ratings, session_time_zone=True).collect()]
        utc = [r.rated_at for r in R.rating_times_formatted(ratings).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == ["1970-01-01 09:00:00", None]
    assert utc == ["1970-01-01 00:00:00", None]
