"""Film-rating reports: histograms, per-film and per-user summaries, validation,
time formatting and the keyed latest-rating table.

Every function takes DataFrames with the ratings layout
``(user_id, item_id, rating, unix_epoch_time)`` and the films layout
``(item_id, item_title, release_date)``; the ``*_from_tables`` wrappers read
them from a folder of Parquet tables.  Aggregations always run before joins to
the film dimension, so hot films cost one partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import utc_datetime_text, utc_month_text
from cohortlens.operators import quality
from cohortlens.operators.histograms import bins_array, binned_counts, value_counts
from cohortlens.operators.merge import LatestRatingsTable
from cohortlens.session import scratch_path
from cohortlens.sources import delimited
from cohortlens.sources.tables import read_table

TARGET_FILM = 302
RATING_BINS = (1, 2, 3, 4, 5)


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def _films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "films")


def _valid(ratings: DataFrame) -> DataFrame:
    """Rows with a known-looking film and a rating in 1..5."""
    return ratings.where(F.col("item_id").isNotNull() & F.col("rating").between(1, 5))


# --- histograms -------------------------------------------------------------

def global_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rows per distinct non-null rating value, over all films."""
    return value_counts(ratings, "rating").select(F.col("rating").cast("int"), "n")


def item_rating_counts(ratings: DataFrame, films: DataFrame, item_id: int = TARGET_FILM) -> DataFrame:
    """Rows per rating value for one film; no rows when the film is unknown."""
    film = films.where(F.col("item_id") == item_id).select("item_id").distinct()
    rows = ratings.where((F.col("item_id") == item_id) & F.col("rating").isNotNull())
    return value_counts(rows.join(film, "item_id", "left_semi"), "rating") \
        .select(F.col("rating").cast("int"), "n")


def rating_histograms(ratings: DataFrame, films: DataFrame, item_id: int = TARGET_FILM,
                      bins: tuple[int, ...] | None = None) -> DataFrame:
    """One row ``(hist_film, hist_all)``.

    With ``bins=None`` only observed rating values get a position (a missing
    value shifts later counts left); with explicit bins every bin is reported,
    zero when empty.  Films serve only as an existence check for ``item_id``,
    evaluated as an uncorrelated EXISTS subquery.
    """
    per_value = ratings.where(F.col("rating").isNotNull()).groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(F.col("item_id") == item_id).alias("n_film"))
    if bins is not None:
        grid = per_value.sparkSession.createDataFrame([(int(b),) for b in bins], "rating int")
        per_value = grid.join(per_value, "rating", "left").select(
            "rating", F.coalesce("n_all", F.lit(0)).alias("n_all"),
            F.coalesce("n_film", F.lit(0)).alias("n_film"))
    # per_value has one row per rating value, so packing it is cheap.
    packed = F.sort_array(F.collect_list(F.struct("rating", "n_all", "n_film")))
    film = packed if bins is not None else F.filter(packed, lambda x: x["n_film"] > 0)
    known = films.where(F.col("item_id") == item_id).exists()
    empty = F.array().cast("array<bigint>")
    return per_value.agg(
        F.when(known, F.transform(film, lambda x: x["n_film"])).otherwise(empty)
        .cast("array<bigint>").alias("hist_film"),
        F.transform(packed, lambda x: x["n_all"]).cast("array<bigint>").alias("hist_all"))


def film_rating_histograms(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Five-bin histogram (ratings 1..5) for every film in the catalogue."""
    per_film = _valid(ratings).groupBy("item_id").agg(*binned_counts("rating", RATING_BINS))
    hist = bins_array(RATING_BINS)
    joined = films.select("item_id", "item_title").join(per_film, "item_id", "left").na.fill(
        0, [f"bin_{b}" for b in RATING_BINS])
    return joined.select("item_id", "item_title", hist.alias("hist"),
                         F.aggregate(hist, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_ratings"))


def _film_stats(ratings: DataFrame) -> DataFrame:
    """Per film: valid ratings, distinct raters and rating sum, in two
    partial-aggregated stages instead of a distinct-aggregate expansion."""
    per_pair = _valid(ratings).groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    return per_pair.groupBy("item_id").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"), F.sum("s").alias("rating_sum"))


def film_rating_summary(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per film: valid ratings, distinct raters and mean rating."""
    stats = _film_stats(ratings)
    joined = films.join(stats, "item_id", "left")
    n = F.coalesce(F.col("n_ratings"), F.lit(0)).cast("long")
    return joined.select(
        "item_id", "item_title", "release_date", n.alias("n_ratings"),
        F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"),
        F.when(n > 0, F.col("rating_sum") / n).cast("double").alias("mean_rating"))


def top_rated_films(ratings: DataFrame, films: DataFrame, k: int = 100, min_count: int = 50) -> DataFrame:
    """The ``k`` films with the highest mean among those with ``min_count``
    valid ratings or more, ranked 1..k."""
    summary = film_rating_summary(ratings, films).where(F.col("n_ratings") >= min_count)
    order = [F.round("mean_rating", 9).desc(), F.col("item_id").asc()]
    top = summary.orderBy(*order).limit(k)
    # At most k rows remain, so a global window is cheap here.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "item_id", "item_title", "n_ratings", "mean_rating")


def release_year(release_date: Column | str) -> Column:
    """Year of a ``dd-Mon-yyyy`` release date; null for any other form."""
    pattern = "^[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-([0-9]{4})$"
    col = F.col(release_date) if isinstance(release_date, str) else release_date
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, 2).cast("int"))


def release_decade_histograms(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Five-bin histograms by release decade; unknown years form a null group."""
    per_film = _valid(ratings).groupBy("item_id").agg(*binned_counts("rating", RATING_BINS))
    decades = films.select("item_id", (F.floor(release_year("release_date") / 10) * 10)
                           .cast("int").alias("decade")).distinct()
    joined = per_film.join(decades, "item_id")
    agg = joined.groupBy("decade").agg(
        *[F.sum(f"bin_{b}").alias(f"bin_{b}") for b in RATING_BINS],
        F.count(F.lit(1)).alias("n_films"))
    return agg.select("decade", bins_array(RATING_BINS).alias("hist"), F.col("n_films").cast("long"))


# --- per-row and per-user reports -----------------------------------------

def rating_times_formatted(ratings: DataFrame, session_time_zone: bool = False) -> DataFrame:
    """Every rating with ``rated_at`` = its epoch time as ``yyyy-MM-dd HH:mm:ss``,
    in UTC, or in the session time zone when ``session_time_zone`` is set."""
    text = F.from_unixtime("unix_epoch_time", "yyyy-MM-dd HH:mm:ss") if session_time_zone \
        else utc_datetime_text("unix_epoch_time")
    return ratings.select("user_id", "item_id", "rating", "unix_epoch_time", text.alias("rated_at"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rows per UTC month (``yyyy-MM``) and rating value."""
    rows = ratings.where(F.col("rating").isNotNull() & F.col("unix_epoch_time").isNotNull())
    return rows.groupBy(utc_month_text("unix_epoch_time").alias("month"), "rating") \
        .agg(F.count(F.lit(1)).alias("n"))


def user_rating_profiles(ratings: DataFrame) -> DataFrame:
    """Per user: valid ratings, distinct films, mean rating, first and last time."""
    per_pair = _valid(ratings).groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
        F.min("unix_epoch_time").alias("t0"), F.max("unix_epoch_time").alias("t1"))
    return per_pair.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_films"),
        (F.sum("s") / F.sum("n")).cast("double").alias("mean_rating"),
        F.min("t0").alias("first_time"), F.max("t1").alias("last_time"))


def approx_distinct_raters_per_film(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per film (relative s.d. ``rsd``)."""
    rows = ratings.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull())
    return rows.groupBy("item_id").agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_users"))


def approx_rating_time_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of rating times per film, from
    mergeable quantile sketches (rank error about ``1/accuracy``)."""
    rows = ratings.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull()
                         & F.col("unix_epoch_time").isNotNull())
    q = F.percentile_approx("unix_epoch_time", [0.5, 0.9], accuracy)
    agg = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("item_id", "n", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"))


# --- validation ---------------------------------------------------------------

RATING_COLUMNS = ["user_id", "item_id", "rating", "unix_epoch_time"]
RATING_FAULTS = ("null_item", "unknown_item", "null_rating", "bad_rating", "null_time")


def validate_ratings(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Distinct ratings rows with ``rows``, ``reason`` and surplus ``copies``."""
    collapsed = quality.collapse_copies(ratings, RATING_COLUMNS)
    known = films.select("item_id").distinct().withColumn("known", F.lit(True))
    tagged = collapsed.join(known, "item_id", "left")
    conditions = (F.col("item_id").isNull(), F.col("known").isNull(), F.col("rating").isNull(),
                  ~F.col("rating").between(1, 5), F.col("unix_epoch_time").isNull())
    reason = quality.first_reason(list(zip(RATING_FAULTS, conditions, strict=True)))
    return quality.assign_reason(tagged, reason)


def rating_validation_report(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Rows per validation reason; the counts sum to the number of rows."""
    return quality.reason_counts(validate_ratings(ratings, films))


def write_rating_validation(ratings: DataFrame, films: DataFrame, quarantine_path: str, clean_path: str) -> dict[str, int]:
    """Write quarantined and clean ratings; returns the rows per reason, counted while they were checked."""
    return quality.write_validated(validate_ratings(ratings, films), RATING_COLUMNS, RATING_FAULTS, quarantine_path, clean_path)


# --- delimited files and the latest-rating table ----------------------------

def delimited_round_trip(spark: SparkSession, ratings: DataFrame, films: DataFrame,
                         folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ratings (tab-separated) and films (pipe-separated) under
    ``folder`` and read both back with declared nullable schemas."""
    delimited.write_ratings_tsv(ratings, f"{folder}/ratings")
    delimited.write_films_psv(films, f"{folder}/films")
    return (delimited.read_ratings_tsv(spark, f"{folder}/ratings"),
            delimited.read_films_psv(spark, f"{folder}/films"))


def latest_user_film_ratings(spark: SparkSession, ratings: DataFrame, table_path: str,
                             batches: int = 1) -> DataFrame:
    """Upsert ``ratings`` into the keyed table at ``table_path`` (in
    ``batches`` hash-split parts) and return its current contents."""
    table = LatestRatingsTable(spark, table_path)
    if batches <= 1:
        table.merge(ratings)
    else:
        part = F.pmod(F.xxhash64(*RATING_COLUMNS), F.lit(batches))
        for i in range(batches):
            table.merge(ratings.where(part == i))
    return table.current()


# --- table-folder wrappers ---------------------------------------------------

def rating_histograms_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_histograms(_ratings(spark, tables_dir), _films(spark, tables_dir))


def item_rating_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_rating_counts(_ratings(spark, tables_dir), _films(spark, tables_dir))


def global_rating_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_rating_counts(_ratings(spark, tables_dir))


def film_rating_histograms_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_rating_histograms(_ratings(spark, tables_dir), _films(spark, tables_dir))


def film_rating_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_rating_summary(_ratings(spark, tables_dir), _films(spark, tables_dir))


def top_rated_films_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_films(_ratings(spark, tables_dir), _films(spark, tables_dir))


def release_decade_histograms_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_decade_histograms(_ratings(spark, tables_dir), _films(spark, tables_dir))


def rating_times_formatted_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_times_formatted(_ratings(spark, tables_dir))


def monthly_rating_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_rating_counts(_ratings(spark, tables_dir))


def user_rating_profiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_rating_profiles(_ratings(spark, tables_dir))


def approx_distinct_raters_per_film_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_raters_per_film(_ratings(spark, tables_dir))


def approx_rating_time_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_rating_time_quantiles(_ratings(spark, tables_dir))


def rating_validation_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_validation_report(_ratings(spark, tables_dir), _films(spark, tables_dir))


def delimited_ratings_round_trip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = scratch_path(spark, "delimited")
    back, _ = delimited_round_trip(spark, _ratings(spark, tables_dir), _films(spark, tables_dir), folder)
    return back


def latest_user_film_ratings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_user_film_ratings(spark, _ratings(spark, tables_dir), scratch_path(spark, "latest-ratings"))
