"""Labelled browsing histories: visit domains, user profiles and segment reports.

A record is ``(uid, gender_age, visits)`` with ``visits`` an array of
``{url, timestamp}``.  Per-record work stays inside the array with Spark's
higher-order functions (``transform``, ``filter``), so a history is never
exploded just to be collected again; only reports that count per domain
explode, and they aggregate right away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import timestamp_from_millis
from cohortlens.functions.urls import heuristic_domain, log_domains_of
from cohortlens.operators.relevance import relevance_scores, top_ranked
from cohortlens.session import scratch_path
from cohortlens.sources import text
from cohortlens.sources.tables import read_table, spread

EMPTY_STRINGS = "array<string>"
VISITS_TYPE = "array<struct<url:string,timestamp:bigint>>"


def _domains_of(visits: Column, mode: str) -> Column:
    if mode == "host":
        domains = log_domains_of(visits)
    elif mode == "heuristic":
        domains = F.transform(visits, lambda v: heuristic_domain(v["url"]))
    else:
        raise ValueError(f"unknown domain mode {mode!r}")
    return F.coalesce(domains, F.array().cast(EMPTY_STRINGS))


def visit_domains(users: DataFrame, mode: str = "host") -> DataFrame:
    """Each record with ``domains``: one element per visit, in visit order.

    ``mode="host"`` applies the project's domain grammar (null for a URL that
    does not match); ``mode="heuristic"`` applies the character heuristic.
    """
    return users.select("uid", "gender_age", _domains_of(F.col("visits"), mode).alias("domains"))


def _distinct_records(users: DataFrame) -> DataFrame:
    """Every user's records without exact repeats, reduced to what reports need before any row is shuffled: the
    non-null ``domains``, the number of visits with a URL, and the times of the first and last visit."""
    visits = F.coalesce(F.col("visits"), F.array().cast(VISITS_TYPE))
    times = F.transform(visits, lambda v: v["timestamp"])
    return users.select(
        "uid", "gender_age", F.sha2(F.to_json(F.struct("gender_age", "visits")), 256).alias("record"),
        F.filter(_domains_of(visits, "host"), lambda d: d.isNotNull()).alias("domains"),
        F.size(F.filter(visits, lambda v: v["url"].isNotNull())).alias("n_visits"),
        F.array_min(times).alias("first"), F.array_max(times).alias("last"),
    ).dropDuplicates(["uid", "record"])


def domain_profiles(users: DataFrame) -> DataFrame:
    """One row per uid: every non-null visit domain of its records (exact
    repeated records dropped), sorted, plus the least of the records' labels."""
    return _distinct_records(users).groupBy("uid").agg(
        F.min("gender_age").alias("gender_age"), F.array_sort(F.flatten(F.collect_list("domains"))).alias("domains"))


def user_visit_summary(users: DataFrame) -> DataFrame:
    """Per uid: visits with a URL, distinct domains, first and last visit."""
    # A record's visits count at its first domain, or at its only row if it has none.
    visits = F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("n_visits")).otherwise(0)
    per_domain = (
        _distinct_records(users)
        .select("uid", "gender_age", "n_visits", "first", "last", F.posexplode_outer("domains").alias("pos", "domain"))
        .groupBy("uid", "domain").agg(F.min("gender_age").alias("gender_age"), F.sum(visits).alias("n_visits"),
                                      F.min("first").alias("first"), F.max("last").alias("last")))
    return per_domain.groupBy("uid").agg(
        F.min("gender_age").alias("gender_age"), F.sum("n_visits").alias("n_visits"),
        F.count("domain").alias("n_domains"), timestamp_from_millis(F.min("first")).alias("first_visit"),
        timestamp_from_millis(F.max("last")).alias("last_visit"))


def labelled_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("gender_age").isNotNull())


def user_labels(users: DataFrame) -> DataFrame:
    """``(uid, gender_age)`` of labelled users: the least label of their records."""
    return labelled_profiles(users).groupBy("uid").agg(F.min("gender_age").alias("gender_age"))


def domain_counts(users: DataFrame) -> DataFrame:
    """``(uid, gender_age, domain, n)`` over labelled users: the count vectors
    of the training vocabulary, in long form."""
    counts = (_distinct_records(users).select("uid", F.explode("domains").alias("domain"))
              .groupBy("uid", "domain").agg(F.count(F.lit(1)).alias("n")))
    # A missing uid is a user like any other.
    labels = user_labels(users).withColumnRenamed("uid", "labelled")
    return counts.join(labels, F.col("uid").eqNullSafe(F.col("labelled"))).select("uid", "gender_age", "domain", "n")


def label_index(users: DataFrame) -> DataFrame:
    """Labels numbered from 0 by falling user count, ties by label."""
    counts = user_labels(users).groupBy("gender_age").agg(F.count(F.lit(1)).alias("n_users"))
    # One row per label: the global window orders a handful of rows.
    w = Window.orderBy(F.col("n_users").desc(), F.col("gender_age").asc())
    return counts.select("gender_age", "n_users", (F.row_number().over(w) - 1).cast("int").alias("label_index"))


def segment_domain_relevance(counts: DataFrame, k: int = 20) -> DataFrame:
    """Per label, the ``k`` domains with the highest relevance a^2 / (n * T_L), from :func:`domain_counts`."""
    per_label = counts.groupBy("gender_age", "domain").agg(F.sum("n").alias("a"))
    per_domain = per_label.groupBy("domain").agg(F.sum("a").alias("n"))
    scored = relevance_scores(per_label.join(per_domain, "domain"), by=["gender_age"])
    return top_ranked(scored, k, [F.col("metric").desc(), F.col("domain").asc()], ["domain", "metric"],
                      by=["gender_age"])


def domain_segment_distribution(counts: DataFrame) -> DataFrame:
    """Per domain and label: visits, distinct visitors and the label's share, from :func:`domain_counts`."""
    per_label = counts.groupBy("domain", "gender_age").agg(F.sum("n").alias("visits"), F.count(F.lit(1)).alias("users"))
    # A domain's window holds one row per label.
    total = F.sum("visits").over(Window.partitionBy("domain"))
    return per_label.select("domain", "gender_age", "visits", "users",
                            (F.col("visits") / total).cast("double").alias("share"))


# --- validation ------------------------------------------------------------

RECORD_CHECKS = ["repeated_row", "null_visits", "empty_visits", "null_label", "split_user"]
VISIT_CHECKS = ["null_url", "null_timestamp", "no_domain"]


def _record_view(users: DataFrame) -> DataFrame:
    """Distinct records with their copy count and per-record check values."""
    collapsed = users.groupBy("uid", "gender_age", "visits").agg(F.count(F.lit(1)).alias("rows"))
    visits = F.coalesce(F.col("visits"), F.array().cast(VISITS_TYPE))
    domains = log_domains_of(visits)
    return collapsed.select(
        "uid", "gender_age", "visits", "rows",
        F.size(F.filter(visits, lambda v: v["url"].isNull())).alias("null_url"),
        F.size(F.filter(visits, lambda v: v["timestamp"].isNull())).alias("null_timestamp"),
        F.size(F.filter(F.arrays_zip(visits.alias("v"), domains.alias("d")),
                        lambda x: x["v"]["url"].isNotNull() & x["d"].isNull())).alias("no_domain"))


def _records_per_uid(view: DataFrame) -> DataFrame:
    """``(uid, records)``: distinct records per uid, by partial aggregation."""
    return view.groupBy("uid").agg(F.count(F.lit(1)).alias("records"))


def visit_validation_report(users: DataFrame) -> DataFrame:
    """``(check, n)`` for every record and visit check; a record may count
    under several checks."""
    view = _record_view(users)
    rows = F.col("rows")
    agg = view.agg(
        F.sum(rows - 1).alias("repeated_row"),
        F.sum(F.when(F.col("visits").isNull(), rows).otherwise(0)).alias("null_visits"),
        F.sum(F.when(F.size("visits") == 0, rows).otherwise(0)).alias("empty_visits"),
        F.sum(F.when(F.col("gender_age").isNull(), rows).otherwise(0)).alias("null_label"),
        *[F.sum(F.col(c) * rows).alias(c) for c in VISIT_CHECKS])
    split = _records_per_uid(view).agg(
        F.sum(F.when(F.col("records") > 1, F.col("records")).otherwise(0)).alias("split_user"))
    totals = agg.withColumn("split_user", split.scalar())
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n"))
                                  for c in RECORD_CHECKS + VISIT_CHECKS]))
    return totals.select(stacked.alias("s")).select("s.check", "s.n")


def visit_quarantine(users: DataFrame) -> DataFrame:
    """Records failing a record check: one row per distinct record and check,
    with the number of ``copies`` it stands for."""
    view = _record_view(users)
    split_uids = _records_per_uid(view).where(F.col("records") > 1).select("uid", F.lit(True).alias("split_user"))
    view = view.join(split_uids, "uid", "left").withColumn("split_user", F.coalesce("split_user", F.lit(False)))
    rows = F.col("rows")
    checks = [("repeated_row", rows > 1, rows - 1),
              ("null_visits", F.col("visits").isNull(), rows),
              ("empty_visits", F.size("visits") == 0, rows),
              ("null_label", F.col("gender_age").isNull(), rows),
              ("split_user", F.col("split_user"), F.lit(1))]
    parts = [view.where(cond).select("uid", "gender_age", "visits", F.lit(name).alias("check"),
                                     copies.cast("long").alias("copies"))
             for name, cond, copies in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- files -----------------------------------------------------------------

def json_round_trip(visits: DataFrame, corpus: DataFrame, cohort: DataFrame, lines: DataFrame,
                    folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Write the JSON and text inputs of the jobs below ``folder`` and read them back, in the order given."""
    spark = visits.sparkSession
    for df, name in ((visits, "visits"), (corpus, "corpus"), (cohort, "cohort")):
        df.write.json(f"{folder}/{name}")
    lines.select("value").write.text(f"{folder}/lines")
    return (text.read_visits_json(spark, f"{folder}/visits"), text.read_corpus_json(spark, f"{folder}/corpus"),
            text.read_cohort_json(spark, f"{folder}/cohort"), text.read_log_lines(spark, f"{folder}/lines"))


# --- table-folder wrappers -------------------------------------------------

def json_inputs_round_trip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit histories, after all JSON and text inputs went to files and back."""
    tables = [read_table(spark, tables_dir, name) for name in ("user_visits", "corpus", "cohort", "access_log")]
    return json_round_trip(*tables, scratch_path(spark, "json"))[0]


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "user_visits").select("uid", "gender_age", "visits"))


def profiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_profiles(_users(spark, tables_dir))


def visit_domains_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_domains(_users(spark, tables_dir))


def visit_domains_heuristic_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_domains(_users(spark, tables_dir), mode="heuristic")


def domain_profiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles_from_tables(spark, tables_dir)


def user_visit_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_visit_summary(_users(spark, tables_dir))


def domain_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_counts(_users(spark, tables_dir)).drop("gender_age")


def label_index_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_index(_users(spark, tables_dir))


def segment_domain_relevance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_domain_relevance(domain_counts(_users(spark, tables_dir)))


def domain_segment_distribution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_segment_distribution(domain_counts(_users(spark, tables_dir)))


def visit_validation_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_validation_report(_users(spark, tables_dir))
