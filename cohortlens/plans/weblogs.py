"""Web access logs: parsing, domain extraction, the cohort and its reports.

Log lines are ``user_id ts url`` separated by runs of whitespace.  The
pipeline is: lines -> :func:`access_log_fields` -> :func:`log_domains` ->
reports.  Joins to the cohort run after the hits are aggregated per
``(domain, id)`` wherever the report allows, and otherwise rely on adaptive
execution to broadcast a small cohort or split the partitions of hot users
(a crawler can hold a tenth of all lines).
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import WHITESPACE_CLASS
from cohortlens.functions.urls import url_host, with_log_domain
from cohortlens.operators.relevance import relevance_scores, top_ranked
from cohortlens.sources.tables import read_table, spread

DEFAULT_TOP_DOMAINS = 200


# --- parsing ---------------------------------------------------------------

def parse_long(text: Column) -> Column:
    """A 64-bit integer from decimal digits with an optional sign; null for any
    other text or when out of range."""
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint"))


def access_log_fields(lines: DataFrame) -> DataFrame:
    """``(id, ts, url)`` of every line whose third field starts with 'http'.

    Lines split at every whitespace run (a leading run gives an empty first
    field); a non-numeric id becomes null and the row is kept.
    """
    parts = F.split(F.col("value"), f"{WHITESPACE_CLASS}+")
    fields = lines.select(
        parse_long(F.get(parts, 0)).alias("id"),
        F.get(parts, 1).alias("ts"),
        F.get(parts, 2).alias("url"))
    return fields.where(F.col("url").startswith("http"))


def log_domains(fields: DataFrame) -> DataFrame:
    """``(id, ts, domain)`` for rows whose URL matches the domain grammar;
    the domain is percent-decoded before any grouping."""
    matched = with_log_domain(fields.select("id", "ts", "url"), "url", keep_unmatched=False)
    return matched.select("id", "ts", "domain")


def url_hosts(fields: DataFrame) -> DataFrame:
    """``(url, host)`` by generic URL syntax, for comparison with the grammar."""
    return fields.select("url", url_host("url").alias("host"))


# --- the cohort ------------------------------------------------------------

def cohort_elements(cohort: DataFrame) -> DataFrame:
    """Every parseable id element of the cohort arrays, repeats kept."""
    raw = cohort.select(F.explode("autousers").alias("raw"))
    trimmed = F.regexp_replace(F.col("raw"), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return raw.select(parse_long(trimmed).alias("id")).where(F.col("id").isNotNull())


def cohort_members(cohort: DataFrame) -> DataFrame:
    """Distinct cohort ids; independent of chunking and repeats."""
    return cohort_elements(cohort).distinct()


def cohort_flags(fields: DataFrame, members: DataFrame) -> DataFrame:
    """Each parsed hit with ``autouser`` = 1 for cohort members, else 0."""
    flagged = fields.join(members.withColumn("member", F.lit(1)), "id", "left")
    return flagged.select("id", "ts", "url", F.coalesce("member", F.lit(0)).cast("int").alias("autouser"))


# --- relevance --------------------------------------------------------------

def domain_relevance(hits: DataFrame, members: DataFrame, k: int = DEFAULT_TOP_DOMAINS,
                     weight: str | None = None, cohort: DataFrame | None = None) -> DataFrame:
    """Top ``k`` domains by a^2 / (n * T): n hits, a cohort hits, T all cohort hits.

    Hits are first counted per ``(domain, id)``, so the cohort join sees one
    row per visitor and domain rather than one per line.  ``weight="id"``
    gives the formula as first written (``a`` sums user ids); it needs the raw
    ``cohort`` arrays, whose repeated elements count again.
    """
    if weight == "id":
        if cohort is None:
            raise ValueError('weight="id" needs the raw cohort arrays')
        return domain_relevance_id_weight(hits, cohort, k)
    if weight is not None:
        raise ValueError(f"unknown weight {weight!r}")
    return top_domains(domain_totals(hits, members), k)


def domain_totals(hits: DataFrame, members: DataFrame) -> DataFrame:
    """``(domain, n, a)``: all hits and those of the cohort.  Totals of separate logs add up."""
    per_user = hits.groupBy("domain", "id").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_user.join(members.withColumn("member", F.lit(True)), "id", "left")
    return flagged.groupBy("domain").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("member"), F.col("n")).otherwise(0)).alias("a"))


def top_domains(totals: DataFrame, k: int = DEFAULT_TOP_DOMAINS) -> DataFrame:
    """The ``k`` most relevant domains by :func:`domain_totals`."""
    return top_ranked(relevance_scores(totals), k, [F.col("metric").desc(), F.col("domain").asc()],
                      ["domain", "metric"])


def domain_relevance_id_weight(hits: DataFrame, cohort: DataFrame, k: int = DEFAULT_TOP_DOMAINS) -> DataFrame:
    """The relevance ranking with ``a`` = the sum of user ids, as the formula
    was first written: each hit joins every equal cohort element (repeats
    count again), and a hit with none stays once."""
    multiplicity = cohort_elements(cohort).groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    per_user = hits.groupBy("domain", "id").agg(F.count(F.lit(1)).alias("n"))
    weighted = per_user.join(multiplicity, "id", "left") \
        .withColumn("n", F.col("n") * F.coalesce("copies", F.lit(1)))
    per_domain = weighted.groupBy("domain").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("id").cast("decimal(38,0)") * F.col("n")).alias("a"))
    return top_ranked(relevance_scores(per_domain), k, [F.col("metric").desc(), F.col("domain").asc()],
                      ["domain", "metric"])


# --- traffic reports -------------------------------------------------------

def domain_hit_counts(hits: DataFrame, members: DataFrame) -> DataFrame:
    """Per domain: hits, distinct users and the cohort's share of both."""
    per_user = hits.groupBy("domain", "id").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_user.join(members.withColumn("member", F.lit(True)), "id", "left")
    member = F.coalesce(F.col("member"), F.lit(False))
    return flagged.groupBy("domain").agg(
        F.sum("n").alias("hits"),
        F.count("id").alias("users"),
        F.sum(F.when(member, F.col("n")).otherwise(0)).cast("long").alias("cohort_hits"),
        F.count_if(member).alias("cohort_users"))


def user_top_domains(hits: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` most visited domains (hits desc, then domain)."""
    per_user = hits.where(F.col("id").isNotNull()).groupBy("id", "domain").agg(F.count(F.lit(1)).alias("hits"))
    w = Window.partitionBy("id").orderBy(F.col("hits").desc(), F.col("domain").asc())
    ranked = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("id", F.col("rank").cast("int"), "domain", "hits")


def approx_domain_reach(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per domain."""
    return hits.groupBy("domain").agg(F.approx_count_distinct("id", rsd).cast("long").alias("approx_users"))


# --- ingest ---------------------------------------------------------------

TS_PATTERN = "^[0-9]+(\\.[0-9]+)?$"


def ingest_log_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``reason`` (null when valid) and the typed hit columns.

    Reasons, first that applies: ``no_http_url``, ``no_domain``, ``bad_id``,
    ``bad_time``.  ``event_time`` keeps the fraction of ``ts`` to the
    microsecond and ``event_date`` is its UTC date.
    """
    parts = F.split(F.col("value"), f"{WHITESPACE_CLASS}+")
    url = F.get(parts, 2)
    ts = F.get(parts, 1)
    micros = F.try_multiply(ts.try_cast("decimal(38,6)"), F.lit(1_000_000)).try_cast("long")
    typed = with_log_domain(lines.select(
        "value",
        parse_long(F.get(parts, 0)).alias("id"),
        url.alias("url"),
        F.when(ts.rlike(TS_PATTERN), micros).alias("micros")), "url")
    reason = (F.when(~F.coalesce(F.col("url").startswith("http"), F.lit(False)), F.lit("no_http_url"))
              .when(F.col("domain").isNull(), F.lit("no_domain"))
              .when(F.col("id").isNull(), F.lit("bad_id"))
              .when(F.col("micros").isNull(), F.lit("bad_time")))
    days = F.floor(F.col("micros") / F.lit(86_400_000_000)).cast("int")
    return typed.select(
        "value", reason.alias("reason"), "id",
        F.timestamp_micros("micros").alias("event_time"),
        F.date_add(F.lit("1970-01-01").cast("date"), days).alias("event_date"),
        "url", "domain")


def log_ingest(lines: DataFrame) -> DataFrame:
    """Valid typed hits ``(id, event_time, event_date, url, domain)``."""
    tagged = ingest_log_lines(lines)
    return tagged.where(F.col("reason").isNull()).select("id", "event_time", "event_date", "url", "domain")


RUNS = "load string, run long"


def append_load(rows: DataFrame, path: str, load: str, *by: str) -> None:
    """Append a load to the table at ``path``; it counts once it is listed under ``_loads``."""
    run = time.time_ns()
    (rows.withColumn("load", F.lit(load)).withColumn("run", F.lit(run))
     .write.mode("append").partitionBy("load", "run", *by).parquet(path))
    rows.sparkSession.createDataFrame([(load, run)], RUNS).write.mode("append").parquet(f"{path}/_loads")


def finished_loads(spark: SparkSession, path: str, columns: str, *by: str) -> DataFrame:
    """The rows of each load's last finished run."""
    last = spark.read.schema(RUNS).parquet(f"{path}/_loads").groupBy("load").agg(F.max("run").alias("run"))
    return spark.read.schema(", ".join([columns, RUNS, *by])).parquet(path).join(last, ["load", "run"]).drop("run")


def write_log_ingest(lines: DataFrame, hits_path: str, quarantine_path: str, load: str | None = None) -> None:
    """Write valid hits by ``load`` and ``event_date``, and rejected raw lines by ``load`` and ``reason``.

    ``load`` names the batch of lines; by default it is a digest of the names
    of the files they come from.  Repeating a load takes the place of what it
    wrote before; other loads stay, also when late lines fall on their days.
    Nothing is deleted: :func:`read_hits` and :func:`read_quarantine` return
    each load's last finished run, and folders of earlier runs can be removed
    at any time.
    """
    if not load:
        files = sorted(lines.inputFiles())
        if not files:
            raise ValueError("these lines come from no files; name the load")
        load = hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]
    tagged = ingest_log_lines(lines)
    # Adaptive rebalancing groups rows by day for few files per day, and splits
    # a day that holds a large share of the lines.
    hits = (tagged.where(F.col("reason").isNull()).select("id", "event_time", "url", "domain", "event_date")
            .hint("rebalance", "event_date"))
    append_load(hits, hits_path, load, "event_date")
    rejected = tagged.where(F.col("reason").isNotNull()).select(F.col("value").alias("line"), "reason")
    append_load(rejected, quarantine_path, load, "reason")


def read_hits(spark: SparkSession, hits_path: str) -> DataFrame:
    """``(load, id, event_time, url, domain, event_date)`` of all loads."""
    return finished_loads(spark, hits_path, "id long, event_time timestamp, url string, domain string", "event_date date")


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """``(load, line, reason)`` of all loads."""
    return finished_loads(spark, quarantine_path, "line string", "reason string")


def read_loads(spark: SparkSession, hits_path: str, quarantine_path: str) -> DataFrame:
    """``(load, event_date, n_lines)`` of the tables that :func:`write_log_ingest` fills, to see what each load
    brought; quarantined lines have no date."""
    rejected = read_quarantine(spark, quarantine_path).select("load", F.lit(None).cast("date").alias("event_date"))
    return (read_hits(spark, hits_path).select("load", "event_date").unionByName(rejected)
            .groupBy("load", "event_date").agg(F.count(F.lit(1)).alias("n_lines")))


def daily_domain_relevance(ingested: DataFrame, members: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the ``k`` domains with the highest cohort relevance
    a^2 / (n * T_day): n the day's hits on the domain, a the cohort's, T_day
    all cohort hits that day.  Shows whether the cohort's characteristic
    domains are stable from day to day."""
    per_user = ingested.groupBy("event_date", "domain", "id").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_user.join(members.withColumn("member", F.lit(True)), "id", "left")
    per_domain = flagged.groupBy("event_date", "domain").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("member"), F.col("n")).otherwise(0)).alias("a"))
    scored = relevance_scores(per_domain, by=["event_date"])
    return top_ranked(scored, k, [F.col("metric").desc(), F.col("domain").asc()], ["domain", "metric"],
                      by=["event_date"])


def daily_domain_traffic(ingested: DataFrame) -> DataFrame:
    """Hits and distinct users per ``(event_date, domain)``."""
    per_user = ingested.groupBy("event_date", "domain", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("event_date", "domain").agg(F.sum("n").alias("hits"), F.count("id").alias("users"))


def cohort_daily_reach(ingested: DataFrame, members: DataFrame) -> DataFrame:
    """Daily users and hits, overall and within the cohort."""
    per_user = ingested.groupBy("event_date", "id").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_user.join(members.withColumn("member", F.lit(True)), "id", "left")
    member = F.coalesce(F.col("member"), F.lit(False))
    return flagged.groupBy("event_date").agg(
        F.count("id").alias("users"), F.sum("n").alias("hits"),
        F.count_if(member).alias("cohort_users"),
        F.sum(F.when(member, F.col("n")).otherwise(0)).cast("long").alias("cohort_hits"))


def browsing_sessions(ingested: DataFrame, minutes: int = 30) -> DataFrame:
    """Each user's hits grouped into sessions, which end before a gap of more than ``minutes``.

    Windows run within a user's day, so a crawler's hits spread over many
    tasks.  Only a day's last hit and last session start pass to later days.
    """
    gap = F.expr(f"interval {int(minutes)} minutes")
    day = Window.partitionBy("id", "event_date").orderBy("event_time")
    days = Window.partitionBy("id").orderBy("event_date")
    hits = ingested.select("id", "event_date", "event_time", "domain").withColumn("previous", F.lag("event_time").over(day))
    # Starts within the day; whether its first hit starts a session depends on the days before.
    started = F.when(F.col("event_time") > F.col("previous") + gap, F.col("event_time"))
    hits = hits.withColumn("start", F.max(started).over(day))
    per_day = hits.groupBy("id", "event_date").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.max("start").alias("last_start"))
    before = F.lag("last").over(days)
    per_day = per_day.withColumn("own", F.when(before.isNull() | (F.col("first") > before + gap), F.col("first")))
    # The session that the day's first hit belongs to.
    per_day = per_day.withColumn("opening", F.coalesce(
        "own", F.max(F.coalesce("last_start", "own")).over(days.rowsBetween(Window.unboundedPreceding, -1))))
    hits = hits.join(per_day.select("id", "event_date", "opening"), ["id", "event_date"])
    per_domain = hits.groupBy("id", F.coalesce("start", "opening").alias("session_start"), "domain").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("hits"))
    return per_domain.groupBy("id", "session_start").agg(
        F.max("session_end").alias("session_end"), F.sum("hits").alias("hits"), F.count("domain").alias("domains"))


def cohort_lookalikes(hits: DataFrame, members: DataFrame) -> DataFrame:
    """Users outside the cohort with the mean cohort share of the domains they hit (``score``, 0 to 1)."""
    share = domain_hit_counts(hits, members).select("domain", (F.col("cohort_hits") / F.col("hits")).alias("share"))
    per_user = hits.where(F.col("id").isNotNull()).groupBy("id", "domain").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.join(members, "id", "left_anti").join(share, "domain").groupBy("id")
            .agg(F.sum("n").alias("hits"), (F.sum(F.col("n") * F.col("share")) / F.sum("n")).alias("score")))


# --- table-folder wrappers -------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "access_log").select("value"))


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_members(read_table(spark, tables_dir, "cohort"))


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_domains(access_log_fields(_lines(spark, tables_dir)))


def access_log_fields_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_log_fields(_lines(spark, tables_dir))


def log_domains_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits(spark, tables_dir)


def url_hosts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_hosts(access_log_fields(_lines(spark, tables_dir)))


def cohort_members_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _members(spark, tables_dir)


def cohort_flags_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_flags(access_log_fields(_lines(spark, tables_dir)), _members(spark, tables_dir))


def domain_relevance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_relevance(_hits(spark, tables_dir), _members(spark, tables_dir))


def domain_relevance_id_weight_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_relevance_id_weight(_hits(spark, tables_dir), read_table(spark, tables_dir, "cohort"))


def domain_hit_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_hit_counts(_hits(spark, tables_dir), _members(spark, tables_dir))


def user_top_domains_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_top_domains(_hits(spark, tables_dir))


def approx_domain_reach_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_domain_reach(_hits(spark, tables_dir))


def log_ingest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ingest(_lines(spark, tables_dir))


def daily_domain_traffic_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_domain_traffic(log_ingest(_lines(spark, tables_dir)))


def cohort_daily_reach_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_daily_reach(log_ingest(_lines(spark, tables_dir)), _members(spark, tables_dir))


def daily_domain_relevance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_domain_relevance(log_ingest(_lines(spark, tables_dir)), _members(spark, tables_dir))


def browsing_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browsing_sessions(log_ingest(_lines(spark, tables_dir)))


def cohort_lookalikes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_lookalikes(_hits(spark, tables_dir), _members(spark, tables_dir))
