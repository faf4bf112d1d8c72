"""Web-log reports against SQL, plus the domain grammar's worked cases."""

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.urls import heuristic_domain, log_domain, url_host
from cohortlens.plans import weblogs as W

CASES = [
    ("access_log_fields", W.access_log_fields_from_tables),
    ("log_domains", W.log_domains_from_tables),
    ("url_hosts", W.url_hosts_from_tables),
    ("cohort_members", W.cohort_members_from_tables),
    ("cohort_flags", W.cohort_flags_from_tables),
    ("domain_relevance", W.domain_relevance_from_tables),
    ("domain_relevance_id_weight", W.domain_relevance_id_weight_from_tables),
    ("domain_hit_counts", W.domain_hit_counts_from_tables),
    ("user_top_domains", W.user_top_domains_from_tables),
    ("log_ingest", W.log_ingest_from_tables),
    ("daily_domain_traffic", W.daily_domain_traffic_from_tables),
    ("cohort_daily_reach", W.cohort_daily_reach_from_tables),
    ("daily_domain_relevance", W.daily_domain_relevance_from_tables),
    ("browsing_sessions", W.browsing_sessions_from_tables),
    ("cohort_lookalikes", W.cohort_lookalikes_from_tables),
]


DOMAIN_CASES = [
    ("http://www.example.org/a", "example.org", "example.org"),
    ("https://shop.example.org", "shop.example.org", "op.example.org"),
    ("http://m.example.org/", "m.example.org", "example.org"),
    ("http://news24.example.org/", "news24.example.org", "news"),
    ("http://Example.ORG./", "Example.ORG", "xample."),
    ("http://example.org:8080/", None, "example.org"),
    ("http://example.org?x=1", None, "example.org"),
    ("http://localhost/", None, "localhost"),
    ("ftp://example.org/", None, "ftp"),
    ("http%3A%2F%2Fexample.org%2Fa", "example.org", "example.org"),
    ("http%3a%2f%2fexample.org", None, ""),
    ("http://%D1%8F.%D1%80%D1%84/", "я.рф", ""),
    ("http://www.org/", "www.org", "org"),
    ("http://user:pw@example.org/", None, "user"),
    ("http://ex_ample.org/", None, "ex"),
    ("http://example.org%3A8080/", "example.org:8080", "example.org"),
    ("http://%FF.example/", "%FF.example", "example"),
    (None, None, ""),
]


def test_domain_rules_worked_cases(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in DOMAIN_CASES], "url string")
    got = df.select(log_domain("url"), heuristic_domain("url")).collect()
    assert [tuple(r) for r in got] == [(d, h) for _, d, h in DOMAIN_CASES]


def test_url_host_cases(spark):
    cases = [("http://user@Example.org:8080/a", "Example.org"), ("https://a.b?x", "a.b"),
             ("http://ex_ample.org/", None), ("http://я.рф/", None), ("http:/x", None),
             ("http://%41.org", None), ("svn+ssh://h.example#f", "h.example"), ("http://", None)]
    df = spark.createDataFrame([(u,) for u, _ in cases], "url string")
    assert [r[0] for r in df.select(url_host("url")).collect()] == [h for _, h in cases]


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "value string")


def test_relevance_worked_case(spark):
    lines = _lines(spark, ["1 t http://a.org/", "1 t http://a.org/", "2 t http://a.org/", "3 t http://a.org/",
                           "2 t http://b.org/", "3 t http://b.org/", "3 t http://c.org/"])
    hits = W.log_domains(W.access_log_fields(lines))
    cohort = spark.createDataFrame([(["1", " 2 ", "2", None, "x"],)], "autousers array<string>")
    got = {r.domain: round(r.metric, 6) for r in W.domain_relevance(hits, W.cohort_members(cohort)).collect()}
    assert got == {"a.org": 0.5625, "b.org": 0.125, "c.org": 0.0}
    single = spark.createDataFrame([(["1", "2"],)], "autousers array<string>")
    got = {r.domain: round(r.metric, 6) for r in W.domain_relevance_id_weight(hits, single).collect()}
    assert got == {"a.org": round(49 / 60, 6), "b.org": round(25 / 30, 6), "c.org": 0.6}
    ranks = [r.domain for r in W.domain_relevance(hits, W.cohort_members(cohort), k=2).orderBy("rank").collect()]
    assert ranks == ["a.org", "b.org"]
    empty = spark.createDataFrame([([],)], "autousers array<string>")
    assert {r.metric for r in W.domain_relevance(hits, W.cohort_members(empty)).collect()} == {0.0}


def test_field_parsing_odd_lines(spark):
    lines = _lines(spark, ["\t12 1.5 http://a.org/", "guest 1.5 http://a.org/", "7 http://a.org/",
                           "", "+8\t-\thttp://a.org/ extra", "99999999999999999999 1 http://a.org/"])
    got = [tuple(r) for r in W.access_log_fields(lines).collect()]
    assert got == [(None, "1.5", "http://a.org/"), (8, "-", "http://a.org/"), (None, "1", "http://a.org/")]


def test_ingest_partitions_and_quarantine(spark, tmp_path):
    lines = _lines(spark, ["1 1740787358.224 http://a.org/x", "1 - http://a.org/", "x 1 http://a.org/",
                           "2 86399.9999995 http://b.org/", "3 5 ftp://c.org/", "4 5 http://c.org:80/"])
    hits, quarantine = str(tmp_path / "hits"), str(tmp_path / "bad")
    W.write_log_ingest(lines, hits, quarantine, "first")
    W.write_log_ingest(lines, hits, quarantine, "first")
    back = W.read_hits(spark, hits)
    assert back.count() == 2
    assert {str(r.event_date) for r in back.collect()} == {"2025-03-01", "1970-01-02"}
    reasons = sorted(r.reason for r in W.read_quarantine(spark, quarantine).collect())
    assert reasons == ["bad_id", "bad_time", "no_domain", "no_http_url"]


def test_later_load_keeps_earlier_days(spark, tmp_path):
    hits, quarantine = str(tmp_path / "hits"), str(tmp_path / "bad")
    W.write_log_ingest(_lines(spark, ["1 1740787358 http://a.org/", "2 1740787359 http://b.org/", "x 1 http://a.org/"]),
                       hits, quarantine, "monday")
    W.write_log_ingest(_lines(spark, ["3 1740787360 http://c.org/", "y 1 http://a.org/"]), hits, quarantine, "tuesday")
    assert {r.id for r in W.read_hits(spark, hits).collect()} == {1, 2, 3}
    assert W.read_quarantine(spark, quarantine).count() == 2


def test_repeated_load_takes_the_place_of_its_last_finished_run(spark, tmp_path):
    hits, quarantine = str(tmp_path / "hits"), str(tmp_path / "bad")
    W.write_log_ingest(_lines(spark, ["1 1740787358 http://a.org/", "2 5 http://b.org/"]), hits, quarantine, "20250301")
    W.write_log_ingest(_lines(spark, ["x 1 http://a.org/"]), hits, quarantine, "20250301")
    assert W.read_hits(spark, hits).count() == 0
    assert [r.reason for r in W.read_quarantine(spark, quarantine).collect()] == ["bad_id"]
    W.write_log_ingest(_lines(spark, ["3 5 http://c.org/"]), hits, quarantine, "20250301")
    # A run that ended before it was listed.
    spark.createDataFrame([(4, "20250301", 2**62, "1970-01-01")], "id long, load string, run long, event_date string") \
        .write.mode("append").partitionBy("load", "run", "event_date").parquet(hits)
    assert [(r.load, r.id, str(r.event_date)) for r in W.read_hits(spark, hits).collect()] == [("20250301", 3, "1970-01-01")]


def test_no_single_line_stops_a_load(spark):
    host = ".".join(["a"] * 20_000)
    lines = _lines(spark, [f"1 {'9' * 32} http://a.org/", f"2 1 http://{host}/x"])
    found = {r.reason: r.domain for r in W.ingest_log_lines(lines).collect()}
    assert found == {"bad_time": "a.org", None: host}


def test_approximate_reach_within_bound(spark, sf001):
    hits = W.log_domains_from_tables(spark, sf001)
    exact = dict(hits.groupBy("domain").agg(F.count_distinct("id")).collect())
    approx = dict(W.approx_domain_reach(hits).collect())
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= max(0.05 * v, 2) for k, v in exact.items())


def test_relevance_weight_option(spark, sf001):
    hits = W.log_domains_from_tables(spark, sf001)
    cohort = spark.read.parquet(f"{sf001}/cohort.parquet")
    by_option = W.domain_relevance(hits, W.cohort_members(cohort), weight="id", cohort=cohort).collect()
    assert by_option == W.domain_relevance_id_weight(hits, cohort).collect()
