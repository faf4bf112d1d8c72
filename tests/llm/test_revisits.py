"""Revisits of web archives against a search through all records; all captures are made up for the test."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.revisits import canonical_url, resolve_revisits

COLUMNS = ("record_id long, record_type string, url string, captured_at timestamp, status int, "
           "headers array<struct<name:string,value:string>>, state string, block int")
START = datetime(2024, 1, 1)


def capture(i, kind, url, at, status=None, **headers):
    return (i, kind, url, None if at is None else START + timedelta(seconds=at), status or (200 if kind == "response" else 304),
            [(k.replace("_", "-"), v) for k, v in headers.items()], "clash", 7)


def resolved(spark, rows):
    return {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()}


def test_matches_search_through_all_records(spark):
    r = random.Random(5)
    rows = [capture(i, r.choice(["response", "revisit", "revisit"]), "http://hot.example/" if r.random() < .5 else
                    f"http://h{r.randrange(40)}.example/", r.randrange(500), r.choice([None, None, None, 404]),
                    etag=r.choice("ab")) for i in range(2000)]
    found = resolved(spark, rows)
    revisits = [x for x in rows if x[1] == "revisit" and x[4] == 304]
    assert len(found) == len(revisits)
    for i, _, url, at, _, headers, *_ in revisits:
        earlier = [(x[3], x[0], x[5]) for x in rows if x[1] == "response" and x[4] == 200 and x[2] == url and x[3] < at]
        if not earlier:
            assert (found[i].state, found[i].response_id, found[i].headers) == ("missing", None, None)
            continue
        when, response, stored = max(earlier)
        state = "resolved" if stored == headers else "changed"
        assert (found[i].state, found[i].response_id, found[i].response_at) == (state, response, when)


def test_validators_and_headers(spark):
    url = "http://a.example/x"
    found = resolved(spark, [
        capture(1, "response", url, 0, ETag='W/"1"', Content_Length="9", Vary="x", Last_Modified="monday"),
        capture(2, "revisit", "HTTP://A.example:80/x#top", 1, etag='"1"', Content_Length="0", vary="y", Last_Modified="friday"),
        capture(3, "revisit", url, 2, Last_Modified="monday"),
        capture(4, "revisit", url, 3),
        capture(5, "revisit", url, 0, etag='"1"'),
        capture(6, "revisit", None, 3, etag='"1"'),
        capture(7, "revisit", url, None, etag='"1"'),
        capture(8, "response", None, 1, etag='"1"'),
        (9, "revisit", url, START + timedelta(seconds=9), 304, None, None, None),
        (10, None, None, None, None, None, None, None),
        (11, "revisit", url, START + timedelta(seconds=9), 304, [None, (None, "x"), ("etag", None)], None, None),
    ])
    assert {i: r.state for i, r in found.items()} == {
        2: "resolved", 3: "resolved", 4: "unchecked", 5: "missing", 6: "missing", 7: "missing", 9: "unchecked", 11: "unchecked"}
    assert [tuple(h) for h in found[2].headers] == [
        ("Content-Length", "9"), ("Last-Modified", "monday"), ("etag", '"1"'), ("vary", "y")]
    assert (found[2].status, found[4].status) == (200, None)


def test_repeated_and_no_records(spark):
    rows = [capture(1, "response", "http://a.example", 0, etag="1")] * 3 + [capture(2, "revisit", "http://a.example/", 5, etag="1")] * 4
    records = spark.createDataFrame(rows, COLUMNS)
    assert [r.state for r in resolve_revisits(records).collect()] == ["resolved"] * 4
    assert resolve_revisits(records.limit(0)).count() == 0


@pytest.mark.parametrize(("url", "canonical"), [
    ("HTTPS://Www.A.example:443?Q=1#f", "https://www.a.example/?Q=1"), ("http://a.example:8080/B/", "http://a.example:8080/B/"),
    ("http://a.example:443/", "http://a.example:443/"), ("a.example/x", None), ("", None), (None, None)])
def test_canonical_urls(spark, url, canonical):
    assert spark.createDataFrame([(url,)], "url string").select(canonical_url(F.col("url"))).first()[0] == canonical
