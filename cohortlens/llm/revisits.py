"""Web archive records of pages that had not changed, resolved to the response they stand for.

A crawler that asks for a page it already holds may get a 304 answer without a
body.  Such a revisit stands for the latest earlier full response of its
canonical URL, if their validators agree; its permitted headers then replace
those of the response, as a cache would do it.

The search is an as-of join by one sort over URL and time.  Sorted records are
cut into blocks of about equal size, whatever their URLs, so one URL may hold
any share of them.  Within a block a window finds the response; a URL that
began in an earlier block takes over the last response found before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialized

#: Headers that a 304 answer repeats for those who store the full response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
HEADERS = "array<struct<name:string,value:string>>"


def canonical_url(url: Column) -> Column:
    """``url`` without fragment and default port, scheme and host in lower case, an empty path as ``/``.

    Null where the text does not begin with a scheme and a host.
    """
    parts = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#\s]+)([^?#]*)(\?[^#]*)?"
    scheme, host, path, query = (F.regexp_extract(url, parts, i) for i in range(1, 5))
    site = F.regexp_replace(F.concat(F.lower(scheme), F.lit("://"), F.lower(host)),
                            r"^(http://.*):80$|^(https://.*):443$|:$", "$1$2")
    return F.when(scheme != "", F.concat(site, F.when(F.trim(path) == "", "/").otherwise(F.rtrim(path)), F.rtrim(query)))


def _name(header: Column) -> Column:
    return F.lower(F.trim(header["name"]))


def _value(headers: Column, name: str) -> Column:
    return F.trim(F.get(F.filter(headers, lambda h: _name(h) == name), F.lit(0))["value"])


def merged_headers(stored: Column, fresh: Column, permitted: Sequence[str] = PERMITTED) -> Column:
    """The ``stored`` headers, those of a permitted name replaced by all ``fresh`` ones of that name."""
    fresh = F.filter(fresh, lambda h: F.coalesce(_name(h).isin(*permitted), F.lit(False)))
    names = F.transform(fresh, _name)
    kept = F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, _name(h)), F.lit(False)))
    return F.concat(kept, fresh)


def _validators_agree(response: Column, revisit: Column) -> Column:
    """Whether the validators agree: entity tags, compared weakly, if both sides have one, else the times of the last
    change; null if no validator is on both sides."""
    pairs = [[F.regexp_replace(_value(side, "etag"), "^W/", "") for side in (response, revisit)],
             [_value(side, "last-modified") for side in (response, revisit)]]
    return F.coalesce(*(a == b for a, b in pairs))


def resolve_revisits(records: DataFrame, permitted: Sequence[str] = PERMITTED) -> DataFrame:
    """One row for every not-modified revisit among ``records``, with the response it stands for.

    ``records`` has ``record_id`` (of any type that sorts), ``record_type``
    (``response``, ``revisit`` or another), ``url``, ``captured_at``, ``status``
    and ``headers`` (an array of name and value).  Other columns are not read,
    so bodies stay where they are: ``response_id`` says which one belongs here.

    Returned are ``record_id``, ``url`` and ``captured_at`` of the revisit and

    * ``state``: ``resolved``; ``changed``, if validators differ; ``unchecked``,
      if no validator is on both sides; ``missing``, if there is no response
      of status 200 at an earlier time;
    * ``response_id`` and ``response_at`` of that response, in every state but
      ``missing``;
    * ``status`` and ``headers`` that the page would have had, if ``resolved``.

    A revisit is a record of type ``revisit`` and status 304.  Records without
    a time or a URL with a host match nothing.  Of responses at the same time
    the greatest ``record_id`` counts.  Repeated revisits each keep their row.
    """
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    revisit = (F.col("record_type") == "revisit") & (F.col("status") == 304)
    headers = F.coalesce(F.col("headers").cast(HEADERS), F.array().cast(HEADERS))
    # At one time revisits sort before responses, which must be earlier.
    order = ["key", "captured_at", "is_full", "record_id"]
    blocks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    records = materialized(
        records.filter(full | revisit)
        .select("record_id", "url", "captured_at", headers.alias("headers"), full.alias("is_full"),
                F.when(F.col("captured_at").isNotNull(), canonical_url(F.col("url"))).alias("key"))
        .filter("key is not null or not is_full")
        .repartitionByRange(blocks, *order).withColumn("block", F.spark_partition_id()), "captures")

    response = F.when(F.col("is_full"), F.struct("key", "record_id", "captured_at", "headers"))
    # One row for each block: the last response of all blocks before.
    before = (
        records.groupBy("block").agg(F.max_by(response, F.when(F.col("is_full"), F.struct(*order))).alias("last"))
        .select("block", F.last("last", ignorenulls=True).over(
            Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("before")))
    within = Window.partitionBy("block", "key").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    found = (
        records.withColumn("within", F.last(response, ignorenulls=True).over(within))
        .filter("not is_full").join(before, "block", "left")
        .withColumn("found", F.coalesce("within", F.when(F.col("before.key") == F.col("key"), F.col("before"))))
        .withColumn("agree", _validators_agree(F.col("found.headers"), F.col("headers"))))
    resolved = F.coalesce("agree", F.lit(False))
    return found.select(
        "record_id", "url", "captured_at",
        F.when(F.col("found").isNull(), "missing").when(F.col("agree").isNull(), "unchecked")
        .when(F.col("agree"), "resolved").otherwise("changed").alias("state"),
        F.col("found.record_id").alias("response_id"), F.col("found.captured_at").alias("response_at"),
        F.when(resolved, 200).alias("status"),
        F.when(resolved, merged_headers(F.col("found.headers"), F.col("headers"), permitted)).alias("headers"))
