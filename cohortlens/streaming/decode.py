"""Decoding topic records into visit messages, with a reason for each failure.

A record decodes when its value is valid UTF-8 holding a JSON object with a
string ``uid``.  Values are parsed once into Spark's VARIANT type, which keeps
JSON types, so a numeric uid, a JSON ``null`` or an array are told apart from
an object without a uid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISITS_TYPE = "array<struct<url:string,timestamp:bigint>>"
FAULTS = ("null_value", "bad_json", "no_uid")


def drop_repeated_positions(records: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop records repeating an earlier ``(topic, partition, offset)``.

    By default the streaming state keeps every position seen (only the three
    key columns), which is exact whatever order partitions are read in.  With
    ``delay`` the state is bounded by a watermark on the send time instead
    (copies share their send time); a record older than the watermark is then
    dropped as late, so use it only where partitions advance in step.
    """
    keys = ["topic", "partition", "offset"]
    if records.isStreaming and delay:
        return records.withWatermark("timestamp", delay).dropDuplicates(keys + ["timestamp"])
    return records.dropDuplicates(keys)


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the record decodes), ``text``, ``uid`` and
    ``visits`` (an empty array when missing or null).

    The parser stops after the first JSON value of a text, so a value is parsed
    as the first of two array elements, of which the second must be its own
    hash: text after the object then makes the value ``bad_json``.  Of repeated
    fields in an object the last counts; this turns on the session's setting
    ``spark.sql.variant.allowDuplicateKeys``.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.col("value").cast("string")
    end = F.xxhash64(raw)
    whole = F.when(F.is_valid_utf8(raw), F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), end.cast("string"), F.lit("]"))))
    parsed = F.when(F.try_variant_get(whole, "$[1]", "long") == end, F.try_variant_get(whole, "$[0]", "variant"))
    uid_type = F.schema_of_variant(F.try_variant_get(parsed, "$.uid", "variant"))
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(uid_type == "STRING", F.lit(None).cast("string"))
              .when(parsed.isNull() | ~is_object, F.lit("bad_json"))
              .otherwise(F.lit("no_uid")))
    visits = F.coalesce(F.try_variant_get(parsed, "$.visits", VISITS_TYPE), F.array().cast(VISITS_TYPE))
    return records.select(
        "topic", "partition", "offset", "timestamp",
        reason.alias("reason"),
        F.make_valid_utf8(raw).alias("text"),
        F.try_variant_get(parsed, "$.uid", "string").alias("uid"),
        visits.alias("visits"))


def decoded_visits(records: DataFrame) -> DataFrame:
    """``(partition, offset, uid, visits, sent_at)`` for every decoded record."""
    tagged = classify_records(records)
    return tagged.where(F.col("reason").isNull()).select(
        "partition", "offset", "uid", "visits", F.col("timestamp").alias("sent_at"))


def quarantined_messages(classified: DataFrame) -> DataFrame:
    """``(partition, offset, reason, text)`` of the classified records that do not decode."""
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "text")
