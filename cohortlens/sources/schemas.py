"""Declared schemas of the project's inputs.  Every field is nullable."""

from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("unix_epoch_time", T.LongType()),
])

FILMS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_title", T.StringType()),
    T.StructField("release_date", T.StringType()),
])

CORPUS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("desc", T.StringType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

# One visit: the URL and the visit time in epoch milliseconds.
VISIT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

VISITS_SCHEMA = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("gender_age", T.StringType()),
    T.StructField("visits", T.ArrayType(VISIT_SCHEMA)),
])

# The record layout of a message-bus topic (as the Kafka source produces it).
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

COHORT_SCHEMA = T.StructType([
    T.StructField("autousers", T.ArrayType(T.StringType())),
])
