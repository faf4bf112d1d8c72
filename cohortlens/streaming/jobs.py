"""Streaming jobs over decoded visit messages.

Every job writes through a checkpointed sink, so a restarted query resumes
from its last committed offsets:

* append-only outputs (decoded visits, quarantine, predictions, landed visit
  events) use the file sink, whose commit log makes output exactly-once;
* running aggregates (user profiles, domain counts) run as stateful
  aggregations in update mode and write each micro-batch's changed keys to a
  change-log folder ``batch_id=<n>``; a re-run batch adds the same rows again,
  and the current state is one newest row per key.

The ``*_from_tables`` functions run a job over the landed topic table with an
``availableNow`` trigger and return the result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortlens.functions.time import timestamp_from_millis, utc_date_of_millis
from cohortlens.functions.urls import log_domains_of, with_log_domain
from cohortlens.plans.classify import predict, train_from_tables
from cohortlens.plans.models import current_version, load_model
from cohortlens.session import scratch_path
from cohortlens.sources.tables import table_path
from cohortlens.streaming.decode import FAULTS, classify_records, decoded_visits, quarantined_messages
from cohortlens.streaming.topic import landed_topic_stream

SCORING_INTERVAL = "10 seconds"
TOPIC_TABLE = "visit_messages"
DECODING = "decoding"


def message_domains(messages: DataFrame) -> DataFrame:
    """Add ``domains``: the non-null domains of the message's own visits."""
    domains = F.filter(log_domains_of(F.col("visits")), lambda d: d.isNotNull())
    return messages.withColumn("domains", domains)


# --- sinks ------------------------------------------------------------------

def _trigger(writer: DataStreamWriter, available_now: bool, interval: str | None) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval) if interval else writer


def start_file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    partition_by: Sequence[str] = (), available_now: bool = False,
                    interval: str | None = None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def _changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch_id={batch_id}")
    return write


def start_changelog_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                         interval: str | None = None) -> StreamingQuery:
    """Write each micro-batch's updated rows to ``path/batch_id=<n>``."""
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_changelog_writer(path))
    return _trigger(writer, available_now, interval).start()


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest change-log row of every key."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos", "batch_id")


# --- jobs ---------------------------------------------------------------------

def start_stream_visits(records: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    return start_file_sink(decoded_visits(records), path, checkpoint, **trigger)


def start_quarantine(records: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Set aside what can't be decoded; :func:`decoding_counts` tells how many messages each batch lost and why."""
    counted = classify_records(records).observe(DECODING, *(
        F.count_if(F.coalesce("reason", F.lit("decoded")) == name).alias(name) for name in ("decoded", *FAULTS)))
    return start_file_sink(quarantined_messages(counted), path, checkpoint, **trigger)


def decoding_counts(query: StreamingQuery) -> dict[int, dict[str, int]]:
    """For each recent batch of :func:`start_quarantine`, the messages that were decoded or had each fault.

    They are counted in the pass that writes the quarantine.
    """
    return {p.batchId: p.observedMetrics[DECODING].asDict() for p in query.recentProgress if DECODING in p.observedMetrics}


def segment_predictions_stream(records: DataFrame, model: PipelineModel) -> DataFrame:
    """Stateless scoring: one prediction per decoded message, from its own
    visits; ``value`` is the published JSON ``{uid, gender_age}``."""
    messages = message_domains(decoded_visits(records))
    scored = predict(model, messages, keep=("partition", "offset", "uid"))
    return scored.select("partition", "offset", "uid", "gender_age",
                         F.to_json(F.struct("uid", "gender_age")).alias("value"))


def start_segment_predictions(records: DataFrame, model: PipelineModel, path: str, checkpoint: str,
                              available_now: bool = False, interval: str | None = SCORING_INTERVAL) -> StreamingQuery:
    """Publish predictions as JSON lines to a folder every ``interval``."""
    return start_file_sink(segment_predictions_stream(records, model), path, checkpoint, fmt="json",
                           available_now=available_now, interval=interval)


def start_latest_predictions(records: DataFrame, store: str, path: str, checkpoint: str, available_now: bool = False,
                             interval: str | None = SCORING_INTERVAL) -> StreamingQuery:
    """Score every message with the model that is in use when its batch starts.

    A model saved to the store while the stream runs labels the batches after
    it.  Each batch adds its rows to ``path/batch_id=<n>`` with the number of
    the model; ``value`` is the published JSON.  A batch that a restart repeats
    is written again, maybe by a newer model: :func:`latest_predictions` returns
    every message once.
    """
    in_use: dict[str, PipelineModel] = {}

    def score(batch: DataFrame, batch_id: int) -> None:
        found = current_version(batch.sparkSession, store)
        if found is None:
            raise ValueError(f"no complete model in {store}")
        version, folder = found
        if folder not in in_use:
            in_use.clear()
            in_use[folder] = PipelineModel.load(folder)
        scored = predict(in_use[folder], message_domains(batch), keep=("partition", "offset", "uid"))
        scored.select("partition", "offset", "uid", "gender_age", F.lit(version).alias("model_version"),
                      F.to_json(F.struct("uid", "gender_age")).alias("value"), F.current_timestamp().alias("scored_at")
                      ).write.mode("append").parquet(f"{path}/batch_id={batch_id}")

    writer = decoded_visits(records).writeStream.option("checkpointLocation", checkpoint).foreachBatch(score)
    return _trigger(writer, available_now, interval).start()


def latest_predictions(spark: SparkSession, path: str) -> DataFrame:
    """(partition, offset, uid, gender_age, model_version) of every scored message; of repeated ones the first written."""
    row = F.struct("uid", "gender_age", "model_version")
    return (spark.read.parquet(path).groupBy("partition", "offset")
            .agg(F.min_by(row, F.struct("batch_id", "scored_at", "model_version")).alias("x"))
            .select("partition", "offset", "x.*"))


def start_segment_publisher(records: DataFrame, model: PipelineModel, checkpoint: str, sink: str = "console",
                            options: dict[str, str] | None = None, available_now: bool = False,
                            interval: str | None = SCORING_INTERVAL) -> StreamingQuery:
    """Publish predictions as ``(key, value)`` records to a console or Kafka sink
    (``options`` from :func:`cohortlens.streaming.topic.kafka_sink_options`)."""
    scored = segment_predictions_stream(records, model)
    out = scored.select(F.col("uid").alias("key"), "value")
    writer = out.writeStream.format(sink).option("checkpointLocation", checkpoint).outputMode("append")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return _trigger(writer, available_now, interval).start()


def user_profiles_stream(records: DataFrame) -> DataFrame:
    """Running bag of domains and message count per uid (update mode)."""
    messages = message_domains(decoded_visits(records))
    return messages.groupBy("uid").agg(F.flatten(F.collect_list("domains")).alias("domains"),
                                       F.count(F.lit(1)).alias("n_messages"))


def domain_visitor_stream(records: DataFrame) -> DataFrame:
    """Running visit count per ``(domain, uid)`` (update mode)."""
    messages = message_domains(decoded_visits(records))
    visits = messages.select("uid", F.explode("domains").alias("domain"))
    return visits.groupBy("domain", "uid").agg(F.count(F.lit(1)).alias("visits"))


def visit_events_stream(records: DataFrame) -> DataFrame:
    """One row per visit of every decoded message, with its position."""
    messages = decoded_visits(records)
    exploded = messages.select("partition", "offset", "uid", F.posexplode("visits").alias("pos", "v"))
    flat = exploded.select("partition", "offset", F.col("pos").cast("int"), "uid", F.col("v.url").alias("url"),
                           F.col("v.timestamp").alias("millis"))
    return with_log_domain(flat, "url").select(
        "partition", "offset", "pos", "uid", "url",
        timestamp_from_millis("millis").alias("visit_time"),
        utc_date_of_millis("millis").alias("visit_date"), "domain")


def start_visit_events(records: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append visits to a table partitioned by ``visit_date``."""
    return start_file_sink(visit_events_stream(records), path, checkpoint, partition_by=["visit_date"], **trigger)


# --- final results from the landed topic table -------------------------------

def topic_records(spark: SparkSession, tables_dir: str, appends: bool = False) -> DataFrame:
    """The topic table as a stream, be it one Parquet file or a folder of them."""
    # Spark takes a stream's plain path for a folder; a pattern may also match a single file.
    pattern = table_path(tables_dir, f"{{{TOPIC_TABLE}}}")
    return landed_topic_stream(spark, pattern, appends=appends)


def wait_for_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_visits_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-visits")
    wait_for_end(start_stream_visits(topic_records(spark, tables_dir, appends=True), f"{out}/data", f"{out}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/data")


def stream_message_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-quarantine")
    wait_for_end(start_quarantine(topic_records(spark, tables_dir, appends=True), f"{out}/data", f"{out}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/data")


def stream_segment_predictions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = load_model(spark, train_from_tables(spark, tables_dir).model_path)
    out = scratch_path(spark, "stream-predictions")
    wait_for_end(start_segment_predictions(topic_records(spark, tables_dir, appends=True), model, f"{out}/data", f"{out}/checkpoint",
                                   available_now=True))
    return spark.read.schema("partition int, offset long, uid string, gender_age string, value string") \
        .json(f"{out}/data").select("partition", "offset", "uid", "gender_age")


def stream_user_profiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-profiles")
    wait_for_end(start_changelog_sink(user_profiles_stream(topic_records(spark, tables_dir)), f"{out}/log",
                              f"{out}/checkpoint", available_now=True))
    state = latest_rows(spark, f"{out}/log", ["uid"])
    return state.select("uid", F.array_sort("domains").alias("domains"), "n_messages")


def stream_domain_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-domains")
    wait_for_end(start_changelog_sink(domain_visitor_stream(topic_records(spark, tables_dir)), f"{out}/log",
                              f"{out}/checkpoint", available_now=True))
    state = latest_rows(spark, f"{out}/log", ["domain", "uid"])
    return state.groupBy("domain").agg(F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("users"))


def stream_visit_events_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-visit-events")
    wait_for_end(start_visit_events(topic_records(spark, tables_dir, appends=True), f"{out}/data", f"{out}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/data").select(
        "partition", "offset", "pos", "uid", "url", "visit_time", "visit_date", "domain")
