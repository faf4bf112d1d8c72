"""Opening the visits topic as a stream, and publishing to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.schemas import TOPIC_RECORD_SCHEMA
from cohortlens.streaming.decode import drop_repeated_positions
from cohortlens.streaming.positions import unseen_records


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*TOPIC_RECORD_SCHEMA.fieldNames())


def landed_topic_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None, delay: str | None = None,
                        appends: bool = False) -> DataFrame:
    """Topic records landed as Parquet files in ``folder``, read as a stream.

    New files dropped into the folder are picked up by later micro-batches;
    ``file_glob`` selects which file names belong to the topic.  Files may
    repeat records, which are dropped (``delay``: see
    :func:`~cohortlens.streaming.decode.drop_repeated_positions`); a topic read
    directly never repeats a position and needs no such state.  A job that only
    ``appends`` its output can keep ranges of offsets instead of every position
    (:func:`~cohortlens.streaming.positions.unseen_records`).
    """
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(folder)
    return unseen_records(records) if appends else drop_repeated_positions(records, delay)


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for ``writeStream.format("kafka")`` publishing to ``topic``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
