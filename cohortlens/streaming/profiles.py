"""Profiles of what streaming users visited lately, which end when a user stays away.

Each message adds only its own domains to the user's state, and the state of a
user who sends nothing for a while is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from cohortlens.plans.classify import predict, train_from_tables
from cohortlens.plans.models import load_model
from cohortlens.session import scratch_path
from cohortlens.streaming.decode import decoded_visits
from cohortlens.streaming.jobs import SCORING_INTERVAL, message_domains, start_changelog_sink, topic_records, \
    wait_for_end

IDLE_DAYS = 14
_PROFILE = "uid string, first long, last long, n_messages long, domains array<string>"
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RecentVisits(StatefulProcessor):
    """The domains of a user's messages since the last gap of more than ``idle`` microseconds."""

    def __init__(self, idle: int) -> None:
        self.idle = idle

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.span = handle.getValueState("span", "first long, last long, n long")
        self.domains = handle.getListState("domains", "domain string")

    def _timer(self, last: int) -> int:
        """Milliseconds at which no message can continue a profile any more."""
        return (last + self.idle) // 1000 + 1

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        messages = pd.concat(list(rows)).sort_values(["sent", "partition", "offset"])
        stored = self.span.get()
        first, last, n = stored or (0, 0, 0)
        before, new, ended = last, [], []
        for sent, domains in zip(messages["sent"].tolist(), messages["domains"], strict=True):
            if n and sent - last > self.idle:
                ended.append((key[0], first, last, n, self._visited(new)))
                self.domains.clear()
                n, new = 0, []
            first, last, n = (first if n else sent), max(sent, last if n else sent), n + 1
            new += [(d,) for d in domains]
        visited = self._visited(new)
        if new:
            self.domains.appendList(new)
        self.span.update((first, last, n))
        if stored:
            self.handle.deleteTimer(self._timer(before))
        self.handle.registerTimer(self._timer(last))
        yield pd.DataFrame([*ended, (key[0], first, last, n, visited)], columns=["uid", "first", "last", "n_messages", "domains"])

    def _visited(self, new: list[tuple[str]]) -> list[str]:
        stored = self.domains.get() if self.domains.exists() else ()
        return [d for d, in stored] + [d for d, in new]

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        self.span.clear()
        self.domains.clear()
        return iter(())

    def close(self) -> None:
        pass


def recent_profiles(records: DataFrame, idle_days: int = IDLE_DAYS, late: str = "1 day") -> DataFrame:
    """``(uid, first_sent, last_sent, n_messages, domains)`` of every profile that a batch changes (update mode).

    A message sent more than ``idle_days`` after the user's previous one starts
    a new profile.  Messages may arrive up to ``late`` after newer ones of other
    users; after that they are left out.  Messages of one user come in order, as a topic delivers them.
    """
    messages = message_domains(decoded_visits(records).withWatermark("sent_at", late)).select(
        "uid", "partition", "offset", "sent_at", F.unix_micros("sent_at").alias("sent"), "domains")
    profiles = messages.groupBy("uid").transformWithStateInPandas(
        RecentVisits(idle_days * 86_400_000_000), _PROFILE, "Update", "EventTime")
    return profiles.select("uid", F.timestamp_micros("first").alias("first_sent"), F.timestamp_micros("last").alias("last_sent"),
                           "n_messages", "domains")


def start_profile_predictions(records: DataFrame, model: PipelineModel, path: str, checkpoint: str,
                              idle_days: int = IDLE_DAYS, late: str = "1 day", available_now: bool = False,
                              interval: str | None = SCORING_INTERVAL) -> StreamingQuery:
    """Label every changed profile after each batch, in ``path/batch_id=<n>``; ``value`` is the published JSON.

    The state is kept in RocksDB, which this kind of state needs.
    """
    conf = records.sparkSession.conf
    scored = predict(model, recent_profiles(records, idle_days, late), keep=("uid", "first_sent", "last_sent", "n_messages"))
    scored = scored.withColumn("value", F.to_json(F.struct("uid", "gender_age")))
    before = conf.get(_STORE)
    conf.set(_STORE, _ROCKSDB)
    try:
        return start_changelog_sink(scored, path, checkpoint, available_now=available_now, interval=interval)
    finally:
        conf.set(_STORE, before)


def profile_predictions(spark: SparkSession, path: str) -> DataFrame:
    """``(uid, first_sent, last_sent, n_messages, gender_age)``: the last state of every profile, ended ones included."""
    last = F.max_by(F.struct("last_sent", "n_messages", "gender_age"), F.struct("batch_id", "n_messages"))
    return spark.read.parquet(path).groupBy("uid", "first_sent").agg(last.alias("x")).select("uid", "first_sent", "x.*")


def stream_profile_predictions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = load_model(spark, train_from_tables(spark, tables_dir).model_path)
    out = scratch_path(spark, "profile-predictions")
    wait_for_end(start_profile_predictions(topic_records(spark, tables_dir), model, f"{out}/data", f"{out}/checkpoint",
                                           available_now=True))
    return profile_predictions(spark, f"{out}/data")
