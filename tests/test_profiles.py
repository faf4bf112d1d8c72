"""Streaming profiles over several batches and a restart; users and messages are made up for the tests."""

import datetime as dt
import json

from cohortlens.plans.classify import train_segment_classifier
from cohortlens.plans.models import load_model
from cohortlens.sources.schemas import TOPIC_RECORD_SCHEMA
from cohortlens.streaming.profiles import profile_predictions, start_profile_predictions
from cohortlens.streaming.jobs import start_changelog_sink, topic_records, wait_for_end
from cohortlens.streaming.topic import landed_topic_stream

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
#: (user, day, domain): ann comes back after exactly 14 days, then after 15; bob once, and once more much later.
SENT = [("ann", 0, "a"), ("bob", 1, "b"), ("ann", 10, "b"), ("ann", 24, "b"), ("ann", 39, "a"), ("bob", 80, "a"), ("cy", 81, None)]


def land(spark, folder, offset):
    uid, day, domain = SENT[offset]
    visits = [{"url": f"http://{domain}.test/", "timestamp": 1}] if domain else []
    row = (None, bytearray(json.dumps({"uid": uid, "visits": visits}).encode()), "visits", 0, offset, START + dt.timedelta(days=day))
    spark.createDataFrame([row], TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_batches_and_restarts_change_nothing_and_idle_users_are_forgotten(spark, tmp_path):
    store, landed = str(tmp_path / "store"), str(tmp_path / "landed")
    users = [(f"u{i}-{d}f", label, [f"{d}.test"]) for i in range(6) for d, label in (("a", "F"), ("b", "M"))]
    train_segment_classifier(spark.createDataFrame(users, "uid string, gender_age string, domains array<string>"), store)
    model, results = load_model(spark, store), []

    def run(name):
        out = str(tmp_path / name)
        query = start_profile_predictions(landed_topic_stream(spark, landed), model, f"{out}/data", f"{out}/checkpoint",
                                          available_now=True)
        query.awaitTermination()
        return f"{out}/data", query
    for offset in range(len(SENT)):  # one message and one restart at a time
        land(spark, landed, offset)
        path, query = run("steps")
    results.append(profile_predictions(spark, path))
    # Left in the state are bob's second profile with its domains, and cy's without any; ann's two rows are gone.
    kept = [o.numRowsTotal for p in query.recentProgress for o in p.stateOperators if o.operatorName.startswith("transformWithState")]
    results.append(profile_predictions(spark, run("at-once")[0]))
    for found in results:
        got = {(r.uid, r.n_messages, r.gender_age) for r in found.collect()}
        assert {x[:2] for x in got} == {("ann", 3), ("ann", 1), ("bob", 1), ("cy", 1)} and found.count() == 5
        assert {("ann", 3, "M"), ("ann", 1, "F"), ("bob", 1, "M"), ("bob", 1, "F")} <= got
    assert results[0].exceptAll(results[1]).isEmpty()
    assert kept[-1] == 3


def test_records_of_a_topic_table_in_several_files(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/visit_messages.parquet")
    records.repartition(3).write.parquet(f"{tmp_path}/visit_messages.parquet")
    wait_for_end(start_changelog_sink(topic_records(spark, str(tmp_path)), f"{tmp_path}/out", f"{tmp_path}/checkpoint",
                                      available_now=True))
    assert spark.read.parquet(f"{tmp_path}/out").count() == records.select("topic", "partition", "offset").distinct().count()
