"""The model store, and a stream that follows it; users and messages are made up for the tests."""

import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cohortlens.plans.classify import predict, train_segment_classifier
from cohortlens.plans.models import current_version, load_model
from cohortlens.sources.schemas import TOPIC_RECORD_SCHEMA
from cohortlens.streaming.jobs import latest_predictions, start_latest_predictions
from cohortlens.streaming.topic import landed_topic_stream


def profiles(spark, first, second):
    """Users with one domain each; those who visit a.test carry the label ``first``, the others ``second``."""
    return spark.createDataFrame([(f"u{i}-{d}f", label, [f"{d}.test"]) for i in range(6) for d, label in
                                  (("a", first), ("b", second))], "uid string, gender_age string, domains array<string>")


def label_of(spark, model, domain="a.test"):
    return predict(model, spark.createDataFrame([("x", [domain])], "uid string, domains array<string>")).first().gender_age


def land(spark, folder, offsets, domain="a.test"):
    rows = [(None, bytearray(json.dumps({"uid": f"m{o}", "visits": [{"url": f"http://{domain}/", "timestamp": 1}]}).encode()),
             "visits", 0, o, None) for o in offsets]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_training_twice_to_one_store_and_a_save_that_fails(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    train_segment_classifier(profiles(spark, "F", "M"), store)
    assert current_version(spark, store)[0] == 1 and label_of(spark, load_model(spark, store)) == "F"
    train_segment_classifier(profiles(spark, "M", "F"), store)
    assert current_version(spark, store)[0] == 2 and label_of(spark, load_model(spark, store)) == "M"

    def fail(self, path):
        spark.range(1).write.parquet(path)
        raise OSError("disk full")
    monkeypatch.setattr(PipelineModel, "save", fail)
    with pytest.raises(OSError):
        train_segment_classifier(profiles(spark, "F", "M"), store)
    assert current_version(spark, store)[0] == 2 and label_of(spark, load_model(spark, store)) == "M"


def test_a_running_stream_takes_up_a_new_model_and_survives_a_restart(spark, tmp_path):
    store, landed, out, checkpoint = (str(tmp_path / n) for n in ("store", "landed", "out", "checkpoint"))
    train_segment_classifier(profiles(spark, "F", "M"), store)
    land(spark, landed, [0, 1, 1])

    def start():
        return start_latest_predictions(landed_topic_stream(spark, landed), store, out, checkpoint, interval="100 milliseconds")
    query = start()
    query.processAllAvailable()
    train_segment_classifier(profiles(spark, "M", "F"), store)
    land(spark, landed, [2])
    query.processAllAvailable()
    query.stop()
    land(spark, landed, [1, 3])
    query = start()
    query.processAllAvailable()
    query.stop()
    got = latest_predictions(spark, out).orderBy("offset").select("offset", "gender_age", "model_version").collect()
    assert [tuple(r) for r in got] == [(0, "F", 1), (1, "F", 1), (2, "M", 2), (3, "M", 2)]
    # A batch written again after a failure, here with another label, changes nothing.
    spark.read.parquet(out).where("offset = 0").withColumns({"gender_age": F.lit("?"), "scored_at": F.current_timestamp()}) \
        .drop("batch_id").write.mode("append").parquet(f"{out}/batch_id=0")
    assert latest_predictions(spark, out).where("offset = 0").first().gender_age == "F"
