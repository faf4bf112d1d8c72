"""Streaming jobs: final results against SQL, restarts, and scoring against batch."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlens.plans import classify as K
from cohortlens.plans.models import load_model
from cohortlens.sources.schemas import TOPIC_RECORD_SCHEMA
from cohortlens.streaming import jobs as J
from cohortlens.streaming.decode import FAULTS, classify_records, decoded_visits, drop_repeated_positions
from cohortlens.streaming.topic import landed_topic_stream
from tests.oracle import  spark_rows

CASES = [
    ("stream_visits", J.stream_visits_from_tables),
    ("stream_message_quarantine", J.stream_message_quarantine_from_tables),
    ("stream_user_profiles", J.stream_user_profiles_from_tables),
    ("stream_domain_counts", J.stream_domain_counts_from_tables),
    ("stream_visit_events", J.stream_visit_events_from_tables),
]


SPLIT_CASES = [
    ("stream_message_quarantine", J.stream_message_quarantine_from_tables),
    ("stream_user_profiles", J.stream_user_profiles_from_tables),
    ("stream_visit_events", J.stream_visit_events_from_tables),
    ("stream_visits", J.stream_visits_from_tables),
    ("stream_domain_counts", J.stream_domain_counts_from_tables),
]


def test_decoding_cases(spark):
    # Made-up topic records covering each way a message can fail to decode.
    values = [b'{"uid":"a","visits":[{"url":"http://a.org/","timestamp":5}]}', None, b"ping", b"", b"null",
              b"[1]", b"{}", b'{"uid":null}', b'{"uid":"b","visits":[', b'{"visits":null,"uid":"c","x":1}',
              b"\xff\xfe"]
    rows = [(None, v, "visits", 0, i, None) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    got = {r.offset: (r.reason, r.uid) for r in classify_records(records).collect()}
    assert got == {0: (None, "a"), 1: ("null_value", None), 2: ("bad_json", None), 3: ("bad_json", None),
                   4: ("bad_json", None), 5: ("bad_json", None), 6: ("no_uid", None), 7: ("no_uid", None),
                   8: ("bad_json", None), 9: (None, "c"), 10: ("bad_json", None)}
    text = {r.offset: r.text for r in classify_records(records).collect()}
    assert text[10] == "��"
    visits = {r.offset: r.visits for r in decoded_visits(records).collect()}
    assert visits[9] == [] and visits[0][0].url == "http://a.org/"


def test_text_after_an_object_and_repeated_fields(spark):
    # Made-up topic records.
    values = {'{"uid":"a"} garbage': "bad_json", '{"uid":"a"}{"uid":"b"}': "bad_json", '{"uid":"a"},{"uid":"b"}': "bad_json",
              '{"uid":"a"}]': "bad_json", '{"uid":"a"},': "bad_json", '1,{"uid":"a"}': "bad_json", '"uid"': "bad_json",
              ' {"uid":"a"} \n': None, '{"x":1,"uid":"a","x":2}': None, '{"uid":7}': "no_uid"}
    rows = [(None, v.encode(), "visits", 0, i, None) for i, v in enumerate(values)]
    found = classify_records(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).collect()
    assert {r.text: r.reason for r in found} == values
    assert {r.uid for r in found if r.reason is None} == {"a"}


def _split_topic(sf_dir, folder, parts):
    """Write the topic table as several files, in offset order, to replay in steps."""
    table = pq.read_table(f"{sf_dir}/visit_messages.parquet").sort_by([("offset", "ascending")])
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{folder}/part-{i:02d}.parquet"
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


@pytest.mark.parametrize("job", ["profiles", "domains", "events", "visits", "quarantine", "predictions"])
def test_restart_neither_loses_nor_repeats(spark, sf001, tmp_path, job):
    staged = tmp_path / "all"
    staged.mkdir()
    files = _split_topic(sf001, str(staged), 4)
    live = tmp_path / "live"
    live.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    if job == "predictions":
        trained = K.train_from_tables(spark, sf001, str(tmp_path / "model"))

    def run():
        records = landed_topic_stream(spark, str(live), max_files_per_trigger=1, appends=job not in ("profiles", "domains"))
        if job == "profiles":
            q = J.start_changelog_sink(J.user_profiles_stream(records), out, ckpt, available_now=True)
        elif job == "domains":
            q = J.start_changelog_sink(J.domain_visitor_stream(records), out, ckpt, available_now=True)
        elif job == "events":
            q = J.start_visit_events(records, out, ckpt, available_now=True)
        elif job == "quarantine":
            q = J.start_quarantine(records, out, ckpt, available_now=True)
        elif job == "predictions":  # each start loads the saved model anew, as a restarted job does
            q = J.start_segment_predictions(records, load_model(spark, trained.model_path), out, ckpt, available_now=True)
        else:
            q = J.start_stream_visits(records, out, ckpt, available_now=True)
        q.awaitTermination()

    import shutil
    for f in files[:2]:
        shutil.copy(f, live)
    run()
    for f in files[2:]:
        shutil.copy(f, live)
    run()
    run()
    if job == "profiles":
        got = J.latest_rows(spark, out, ["uid"]).select("uid", F.array_sort("domains"), "n_messages")
        want = J.stream_user_profiles_from_tables(spark, sf001)
    elif job == "domains":
        got = J.latest_rows(spark, out, ["domain", "uid"]).groupBy("domain").agg(F.sum("visits"), F.count("*"))
        want = J.stream_domain_counts_from_tables(spark, sf001)
    elif job == "events":
        got = spark.read.parquet(out).select("partition", "offset", "pos", "uid", "url", "visit_time",
                                             "visit_date", "domain")
        want = J.stream_visit_events_from_tables(spark, sf001)
    elif job == "quarantine":
        got, want = spark.read.parquet(out), J.stream_message_quarantine_from_tables(spark, sf001)
    elif job == "predictions":
        got = spark.read.json(out).select("partition", "offset", "uid", "gender_age")
        records = drop_repeated_positions(spark.read.parquet(f"{sf001}/visit_messages.parquet"))
        want = K.predict(trained.model, J.message_domains(decoded_visits(records)), keep=("partition", "offset", "uid"))
    else:
        got, want = spark.read.parquet(out), J.stream_visits_from_tables(spark, sf001)
    assert spark_rows(got) == spark_rows(want)


def test_stream_predictions_equal_batch_scoring(spark, sf001, tmp_path):
    trained = K.train_from_tables(spark, sf001, str(tmp_path / "model"))
    model = load_model(spark, trained.model_path)
    records = landed_topic_stream(spark, sf001, "visit_messages.parquet")
    q = J.start_segment_predictions(records, model, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                    available_now=True)
    q.awaitTermination()
    streamed = spark.read.json(str(tmp_path / "out"))
    batch = drop_repeated_positions(spark.read.parquet(f"{sf001}/visit_messages.parquet"))
    want = K.predict(model, J.message_domains(decoded_visits(batch)), keep=("partition", "offset", "uid"))
    assert spark_rows(streamed.select("partition", "offset", "uid", "gender_age")) == spark_rows(want)
    published = {(r.partition, r.offset): r.value for r in streamed.collect()}
    assert all(v.startswith('{"uid":') for v in published.values())
    console = J.start_segment_publisher(landed_topic_stream(spark, sf001, "visit_messages.parquet"), model,
                                        str(tmp_path / "console_ckpt"), "console", available_now=True)
    console.awaitTermination()
    assert console.exception() is None and console.lastProgress["numInputRows"] > 0


@pytest.mark.parametrize("appends", [False, True])
def test_repeated_position_in_a_later_batch_is_skipped(spark, tmp_path, appends):
    import datetime as dt

    import pyarrow as pa

    # Made-up topic records; offset 1 is landed twice, in two different files,
    # and offset 2 was sent earlier than the others.
    def record(offset, uid, day):
        value = ('{"uid":"%s","visits":[{"url":"http://a.org/","timestamp":5}]}' % uid).encode()
        return {"key": None, "value": value, "topic": "visits", "partition": 0, "offset": offset,
                "timestamp": dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc)}
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC"))])
    folder = tmp_path / "landed"
    folder.mkdir()
    pq.write_table(pa.Table.from_pylist([record(0, "u0", 20), record(1, "u1", 20)], schema), folder / "a.parquet")
    pq.write_table(pa.Table.from_pylist([record(1, "u1", 20), record(2, "u2", 1)], schema), folder / "b.parquet")
    records = landed_topic_stream(spark, str(folder), "*.parquet", max_files_per_trigger=1, appends=appends)
    out = str(tmp_path / "out")
    J.start_stream_visits(records, out, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    got = sorted((r.offset, r.uid) for r in spark.read.parquet(out).collect())
    assert got == [(0, "u0"), (1, "u1"), (2, "u2")]


def test_each_batch_counts_what_it_sets_aside(spark, sf0001, tmp_path):
    landed = tmp_path / "landed"
    landed.mkdir()
    _split_topic(sf0001, str(landed), 2)
    records = landed_topic_stream(spark, str(landed), max_files_per_trigger=1, appends=True)
    query = J.start_quarantine(records, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True)
    query.awaitTermination()
    batches = J.decoding_counts(query)
    assert len(batches) == 2
    total = {name: sum(b[name] for b in batches.values()) for name in ("decoded", *FAULTS)}
    once = classify_records(drop_repeated_positions(spark.read.parquet(str(landed))))
    want = dict(once.groupBy(F.coalesce("reason", F.lit("decoded"))).count().collect())
    assert {name: n for name, n in total.items() if n} == want
