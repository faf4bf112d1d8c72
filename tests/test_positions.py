import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.streaming.positions import covered, unseen_records, with_offsets

RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


@given(st.lists(st.lists(st.integers(0, 60), max_size=30), max_size=6))
def test_ranges_hold_exactly_the_offsets_seen(batches):
    starts, ends, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), set()
    for batch in batches:
        offsets = np.unique(np.array(batch, np.int64))
        known = covered(starts, ends, offsets)
        assert known.tolist() == [o in seen for o in offsets.tolist()]
        starts, ends = with_offsets(starts, ends, offsets[~known])
        seen |= set(batch)
        assert [o for a, b in zip(starts, ends, strict=True) for o in range(a, b + 1)] == sorted(seen)
        assert len(starts) == sum(o - 1 not in seen for o in seen)


def test_state_grows_with_gaps_and_not_with_records(spark, tmp_path):
    """Made-up records: 5,000 offsets with one gap, landed twice in different order."""
    landed, out, checkpoint = (str(tmp_path / x) for x in ("landed", "out", "checkpoint"))
    records = spark.range(5000).where("id != 1234").selectExpr(
        "cast(null as binary) key", "cast(cast(id as string) as binary) value", "'visits' topic", "0 partition", "id offset",
        "timestamp_micros(1743296400000001 + id * 1000000) timestamp")

    def read_all():
        stream = unseen_records(spark.readStream.schema(RECORD).parquet(landed))
        stream.writeStream.option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True) \
            .start().awaitTermination()

    for order in ("offset", "value"):
        records.union(records.where("offset < 10")).repartition(3, order).write.mode("append").parquet(landed)
        read_all()
    got = spark.read.schema(RECORD).parquet(out)
    assert got.count() == 4999 and got.exceptAll(records).isEmpty()
    stored = [r.value.asDict(recursive=True) for r in spark.read.format("statestore").load(checkpoint).collect()]
    assert len(stored) == 1 and "[0, 1235]" in str(stored) and "[1233, 4999]" in str(stored)
