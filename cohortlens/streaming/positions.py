"""Skipping repeated topic records with a state of offset ranges.

A topic numbers the records of a partition one after another, so the offsets
that were read form a few unbroken ranges.  Only these are kept as state: it
grows with the gaps between records, not with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets whose ranges are kept together.  Blocks of one partition are checked in different tasks.
OFFSETS_PER_BLOCK = 100_000
_STATE = "starts array<long>, ends array<long>"


def covered(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which offsets lie in one of the sorted, separate ranges (ends included)."""
    at = np.searchsorted(starts, offsets, side="right") - 1
    inside = at >= 0
    inside[inside] = offsets[inside] <= ends[at[inside]]
    return inside


def with_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges together with distinct offsets outside them; ranges that touch become one."""
    starts, ends = np.sort(np.append(starts, offsets)), np.sort(np.append(ends, offsets))
    apart = starts[1:] > ends[:-1] + 1
    return starts[np.append(True, apart)[:len(starts)]], ends[np.append(apart, True)[:len(ends)]]


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for rows in batches:
        rows = rows.drop_duplicates("offset")
        rows = rows[~covered(starts, ends, rows["offset"].to_numpy())]
        starts, ends = with_offsets(starts, ends, rows["offset"].to_numpy())
        yield rows.drop(columns="block")
    state.update((starts.tolist(), ends.tolist()))


def unseen_records(records: DataFrame) -> DataFrame:
    """A stream of topic records without those that repeat an earlier ``(topic, partition, offset)``.

    Exact in whatever order records arrive.  It serves jobs that append their
    output; Spark allows no running aggregation behind this kind of state.
    """
    # Times pass through pandas as numbers, so that no time zone can change them.
    columns = [F.unix_micros("timestamp").alias("timestamp") if c == "timestamp" else F.col(c) for c in records.columns]
    plain = records.select(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema.fields)
    block = F.floor(F.col("offset") / OFFSETS_PER_BLOCK).alias("block")
    fresh = plain.select("*", block).groupBy("topic", "partition", "block").applyInPandasWithState(
        _unseen, schema, _STATE, "append", GroupStateTimeout.NoTimeout)
    return fresh.withColumn("timestamp", F.timestamp_micros("timestamp"))
