"""Questions that groups of documents ask about the whole corpus.

Documents are dealt to groups of bounded size.  A group reduces its texts to
distinct 64-bit keys and asks about each key once, so even a key that a third
of all documents hold reaches the task that answers it once per group at most.
Keys travel packed, one row for each group and bucket of keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Groups of documents for each shuffle partition.
PER_PARTITION = 2
ASKED = "bucket int, asker int, keys binary, more binary"


def n_buckets(spark: SparkSession) -> int:
    """One for each shuffle partition; ``spark.sql.shuffle.partitions`` is set by the size of the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def by_range(docs: DataFrame, key: str, into: str) -> DataFrame:
    """``docs`` with a group number ``into`` that grows with the key (null keys last), dealt out by it.

    Groups hold about equally many documents; rows of one key stay together.
    """
    spark = docs.sparkSession
    n = PER_PARTITION * n_buckets(spark)
    bounds = np.unique(np.array(docs.select(F.col(key).cast("double")).approxQuantile(
        key, [i / n for i in range(1, n)], 0.2 / n), np.float64))

    @F.pandas_udf("int")
    def group(keys: pd.Series) -> pd.Series:
        values = keys.to_numpy(np.float64, na_value=np.inf)
        return pd.Series(np.searchsorted(bounds, values, side="right").astype(np.int32))

    return docs.withColumn(into, group(F.col(key).cast("double"))).repartition(n_buckets(spark), into)


def ask(asker: int, buckets: int, keys: np.ndarray, more: np.ndarray) -> pa.Table:
    """The rows of ``ASKED`` for one group's distinct keys, each with one more 64-bit number."""
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    present, at = np.unique(bucket[order], return_index=True)
    parts = [np.split(x[order], at[1:]) if len(at) else [] for x in (keys, more)]
    return pa.table([pa.array(present.astype(np.int32)), pa.array([asker] * len(present), pa.int32()),
                     *(pa.array([x.tobytes() for x in p], pa.binary()) for p in parts)],
                    names=["bucket", "asker", "keys", "more"])


def asked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Who asked, the keys and their further numbers, of all rows of one bucket."""
    keys, more = (unpack(table.column(c)) for c in ("keys", "more"))
    sizes = [len(x.as_py()) // 8 for x in table.column("keys")]
    return np.repeat(table.column("asker").to_numpy(), sizes), keys, more


def unpack(packed: pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in packed), kind)


def answers(asker: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """For each asker, the bytes of its part of every column."""
    order = np.argsort(asker, kind="stable")
    present, at = np.unique(asker[order], return_index=True)
    if len(present):
        parts = [np.split(c[order], at[1:]) for c in columns]
        yield from ((a, [p[i].tobytes() for p in parts]) for i, a in enumerate(present.tolist()))
