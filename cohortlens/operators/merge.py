"""A keyed table of each user's current rating per film, maintained by upserts.

The table keeps every distinct ``(rating, unix_epoch_time)`` version of a
``(user_id, item_id)`` pair, so merges are idempotent and commutative: applying
the same batch twice, or batches in any order, gives the same table.  Each
merge appends one folder ``snapshot=<n>`` holding only the versions not stored
before (an anti-join against the table), so a merge writes the size of its
news rather than the whole table, and re-running a batch writes nothing new.
Readers take the folders that carry a ``_SUCCESS`` marker, so a failed write
is never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["user_id", "item_id"]
VERSION = ["rating", "unix_epoch_time"]


def rating_versions(ratings: DataFrame) -> DataFrame:
    """Distinct complete versions of a ratings batch."""
    cols = KEY + VERSION
    return ratings.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull()
                         & F.col("unix_epoch_time").isNotNull()).select(*cols).distinct()


def current_ratings(versions: DataFrame) -> DataFrame:
    """Current rating per pair: latest time, ties broken by the greater rating."""
    best = F.max(F.struct("unix_epoch_time", "rating"))
    return versions.groupBy(*KEY).agg(best.alias("best"), F.count(F.lit(1)).alias("n_versions")) \
        .select(*KEY, F.col("best.rating").alias("rating"),
                F.col("best.unix_epoch_time").alias("unix_epoch_time"), "n_versions")


class LatestRatingsTable:
    """Snapshot folders ``<path>/snapshot=<n>`` of the versions table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), p, jvm

    def _snapshots(self) -> list[tuple[int, bool]]:
        """``(number, complete)`` of every snapshot folder."""
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("snapshot="):
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                found.append((int(name.split("=", 1)[1]), bool(done)))
        return sorted(found)

    def _complete_snapshots(self) -> list[int]:
        return [n for n, done in self._snapshots() if done]

    def latest_snapshot(self) -> int | None:
        done = self._complete_snapshots()
        return done[-1] if done else None

    def versions(self) -> DataFrame | None:
        done = self._complete_snapshots()
        if not done:
            return None
        return self.spark.read.parquet(*[f"{self.path}/snapshot={n}" for n in done])

    def merge(self, batch: DataFrame) -> int:
        """Upsert a ratings batch; returns the number of the folder written."""
        existing = self.versions()
        news = rating_versions(batch)
        if existing is not None:
            known = existing.alias("known")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in KEY + VERSION]
            news = news.alias("new").join(known, reduce(Column.__and__, same), "left_anti")
        # Numbered past every folder, complete or not: a folder left by a failed
        # write is never read and never reused.
        taken = [n for n, _ in self._snapshots()]
        target = max(taken) + 1 if taken else 0
        news.write.mode("errorifexists").parquet(f"{self.path}/snapshot={target}")
        return target

    def current(self) -> DataFrame:
        versions = self.versions()
        if versions is None:
            raise FileNotFoundError(f"no snapshot under {self.path}")
        return current_ratings(versions)
