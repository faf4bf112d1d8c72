"""Parquet tables kept one per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.  Filters and projections applied
    later are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal the rows out to ``min_partitions`` tasks, if a number is given.

    For inputs kept in a few large row groups, which scans cannot split.
    """
    return df.repartition(min_partitions) if min_partitions else df
