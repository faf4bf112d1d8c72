"""Writers for the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json_object(row: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON object in one text file."""
    row.select(F.to_json(F.struct(*row.columns)).alias("value")).coalesce(1) \
        .write.text(path)


def write_ranked_tsv(df: DataFrame, path: str, order_col: str, columns: list[str],
                     decimal_places: int | None = None) -> None:
    """Write ``columns`` as tab-separated lines in ``order_col`` order.

    The frame is range-partitioned on the order column, so the part files
    concatenated in name order give the global order.  ``decimal_places``
    formats the last column as a plain decimal with that many places.
    """
    cols = [F.col(c) for c in columns]
    if decimal_places is not None:
        cols[-1] = F.col(columns[-1]).cast(f"decimal(38,{decimal_places})").cast("string")
    line = F.concat_ws("\t", *cols).alias("value")
    df.repartitionByRange(order_col).sortWithinPartitions(order_col) \
        .select(line).write.text(path)
