"""Counting ratings into histograms.

Counts are always aggregated first (map-side partial aggregation), and only
the small per-key results are joined or packed into arrays, so a hot film or
user never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, value: str, n: str = "n") -> DataFrame:
    """One row per distinct non-null ``value`` with its row count."""
    return df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias(n))


def binned_counts(value: Column | str, bins: Sequence[int]) -> list[Column]:
    """One ``count_if`` aggregate per bin value."""
    v = F.col(value) if isinstance(value, str) else value
    return [F.count_if(v == F.lit(b)).alias(f"bin_{b}") for b in bins]


def bins_array(bins: Sequence[int], prefix: str = "bin_") -> Column:
    """The bin counts of :func:`binned_counts` as one array column."""
    return F.array(*[F.col(f"{prefix}{b}").cast("long") for b in bins])
