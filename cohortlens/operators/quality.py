"""Validation with quarantine: tag each row with the first failing check.

Exact repeated rows are detected by grouping identical rows and counting,
which keeps one row per distinct value in the shuffle (partial aggregation
collapses copies map-side), instead of numbering copies with a window that
would send a hot group of copies to one task.  Quarantined repeats are kept
as one row per distinct value with the number of surplus ``copies``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cohortlens.session import materialized

VALID = "valid"
REPEATED = "repeated_row"


def first_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition holds, else ``valid``."""
    expr = None
    for name, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(VALID)) if expr is not None else F.lit(VALID)


def collapse_copies(df: DataFrame, row_cols: Sequence[str]) -> DataFrame:
    """One row per distinct ``row_cols`` value with ``rows``, its number of copies."""
    return df.groupBy(*row_cols).agg(F.count(F.lit(1)).alias("rows"))


def assign_reason(collapsed: DataFrame, reason: Column,
                  repeats_before_checks: bool = False) -> DataFrame:
    """Attach ``reason`` (first failing check or ``valid``) and ``copies``.

    ``copies`` is the number of surplus copies counted as repeats.  When
    ``repeats_before_checks`` is false only valid values have repeats (the
    checks see every copy); otherwise every value's surplus copies are repeats
    and the checks see only the first copy.
    """
    tagged = collapsed.withColumn("reason", reason)
    if repeats_before_checks:
        return tagged.withColumn("copies", F.col("rows") - 1)
    return tagged.withColumn(
        "copies", F.when(F.col("reason") == VALID, F.col("rows") - 1).otherwise(F.lit(0)))


def reason_counts(collapsed: DataFrame, repeats_before_checks: bool = False) -> DataFrame:
    """Report ``(reason, n)`` from :func:`assign_reason` output.

    Every input row is counted once: under its failing check, as ``valid``
    (the first copy of a valid value) or as ``repeated_row``.
    """
    if repeats_before_checks:
        first = collapsed.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    else:
        per_row = F.when(F.col("reason") == VALID, F.lit(1)).otherwise(F.col("rows"))
        first = collapsed.groupBy("reason").agg(F.sum(per_row).alias("n"))
    repeats = collapsed.agg(F.sum("copies").alias("n")).select(F.lit(REPEATED).alias("reason"), "n")
    return first.unionByName(repeats).where(F.col("n") > 0) \
        .select("reason", F.col("n").cast("long").alias("n"))


def quarantine_rows(collapsed: DataFrame, row_cols: Sequence[str],
                    repeats_before_checks: bool = False) -> DataFrame:
    """Rejected rows: one row per distinct value and reason, with ``copies``."""
    if repeats_before_checks:
        failing = collapsed.where(F.col("reason") != VALID).select(*row_cols, "reason", F.lit(1).alias("copies"))
    else:
        failing = collapsed.where(F.col("reason") != VALID).select(*row_cols, "reason", F.col("rows").alias("copies"))
    repeats = collapsed.where(F.col("copies") > 0).select(*row_cols, F.lit(REPEATED).alias("reason"), "copies")
    return failing.unionByName(repeats)


def clean_rows(collapsed: DataFrame, row_cols: Sequence[str]) -> DataFrame:
    """Valid rows, one per distinct value."""
    return collapsed.where(F.col("reason") == VALID).select(*row_cols)


def write_validated(tagged: DataFrame, row_cols: Sequence[str], reasons: Sequence[str], quarantine_path: str,
                    clean_path: str, repeats_before_checks: bool = False) -> dict[str, int]:
    """Write the rejected and the clean rows of :func:`assign_reason` output, and return how many rows had each reason.

    One pass checks, counts and stores the rows; both outputs are copied from
    there.  The counts equal :func:`reason_counts`; ``reasons`` names the checks.
    """
    counts = Observation()
    own = F.col("rows") - F.col("copies")
    per_reason = [F.sum(F.when(F.col("reason") == name, own)).alias(name) for name in (VALID, *reasons)]
    stored = materialized(tagged.observe(counts, *per_reason, F.sum("copies").alias(REPEATED)), "validated")
    quarantine_rows(stored, row_cols, repeats_before_checks).write.parquet(quarantine_path)
    clean_rows(stored, row_cols).write.parquet(clean_path)
    return {name: n for name, n in counts.get.items() if n}
