"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialized


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id that can be reached.

    Each round links the larger neighbours of every id to its smallest
    neighbour, then the smaller ones, until only stars are left.  Rounds grow
    with the logarithm of the longest path; every round is stored.
    """
    links = materialized(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        larger = (both.join(least, F.col("a") == F.col("of")).filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        smaller = (larger.join(least, F.col("a") == F.col("of"))
                   .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"),
                                                                                         F.col("m").alias("b")))).alias("x"))
                   .select("x.*").filter("a != b").distinct())
        links = materialized(smaller, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
