"""Mixes of sources that meet target weights to the word.

Every source gets a word budget.  It is filled with whole documents: as many
full passes over the source as fit, then a seeded selection whose sizes add up
to what is left.  The selection is planned on counts of documents by exact
size, so the planning work depends on the number of distinct sizes and not on
the number of documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.words import free_name
from cohortlens.session import materialized
from cohortlens.sources.tables import read_table

#: Each group of equally long documents of a source is dealt to this many slots, so no group meets in one task.
SLOTS = 4096
#: The knapsack fills the words of about this many documents of mean size.
SPARE = 8
#: The knapsack is widened until it meets the budget, as long as its tables hold no more bits than this.
BITS = 1 << 32


def word_count(text: str | Column) -> Column:
    """Number of words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """``sizes`` with a column ``weight``: the given weights in turn, over the sources by code point, null last."""
    spark = sizes.sparkSession
    ordered = sizes.select("source").orderBy(F.col("source").isNull(), "source")
    turn = spark.createDataFrame(ordered.rdd.zipWithIndex().map(lambda x: (x[0][0], float(weights[x[1] % len(weights)]))),
                                 "source string, weight double")
    named = turn.withColumnRenamed("source", "of")
    return sizes.join(named, sizes["source"].eqNullSafe(named["of"])).drop("of")


def source_targets(sizes: DataFrame, budget: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size, weight) with ``target``: words for each source.

    The budget is shared by weight.  A target stops at ``most`` times its
    source's size, and the excess is shared again by weight among the others
    until none is above.
    """
    limit = F.col("source_size") * F.lit(float(most))
    level = 0.0
    while True:  # each pass stops at least one more source, or ends
        full = limit <= F.col("weight") * F.lit(level)
        used, open_weight, lowest = sizes.agg(
            F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))),
            F.min(F.when(~full, limit / F.col("weight")))).first()
        if not open_weight:
            break
        level = max(level, (budget - (used or 0.0)) / open_weight)
        if lowest > level:
            break
    return sizes.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def fill(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that the sizes add up to ``budget``, or as near below as any can.

    An even share of every size is fixed first, and a knapsack fills the rest.
    If it can't meet the budget, less is fixed and the knapsack gets more,
    until it decides on all documents or its tables would outgrow ``BITS``;
    only then may another choice come nearer.
    """
    words, n = int((sizes * counts).sum()), int(counts.sum())
    goal = min(int(budget), words)
    goal -= goal % (int(np.gcd.reduce(sizes[counts > 0])) or 1) if n else 0
    spare, best = SPARE * words // max(1, n), np.zeros(len(sizes), np.int64)
    found = _fill(sizes, counts, goal, spare, None)
    while found is not None:
        if (found * sizes).sum() >= (best * sizes).sum():
            best = found
        if (best * sizes).sum() == goal or spare >= goal:
            break
        spare = max(1, 4 * spare)
        found = _fill(sizes, counts, goal, spare, BITS)
    return best


def _fill(sizes: np.ndarray, counts: np.ndarray, budget: int, spare_words: int, bits: int | None) -> np.ndarray | None:
    """``fill`` with a knapsack of about ``spare_words``; None if its tables would hold more than ``bits``.

    The even share is taken from the longest size down, with the rounding
    carried on to the next.  Of documents too long for the knapsack, at least
    so many are taken that the shorter ones can fill what is left.  Bounded
    knapsack dynamic programming runs over the documents still available: bit
    ``w`` of ``reach[i]`` says that the first ``i`` parts can add up to ``w``
    words.
    """
    order = np.argsort(-sizes)
    taken = np.zeros(len(sizes), np.int64)
    words, aim = int((sizes * counts).sum()), max(0, budget - spare_words)
    seen = used = 0
    for k in order.tolist():
        if size := int(sizes[k]):
            seen += size * int(counts[k])
            share = max(0, aim * seen // words - used) // size
            if size > budget - aim:
                share = max(share, min((budget - used) // size, -((used + words - seen - budget) // size)))
            taken[k] = min(int(counts[k]), share)
            used += int(taken[k]) * size
    rest, spare = budget - used, counts - taken
    reach, mask, parts = [1], (1 << (rest + 1)) - 1, []
    for k in order.tolist():
        if not 0 < sizes[k] <= rest:
            continue
        n, step = min(int(spare[k]), rest // int(sizes[k])), 1
        while n and not reach[-1] >> rest:  # parts of 1, 2, 4, ... and the remainder make up every count
            if bits is not None and len(reach) * rest > bits:
                return None
            step = min(step, n)
            parts.append((k, step))
            reach.append((reach[-1] | reach[-1] << (step * int(sizes[k]))) & mask)
            n, step = n - step, step * 2
    at = reach[-1].bit_length() - 1
    for i in range(len(parts), 0, -1):
        k, n = parts[i - 1]
        if not reach[i - 1] >> at & 1:
            taken[k] += n
            at -= n * int(sizes[k])
    return taken


def _plan(groups: pd.DataFrame) -> pd.DataFrame:
    """For one source, the copies that all documents get and how many documents of each size get one more."""
    size, n = groups["size"].to_numpy(np.int64), groups["n"].to_numpy(np.int64)
    total, target = int((size * n).sum()), float(groups["target"].iloc[0])
    copies = int(target // total) if total else 0
    extra = fill(size, n, round(target - copies * total)) if total else np.zeros(len(n), np.int64)
    return groups[["source", "size"]].assign(copies=copies, extra=extra)


def mix(docs: DataFrame, weights: list[float] | DataFrame, total: float = 1.5, most: float = 2.0, seed: int = 0,
        text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """How often each document enters a mix: the key, source, size, source_size, target, copies, taken, draw.

    ``weights`` are used in turn over the sources in code-point order (null
    last), or given as a table (source, weight) with positive weights.  The
    mix holds ``total`` times the words of all documents; no source is asked
    for more than ``most`` (a whole number) times its words, which also
    bounds the copies of a document.  The chosen documents depend on the seed,
    the key and the text only, so reruns agree.  Documents without words are
    taken in no copy; rows with equal key and text that tie are told apart by
    nothing, and either may be taken.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = materialized(docs.select(
        F.col(key), F.col(source).cast("string").alias("source"), word_count(text).alias("size"),
        _draw(seed, F.col(key), F.col(text)).alias("draw")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = cyclic_weights(sizes, weights) if isinstance(weights, list) else sizes.join(
        weights.select(F.col("source").alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    weighted = materialized(weighted, "mix-sources")
    words = weighted.agg(F.sum("source_size")).first()[0] or 0
    targets = source_targets(weighted, total * words, most)

    slot = F.pmod(F.col("draw"), F.lit(SLOTS)).alias("slot")
    dealt = rows.groupBy("source", "size", slot).agg(F.count("*").alias("n"))
    by_size = dealt.groupBy("source", "size").agg(F.sum("n").alias("n"))
    named = targets.select(F.col("source").alias("of"), "target", "source_size")
    plan = (by_size.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of", "source_size")
            .groupBy("source").applyInPandas(_plan, "source string, size long, copies long, extra long"))
    # Whole slots are taken while they fit; only the slot in which the count is reached is ranked.
    up_to = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.select("source", "size", "slot", "n", F.coalesce(F.sum("n").over(up_to), F.lit(0)).alias("before"))
    p, b = plan.alias("p"), before.alias("b")
    slots = materialized(b.join(p, F.col("b.source").eqNullSafe(F.col("p.source")) & (F.col("b.size") == F.col("p.size")))
                         .select("b.source", "b.size", "b.slot", "copies",
                                 (F.col("extra") - F.col("before")).alias("room"), "n"), "mix-slots")
    r, s = rows.withColumn("slot", slot).alias("r"), slots.alias("s")
    met = r.join(s, F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.size") == F.col("s.size"))
                 & (F.col("r.slot") == F.col("s.slot"))).select("r.*", "copies", "room", "n")
    whole = met.filter((F.col("room") <= 0) | (F.col("room") >= F.col("n"))).withColumn(
        "more", (F.col("room") > 0).cast("long"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("draw", key))
    split = met.filter((F.col("room") > 0) & (F.col("room") < F.col("n"))).withColumn(
        "more", (rank <= F.col("room")).cast("long"))
    copies = F.when(F.col("size") > 0, F.col("copies") + F.col("more")).otherwise(F.lit(0))
    named = F.broadcast(named) if weighted.count() <= 10_000 else named
    return (whole.unionByName(split).withColumn("copies", copies)
            .join(named, F.col("source").eqNullSafe(F.col("of")))
            .select(key, "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), "draw"))


def with_copies(docs: DataFrame, weights: list[float] | DataFrame, seed: int = 0) -> DataFrame:
    """The documents that the mix takes, with the column ``copies`` (replaced if there is one): how often it takes each.

    Rows with equal key and text are taken equally often.
    """
    own = docs.drop("copies")
    of, drawn = free_name(own, "of"), free_name(own, "drawn")
    chosen = (mix(docs, weights, seed=seed).groupBy(F.col("doc_id").alias(of), F.col("draw").alias(drawn))
              .agg(F.max("copies").alias("copies")).filter("copies > 0"))
    return own.join(chosen, own["doc_id"].eqNullSafe(F.col(of)) & (_draw(seed, own["doc_id"], own["text"]) == F.col(drawn))
                    ).drop(of, drawn)


def _draw(seed: int, key: Column, text: Column) -> Column:
    return F.xxhash64(F.lit(seed), key, text)


def source_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of one and a half times all words, with source weights 5, 2, 1 in turn."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix(docs, [5.0, 2.0, 1.0]).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
