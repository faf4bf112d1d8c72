"""Exact top-k search by inner product, in three phases with a uniform threshold.

A vector's score for a query is the sum of its entries in a few score lists,
one per block of coordinates.

1. Every task gathers the best local entries of each list.  The k-th best
   total among them is a safe cutoff: no lower total can be in the result.
2. The cutoff is broadcast.  An entry is sufficient if it reaches the cutoff
   divided by the number of lists; a vector without a sufficient entry in any
   list stays below the cutoff.
3. The totals of the remaining vectors are resolved exactly and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.session import materialized
from cohortlens.sources.tables import read_table

LISTS = 4  # divides _NONE, so that an own row adds up to exactly that
#: About this many queries are searched for at once; their vectors are what is broadcast.
QUERY_BLOCK = 2048
_CHUNK = 1024  # vectors scored at once
_NONE = np.iinfo(np.int64).min


def whole_numbers(vector: str, scale: int) -> Column:
    """The vector with each component as floor(scale * x); null if it is null or holds a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` components; shorter ones are filled up with zeros."""
    sizes = np.asarray(vectors.value_lengths())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out[:, :width]


def _entries(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """The entries of each list, for all queries and vectors.  Floating point serves while it is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if most < 2**53 else np.int64
    q, v = queries.astype(kind), vectors.astype(kind)
    blocks = np.array_split(np.arange(queries.shape[1]), LISTS)
    return [(q[:, b] @ v[:, b].T).astype(np.int64) for b in blocks]


def _chunks(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray):
    """Per chunk of vectors: ids and list entries; those of a query's own row add up to ``_NONE``."""
    for batch in batches:
        for i in range(0, batch.num_rows, _CHUNK):
            part = batch.slice(i, _CHUNK)
            own = part.column(0).to_numpy()
            entries = _entries(queries, _matrix(part.column(1), queries.shape[1]))
            at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            same = np.flatnonzero(ids[at] == own)
            for e in entries:
                e[at[same], same] = _NONE // LISTS
            yield own, entries


def totals_of_best(entries: list[np.ndarray], k: int) -> np.ndarray:
    """For each query, the totals of the vectors among the ``k`` best of any list; ``_NONE`` fills up the rows."""
    n = entries[0].shape[1]
    best = np.sort(np.concatenate([np.argpartition(e, n - min(k, n), axis=1)[:, -k:] for e in entries], axis=1), axis=1)
    total = reduce(np.add, (np.take_along_axis(e, best, axis=1) for e in entries))
    total[:, 1:][best[:, 1:] == best[:, :-1]] = _NONE
    return total


def totals_of_sufficient(entries: list[np.ndarray], cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and total of every pair with an entry of at least its share of the query's cutoff.

    No other pair can reach the cutoff, so its entries are not added up.
    """
    share = np.floor_divide(cutoff, LISTS)[:, None]
    q, v = np.nonzero(reduce(np.logical_or, (e >= share for e in entries)))
    return q, v, reduce(np.add, (e[q, v] for e in entries))


def _search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast((ids, queries))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        best = np.full((len(ids), k), _NONE)
        for _, entries in _chunks(batches, ids, queries):
            both = np.concatenate([best, totals_of_best(entries, k)], axis=1)
            best = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        q, _ = np.nonzero(best > _NONE)
        yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(best[best > _NONE])], names=["q", "score"])

    ranked = Window.partitionBy("q").orderBy(F.desc("score"))
    lowest = (vectors.mapInArrow(gather, "q long, score long")
              .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
              .filter(F.col("rank") == k).select("q", "score").collect())
    cutoff = np.full(len(ids), _NONE)
    for q, score in lowest:
        cutoff[q] = score
    cutoffs = spark.sparkContext.broadcast(cutoff)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, queries), cutoff = shared.value, cutoffs.value
        q, found, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for own, entries in _chunks(batches, ids, queries):
            at, v, total = totals_of_sufficient(entries, cutoff)
            kept = (total >= cutoff[at]) & (total > _NONE)
            q, found, score = np.append(q, at[kept]), np.append(found, own[v[kept]]), np.append(score, total[kept])
            order = np.lexsort((found, -score, q))
            q, found, score = q[order], found[order], score[order]
            keep = np.arange(len(q)) - np.searchsorted(q, q) < k  # ties beyond k go, the larger ids first
            q, found, score = q[keep], found[keep], score[keep]
        yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(found), pa.array(score)],
                                         names=["query_id", "id", "score"])

    last = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (vectors.mapInArrow(resolve, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(last)).filter(F.col("rank") <= k))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of highest inner product for every query row: query_id, rank, id, score.

    Components count as floor(scale * x).  Rows with a null key, a null
    vector, or a null or non-finite component take no part; shorter vectors
    are filled up with zeros.  Rows with the query's own key are left out of
    its list, and a query key that occurs in several rows is searched for once.
    Ties go to the smaller key.  A query with fewer than ``k`` other rows gets
    them all; no queries give an empty result.
    """
    spark = vectors.sparkSession
    usable = (vectors.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), is_query.alias("asks"),
                                                           whole_numbers(vector, scale).alias("v"))
              .filter(F.col("v").isNotNull()))
    asked = usable.filter("asks").groupBy("id").agg(F.min("v").alias("v"))
    n, width = asked.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    blocks, parts = -(-n // QUERY_BLOCK), []
    for b in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).orderBy("id").toArrow()
        if rows.num_rows:
            ids = rows.column("id").to_numpy().copy()
            found = _search_block(usable.select("id", "v"), ids, _matrix(rows.column("v").combine_chunks(), width), k)
            parts.append(found if blocks == 1 else materialized(found, "top-k"))
    return reduce(DataFrame.unionByName, parts).select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")


def nearest_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector id."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 100 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
