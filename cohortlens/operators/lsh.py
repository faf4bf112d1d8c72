"""Approximate nearest documents by MinHash locality-sensitive hashing.

Exact search pairs a query with every document that shares any term, which
grows with the square of common terms' document frequency.  Here each
document's term set is summarised by ``num_hashes`` minimum hashes, grouped
into bands; documents that agree on a whole band land in the same bucket and
become candidates, which are then scored exactly.  Pairs with high term
overlap (high Jaccard similarity) are found with high probability.

Documents with identical term bags (exact copies) are collapsed to one
representative first and expanded afterwards, keeping only the lowest ``k``
ids of each group of copies, so a large group of copies never fills a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.similarity import lowest_members, rank_candidates


def minhash_buckets(vectors: DataFrame, num_hashes: int = 32, band_size: int = 4) -> DataFrame:
    """``(id, lang, band, bucket)``: one LSH bucket per document and band."""
    if num_hashes % band_size:
        raise ValueError("num_hashes must be a multiple of band_size")
    hashed = vectors.select("id", "lang", *[F.xxhash64("term", F.lit(i)).alias(f"h{i}") for i in range(num_hashes)])
    mins = hashed.groupBy("id", "lang").agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(num_hashes)])
    bands = [F.struct(F.lit(b).alias("band"),
                      F.xxhash64(*[F.col(f"h{i}") for i in range(b * band_size, (b + 1) * band_size)]).alias("bucket"))
             for b in range(num_hashes // band_size)]
    return mins.select("id", "lang", F.explode(F.array(*bands)).alias("b")).select("id", "lang", "b.band", "b.bucket")


def approx_nearest_documents(vectors: DataFrame, docs: DataFrame, queries: DataFrame, k: int = 10,
                             num_hashes: int = 32, band_size: int = 4) -> DataFrame:
    """``(query_id, id, lang, cosine, rank)`` from LSH candidates, scored exactly.

    ``vectors`` are normalised weights ``(id, lang, term, nw)``; ``docs`` has
    ``(id, lang, rep)`` for every document, ``rep`` naming its copy group.  Besides LSH
    candidates, each query's own copies and the lowest ids of its language
    are scored, so a query with few candidates still gets ``k`` rows.
    """
    groups = docs.where(F.col("lang").isNotNull()).select("id", "lang", "rep")
    rep_vectors = vectors.join(groups.where(F.col("id") == F.col("rep")).select("id"), "id", "left_semi")
    buckets = minhash_buckets(rep_vectors, num_hashes, band_size)

    q = queries.select("query_id").distinct().join(
        groups.select(F.col("id").alias("query_id"), "lang", F.col("rep").alias("q_rep")), "query_id")
    q_buckets = q.join(buckets.withColumnRenamed("id", "q_rep"), ["q_rep", "lang"])
    rep_pairs = q_buckets.join(buckets.withColumnRenamed("id", "rep"), ["lang", "band", "bucket"]) \
        .select("query_id", "q_rep", "lang", "rep").distinct()

    # Lowest ids per copy group and per language bound the expansion.
    members = lowest_members(groups, k + 1)
    lowest = groups.withColumn("pos", F.row_number().over(Window.partitionBy("lang").orderBy("id"))) \
        .where(F.col("pos") <= k + 1).select("lang", "rep")
    pad_pairs = q.join(lowest, "lang").select("query_id", "q_rep", "lang", "rep")
    own_group = q.select("query_id", "q_rep", "lang", F.col("q_rep").alias("rep"))
    pairs = rep_pairs.unionByName(pad_pairs).unionByName(own_group).distinct()

    qv = vectors.select(F.col("id").alias("q_rep"), "term", F.col("nw").alias("qw"))
    dv = vectors.select(F.col("id").alias("rep"), "term", "nw")
    dots = pairs.select("q_rep", "rep").distinct().join(qv, "q_rep").join(dv, ["rep", "term"]) \
        .groupBy("q_rep", "rep").agg(F.sum(F.col("qw") * F.col("nw")).alias("dot"))
    scored = pairs.join(dots, ["q_rep", "rep"], "left") \
        .withColumn("cosine", F.least(F.coalesce("dot", F.lit(0.0)), F.lit(1.0)))
    expanded = scored.join(members, "rep").where(F.col("id") != F.col("query_id")) \
        .select("query_id", "id", "lang", "cosine")
    return rank_candidates(expanded.dropDuplicates(["query_id", "id"]), 1, k)

