"""Benchmark passages in training documents.

The normalised word windows of all benchmark items form a hash set, which is
broadcast; every document's windows are looked up in it, each hit is verified
word by word, and the covered words are reported, so that a caller can drop
documents or cut spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.words import ALPHANUMERIC, find_words, free_name, runs, text_bytes, with_result
from cohortlens.session import materialized
from cohortlens.sources.tables import read_table

WINDOW = 13
#: Most windows in one broadcast (about 200 bytes each); longer benchmarks are scanned for block by block.
BLOCK_WINDOWS = 500_000
HITS = "struct<n_words:long,spans:array<struct<start:int,stop:int>>,items:array<string>>"


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, item: str = "item_id",
                      text: str = "text") -> DataFrame:
    """The distinct windows of the benchmark: hash, n (words in it), words, items.

    An item with fewer words than ``window`` is one window; one without words
    or text gives none.  ``items`` holds the ids (as text) of all items with
    the window; null ids are left out of it.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            ids = batch.column(0).to_pylist()
            for i, j in runs(bounds):
                words = find_words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], ALPHANUMERIC, lower=True)
                hashes, short = words.hashes(), np.unique(words.counts)
                rows: list[tuple] = []
                for n in {*short[(short > 0) & (short < window)].tolist(), window}:
                    at, found = words.windows(hashes, n)
                    owner = np.searchsorted(words.first, at, side="right") - 1
                    keep = (words.counts[owner] == n) | (n == window)
                    rows += [(h, n, _phrase(words, a, n), ids[i + o])
                             for a, h, o in zip(at[keep], found[keep].view(np.int64), owner[keep], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], t) for k, t in
                     enumerate((pa.int64(), pa.int32(), pa.binary(), pa.string()))],
                    names=["hash", "n", "words", "item"])

    return (benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
            .mapInArrow(cut, "hash long, n int, words binary, item string")
            .groupBy("hash", "n", "words").agg(F.collect_set("item").alias("items")))


def _phrase(words, at: int, n: int) -> bytes:
    return b" ".join(words.data[words.starts[k]:words.ends[k]].tobytes() for k in range(at, at + n))


def _scanner(spark: SparkSession, rows: list) -> Callable[[pa.Array], pa.Array]:
    """A function that finds the given windows in a column of texts."""
    by_hash: dict[int, list] = {}
    for r in rows:
        by_hash.setdefault(r["hash"], []).append((bytes(r["words"]), r["items"]))
    lengths = {n: np.sort(np.array([r["hash"] for r in rows if r["n"] == n], np.int64)) for n in {r["n"] for r in rows}}
    shared = spark.sparkContext.broadcast((by_hash, lengths))

    def scan(texts: pa.Array) -> pa.Array:
        phrases, sets = shared.value
        data, bounds = text_bytes(texts)
        counts, spans, items = [], [], []
        for i, j in runs(bounds):
            words = find_words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], ALPHANUMERIC, lower=True)
            hashes, found = words.hashes(), [([], set()) for _ in range(j - i)]
            for n, known in sets.items():
                at, window = words.windows(hashes, n)
                window = window.view(np.int64)
                near = known[np.minimum(np.searchsorted(known, window), len(known) - 1)]
                for a, h in zip(at[near == window].tolist(), window[near == window].tolist(), strict=True):
                    phrase = _phrase(words, a, n)
                    if of := [ids for p, ids in phrases[h] if p == phrase]:
                        own = int(np.searchsorted(words.first, a, side="right")) - 1
                        found[own][0].append((a - int(words.first[own]), a - int(words.first[own]) + n))
                        found[own][1].update(*of)
            counts += words.counts.tolist()
            spans += [merged(s) for s, _ in found]
            items += [sorted(x) for _, x in found]
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()),
             pa.array([[{"start": a, "stop": b} for a, b in s] for s in spans],
                      pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
             pa.array(items, pa.list_(pa.string()))], names=["n_words", "spans", "items"])

    return scan


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans (start, stop) in order, with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, into: str, text: str = "text", window: int = WINDOW,
                   block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` with one struct column ``into``: n_words, spans, items.

    ``spans`` are the word ranges (start, stop) that benchmark windows cover,
    joined where they meet or overlap; ``items`` are the ids, as text, of the
    items whose windows occur.  Words are runs of letters and digits, A-Z in
    lower case.  A null or empty text has no words; an empty benchmark hits
    nothing; repeated rows are judged alike.  A benchmark of more than
    ``block_windows`` distinct windows is looked for in several scans, with
    the hits so far stored in between.
    """
    spark = docs.sparkSession
    grams = benchmark_windows(benchmark, window)
    blocks = 1
    if (n := grams.count()) > block_windows:
        blocks = -(-n // (block_windows // 2))
    for k in range(blocks):
        rows = grams.filter(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == k).collect()
        if not k:
            docs = with_result(docs, text, _scanner(spark, rows), into, HITS)
            continue
        more = free_name(docs, "more")
        both = with_result(materialized(docs, "benchmark-hits"), text, _scanner(spark, rows), more, HITS)
        joined = F.struct(F.col(f"{more}.n_words").alias("n_words"),
                          _meet(F.concat(f"{into}.spans", f"{more}.spans")).alias("spans"),
                          F.array_union(f"{into}.items", f"{more}.items").alias("items"))
        docs = both.withColumn(into, joined).drop(more)
    return docs


def _meet(spans: Column) -> Column:
    """Word ranges of two scans, joined where they overlap or touch."""
    kind = "array<struct<start:int,stop:int>>"
    return F.aggregate(F.array_sort(spans), F.lit(None).cast(kind), lambda out, x: F.when(
        out.isNull(), F.array(x)).when(
        F.element_at(out, -1)["stop"] >= x["start"],
        F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.struct(
            F.element_at(out, -1)["start"].alias("start"),
            F.greatest(F.element_at(out, -1)["stop"], x["stop"]).alias("stop"))))).otherwise(
        F.concat(out, F.array(x))), lambda out: F.coalesce(out, F.array().cast(kind)))


def words_hit(hits: str) -> Column:
    """Number of words that the spans of the struct column ``hits`` cover."""
    return F.aggregate(f"{hits}.spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])


def is_contaminated(hits: str, share: float = 0.05) -> Column:
    """Whether benchmark windows cover at least ``share`` of the words (and any at all)."""
    hit = words_hit(hits)
    return (hit > 0) & (hit / F.greatest(F.col(f"{hits}.n_words"), F.lit(1)) >= share)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, text: str = "text") -> DataFrame:
    """The documents of which benchmark windows cover less than ``share``, with their own columns only."""
    hits = free_name(docs, "benchmark_hits")
    return benchmark_hits(docs, benchmark, hits, text).filter(~is_contaminated(hits, share)).drop(hits)


def benchmark_contamination_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items found, as counts and a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"), "hits")
    return found.select(
        "doc_id", F.col("hits.n_words").alias("n_words"), words_hit("hits").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"),
        is_contaminated("hits").alias("contaminated"))
