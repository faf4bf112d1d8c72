"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

1. Every document's set of word shingles gets a signature of 60 symbols of 16
   bits; documents with one and the same set go on as one.
2. Signatures are split into 12 chunks of 5 symbols.  Two signatures that
   differ in at most 23 symbols have a chunk with at most one difference, so
   they agree on a chunk with one symbol left out: those are the join keys.
   (At a similarity of 0.8 all chunks differ twice in 1 of 10 million pairs.)
3. Documents that share a key are linked if their signatures are near enough,
   directly or from one to the next.  That gives loose groups, wide enough to
   hold all links of their documents.
4. Inside each loose group, links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.groups import n_buckets
from cohortlens.llm.words import SPACED, Words, free_name, mix, word_runs
from cohortlens.session import materialized
from cohortlens.sources.tables import read_table

CHUNKS, CHUNK = 12, 5
SYMBOLS = CHUNKS * CHUNK
#: Signatures that differ in more symbols than this don't put documents into one loose group.
LOOSE = 30
#: Bits of each symbol that travel with the join keys; symbols that differ in none of them count as equal.
PLANES = 4
#: Documents of a key are compared pair by pair for all keys at once, up to this many for one key.
FEW = 32
#: Loose groups with more documents, or more shingles, are compared in pairs of blocks of about this size.
BLOCK = 4000
#: A task that compares two such blocks needs about half a gigabyte.
BLOCK_SHINGLES = 3_000_000

_R = np.random.default_rng(11)
_TURN = _R.integers(0, 2**32, SYMBOLS, dtype=np.uint64).astype(np.uint32)
_SPREAD = _R.integers(0, 2**32, SYMBOLS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, text after text, and their bounds.

    A text of fewer words than ``size`` has its whole word sequence as its only one.
    """
    hashes, counts = words.hashes(), words.counts
    at, found = words.windows(hashes, size)
    for n in range(1, size):
        more, short = words.windows(hashes, n)
        alone = np.isin(more, words.first[:-1][counts == n])
        at, found = np.append(at, more[alone]), np.append(found, short[alone])
    owner = np.searchsorted(words.first, at, side="right") - 1
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1]))[:len(found)]
    return found[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 16-bit symbols for each non-empty set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.zeros((len(starts), SYMBOLS), np.uint16)
    if len(starts):
        x = (sets >> np.uint64(32)).astype(np.uint32)
        for k in range(SYMBOLS):
            least = np.minimum.reduceat((x ^ _TURN[k]) * _SPREAD[k], starts)
            out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def join_keys(signature: np.ndarray) -> np.ndarray:
    """For each signature, its chunks with one symbol left out, each packed into 64 bits."""
    chunks = signature.reshape(len(signature), CHUNKS, CHUNK).astype(np.uint64)
    out = np.zeros((len(signature), CHUNKS, CHUNK), np.uint64)
    for left_out in range(CHUNK):
        for k in range(CHUNK):
            if k != left_out:
                out[:, :, left_out] = out[:, :, left_out] << np.uint64(16) | chunks[:, :, k]
    return mix(mix(out.reshape(len(signature), -1)) + np.arange(SYMBOLS, dtype=np.uint64))


def _sign(docs: DataFrame, size: int) -> DataFrame:
    """(id, n, digest, signature) for every row of ``docs`` (id, text); texts without words have no signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, words in word_runs(batch.column(1), SPACED, lower=True):
                sets, bounds = shingles(words, size)
                n = np.diff(bounds)
                some = n > 0
                digest, signature = np.zeros((j - i, 2), np.uint64), signatures(sets, bounds)
                if some.any():
                    for k, x in enumerate((sets, mix(sets + np.uint64(1)))):
                        digest[some, k] = np.add.reduceat(x, bounds[:-1][some])
                rows = np.cumsum(some) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(n, pa.int64()), pa.array([x.tobytes() for x in digest]),
                     pa.array([signature[r].tobytes() if s else None for r, s in zip(rows, some, strict=True)], pa.binary())],
                    names=["id", "n", "digest", "signature"])

    return docs.mapInArrow(run, "id long, n long, digest binary, signature binary")


def sketches(signature: np.ndarray) -> np.ndarray:
    """One line for each of the lowest ``PLANES`` bits: that bit of all symbols of a signature in one number."""
    places = np.uint64(1) << np.arange(SYMBOLS, dtype=np.uint64)
    return np.stack([(signature >> np.uint16(k) & np.uint16(1)).astype(np.uint64) @ places for k in range(PLANES)])


def near(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether sketches differ in at most ``LOOSE`` symbols."""
    return np.bitwise_count(np.bitwise_or.reduce(x ^ y, axis=0)) <= LOOSE


def reached(sketch: np.ndarray) -> np.ndarray:
    """For each document, the position of the first one that near ones lead to."""
    out = np.arange(sketch.shape[1])
    left = out.copy()
    while len(left):
        start, last, left = left[0], left[:1], left[1:]
        while len(last) and len(left):
            x, y = sketch[:, last], sketch[:, left]
            if len(last) <= len(left):
                hit = np.zeros(len(left), bool)
                for k in range(len(last)):
                    hit |= near(x[:, k:k + 1], y)
            else:
                hit = np.array([near(x, y[:, k:k + 1]).any() for k in range(len(left))])
            last, left = left[hit], left[~hit]
            out[last] = start
    return out


def near_links(keys: np.ndarray, ids: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between documents that share a key, so that every near pair among them is connected."""
    order = np.lexsort((ids, keys))
    keys = keys[order]
    sizes = np.diff(np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)]), len(keys)))
    order, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    ids, sketch = ids[order], sketch[:, order]
    ends = np.cumsum(sizes)
    first = np.repeat(ends - sizes, sizes)
    hit = near(sketch, sketch[:, first])
    links = [(np.flatnonzero(hit), first[hit])]
    # Keys whose first document is near all others are done; so are pairs.
    open_ = (np.bincount(first[~hit], minlength=len(first) + 1)[ends - sizes] > 0) & (sizes > 2)
    for end, size in zip(ends[open_ & (sizes > FEW)].tolist(), sizes[open_ & (sizes > FEW)].tolist()):
        links.append((np.arange(end - size, end), end - size + reached(sketch[:, end - size:end])))
    at, last = np.flatnonzero(np.repeat(open_ & (sizes <= FEW), sizes)), np.repeat(ends, sizes)
    for step in range(1, FEW):
        at = at[at + step < last[at]]
        hit = near(sketch[:, at], sketch[:, at + step])
        links.append((at[hit] + step, at[hit]))
    a, b = (ids[np.concatenate(x)] for x in zip(*links, strict=True))
    found = np.unique(np.stack([a[a != b], b[a != b]], axis=1), axis=0)
    return found[:, 0], found[:, 1]


def _loose_groups(signed: DataFrame) -> DataFrame:
    """(id, component) of the documents that have a near enough neighbour."""
    buckets = n_buckets(signed.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, SYMBOLS)
            keys, ids, sketch = join_keys(signature).ravel(), batch.column(0).to_numpy(), sketches(signature).T
            bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            present, at = np.unique(bucket[order], return_index=True)
            parts = np.split(order, at[1:]) if len(present) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(present, pa.int32()), pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                 pa.array([ids[p // SYMBOLS].tobytes() for p in parts], pa.binary()),
                 pa.array([sketch[p // SYMBOLS].tobytes() for p in parts], pa.binary())],
                names=["bucket", "keys", "ids", "sketches"])

    def meet(rows: pa.Table) -> pa.Table:
        keys, ids, sketch = (np.frombuffer(b"".join(rows.column(c).to_pylist()), t) for c, t in (
            ("keys", np.uint64), ("ids", np.int64), ("sketches", np.uint64)))
        return pa.table([pa.array(x) for x in near_links(keys, ids, sketch.reshape(-1, PLANES).T)], names=["a", "b"])

    return components(signed.select("id", "signature")
                      .mapInArrow(send, "bucket int, keys binary, ids binary, sketches binary")
                      .groupBy("bucket").applyInArrow(meet, "a long, b long"))


def confirmed(sets: np.ndarray, bounds: np.ndarray, similarity: float) -> np.ndarray:
    """For each set, the position of the first one that links of at least ``similarity`` lead to.

    Linked sets are found from one to the next; each is compared with those
    that nothing has reached yet, all at once.
    """
    n, sizes = len(bounds) - 1, np.diff(bounds)
    _, codes = np.unique(sets, return_inverse=True)
    out, open_ = np.full(n, -1), np.arange(n)
    marked = np.zeros(len(sets) + 1, bool)
    for start in range(n):
        if out[start] >= 0:
            continue
        out[start], queue = start, [start]
        open_ = open_[out[open_] < 0]
        flat = np.concatenate([np.zeros(0, np.int64), *(codes[bounds[k]:bounds[k + 1]] for k in open_)]).astype(np.int64)
        while queue and len(open_):
            x = queue.pop()
            own = codes[bounds[x]:bounds[x + 1]]
            marked[own] = True
            both = np.add.reduceat(marked[flat], np.cumsum(sizes[open_]) - sizes[open_], dtype=np.int64)
            marked[own] = False
            hit = 100 * both >= round(100 * similarity) * (sizes[open_] + sizes[x] - both)
            if hit.any():
                out[open_[hit]] = start
                queue += open_[hit].tolist()
                flat, open_ = flat[np.repeat(~hit, sizes[open_])], open_[~hit]
    return out


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked if their sets of ``size``-word shingles (A-Z in
    lower case) have at least ``similarity`` (in whole hundredths) of their
    union in common.  ``component_id`` is the smallest id that links lead to,
    the document's own included.  A text of fewer words is one shingle; a text
    without words, or null, has none and is linked with nothing.  Rows with a
    null id get a null component.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = materialized(_sign(docs, size), "signatures")
    some = signed.filter(F.col("signature").isNotNull() & F.col("id").isNotNull())
    same = materialized(some.groupBy("n", "digest").agg(F.min("id").alias("id"), F.first("signature").alias("signature")),
                        "distinct-sets")
    loose = materialized(_loose_groups(same), "loose-groups")
    parts = loose.join(same.select("id", "n"), "id").groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("parts"))
    members = (loose.join(parts, "component")
               .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .filter((F.col("other") != F.col("part")) | (F.col("parts") == 1))
               .select(F.col("id").alias("of"), "component", F.least("part", "other").alias("lo"),
                       F.greatest("part", "other").alias("hi")))

    def confirm(rows: pa.Table) -> pa.Table:
        rows = rows.take(pa.array(np.unique(rows.column("id").to_numpy(), return_index=True)[1]))
        ids, sets, sizes = rows.column("id").to_numpy(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, words in word_runs(rows.column("text"), SPACED, lower=True):
            found, bounds = shingles(words, size)
            sets.append(found)
            sizes.append(np.diff(bounds))
        first = confirmed(np.concatenate(sets), np.append(0, np.cumsum(np.concatenate(sizes))), similarity)
        return pa.table([pa.array(ids), pa.array(ids[first])], names=["a", "b"])

    # A merge join at every size: whether a few members can be broadcast does not change how the texts are dealt out.
    links = (docs.join(members.hint("merge"), F.col("id") == F.col("of")).select("component", "lo", "hi", "id", "text")
             .groupBy("component", "lo", "hi").applyInArrow(confirm, "a long, b long"))
    found = components(links)
    return _with_components(signed, same, found)


def _with_components(signed: DataFrame, same: DataFrame, found: DataFrame) -> DataFrame:
    """Every document with the component of its shingle set."""
    sets = same.select("n", "digest", F.col("id").alias("first")).join(
        found.withColumnRenamed("id", "first"), "first", "left")
    sets = sets.select(F.col("n").alias("m"), F.col("digest").alias("of"),
                       F.coalesce("component", "first").alias("component"))
    return signed.join(sets, (F.col("n") == F.col("m")) & (F.col("digest") == F.col("of")), "left").select(
        "id", F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")).alias("component_id"))


def first_of_each(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without the near duplicates of one with a smaller ``doc_id``; columns stay."""
    of = free_name(docs, "of")
    gone = near_duplicates(docs, size, similarity).filter("id != component_id").select(F.col("id").alias(of))
    return docs.join(gone, F.col("doc_id") == F.col(of), "left_anti")


def duplicate_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its distinct word pairs, its component of near duplicates, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), size=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
