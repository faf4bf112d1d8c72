"""Removal of word sequences that already occur in an earlier document.

Repeated windows are found level by level.  The first level compares short
windows; those that occur in one place only are out, and the others are
extended to twice the length, until the length asked for is reached or no
candidate survives.  Below the full length, one short window speaks for each
full one that holds it: the one of smallest hash, which is the same wherever
the full window occurs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.groups import ASKED, answers, ask, asked, by_range, n_buckets, unpack
from cohortlens.llm.words import SPACED, find_words, free_name, mix, runs, text_bytes
from cohortlens.sources.tables import read_table

WINDOW = 13
#: Windows of the first level have at least this many words.
SHORTEST = 5
_END = np.uint64(2**64 - 1)


def levels(window: int, shortest: int = SHORTEST) -> list[int]:
    """Window lengths that double up to ``window``."""
    out = [window]
    while (half := -(-out[0] // 2)) >= shortest:
        out.insert(0, half)
    return out


class Group:
    """The words of one group of documents, in the order of their keys."""

    def __init__(self, docs: pa.Table, key: str, text: str) -> None:
        ids = docs.column(key).cast(pa.int64()).fill_null(2**63 - 1).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.docs, ids = docs.take(pa.array(self.order)), ids[self.order]
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.fill_null(self.docs.column(text).combine_chunks().cast(pa.large_string()), "")
        # With a blank after each text, every word has a byte behind it that belongs to the text.
        data, bounds = text_bytes(pc.binary_join_element_wise(texts, space, nothing))
        self.words = find_words(data, bounds, SPACED)
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *(
            find_words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], SPACED).hashes() for i, j in runs(bounds))])
        self.rank = np.searchsorted(ids, ids)[self.words.text_of()]  # documents with one key share a rank

    def windows(self, length: int, salt: int = 0) -> np.ndarray:
        """The hash of the window of ``length`` words at each word; the highest number where its text is too short."""
        out = np.full(len(self.hashes), _END)
        at, found = self.words.windows(mix(self.hashes + np.uint64(salt)) if salt else self.hashes, length)
        out[at] = np.minimum(found, _END - np.uint64(1))
        return out

    def speakers(self, full: int, length: int) -> np.ndarray:
        """For each word, the smallest hash among the windows of ``length`` in the full window that starts there."""
        short = self.windows(length)
        fits = self.windows_fit(full)
        out = short.copy()
        for k in range(1, full - length + 1):
            np.minimum(out[:-k], short[k:], out=out[:-k])
        out[~fits] = _END
        return out

    def windows_fit(self, length: int) -> np.ndarray:
        left = np.repeat(self.words.first[1:], self.words.counts) - np.arange(len(self.hashes))
        return left >= length

    def earlier_here(self, window: np.ndarray) -> np.ndarray:
        """Whether each window also starts in an earlier document of this group."""
        order = np.argsort(window, kind="stable")
        new = np.append(True, window[order][1:] != window[order][:-1])[:len(order)]
        first = self.rank[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        out = np.zeros(len(order), bool)
        out[order] = self.rank[order] > first
        return out & (window != _END)

    def without(self, hit: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Words of each text, words covered by the windows that ``hit`` marks, and the other words joined by blanks."""
        edges = np.zeros(len(hit) + length + 1, np.int64)
        edges[:len(hit)] += hit
        edges[length:len(hit) + length] -= hit
        covered = np.cumsum(edges)[:len(hit)] > 0
        w, keep = self.words, ~covered
        marks = np.zeros(len(w.data) + 2, np.int8)
        marks[w.starts[keep]] += 1
        marks[w.ends[keep] + 1] -= 1
        data = w.data.copy()
        data[w.ends] = 0x20
        size = np.where(keep, w.ends - w.starts + 1, 0)
        kept = data[np.cumsum(marks, dtype=np.int8)[:len(data)] > 0].tobytes()
        ends = np.append(0, np.cumsum(size))[w.first]
        removed = np.append(0, np.cumsum(covered))[w.first]
        return w.counts, np.diff(removed), [kept[a:max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _bound(emit: Callable, level: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda own, found: emit(level, own, found)


def drop_repeats(docs: DataFrame, into: str, window: int = WINDOW, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one struct column ``into``: n_words, n_removed, kept.

    A word is removed if a window of ``window`` words that covers it also
    starts in a document with a smaller key; windows are judged on the texts
    as given.  ``kept`` holds the remaining words, joined by single blanks.
    Words are separated by ASCII white space and compared as they are.
    Null and empty texts have no words.  Rows with one key count as one
    document and do not repeat each other; rows with a null key come last.
    """
    spark = docs.sparkSession
    group = free_name(docs, "group_no")
    grouped = by_range(docs, key, group)
    texts = grouped.select(F.col(group).alias("asker"), F.col(key), F.col(text))
    buckets = n_buckets(spark)
    repeated: DataFrame | None = None
    lengths = levels(window)

    def emit(level: int, own: pa.Table, found: pa.Table | None) -> pa.Table:
        if not own.num_rows:
            return ask(0, buckets, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        g, length = Group(own, key, text), lengths[level]
        speaker = g.speakers(window, length)
        alive = speaker != _END
        if found is not None:
            alive &= _member(g.speakers(window, lengths[level - 1]), unpack(found.column("keys")))
        keys, at = np.unique(speaker[alive], return_index=True)
        more = g.windows(length, salt=1)[alive][at] if length == window else np.zeros(len(keys), np.uint64)
        return ask(own.column("asker")[0].as_py(), buckets, keys, more)

    def answer(last: bool, rows: pa.Table) -> pa.Table:
        asker, keys, more = asked(rows)
        order = np.lexsort((asker, more, keys))
        asker, keys, more = asker[order], keys[order], more[order]
        same = (keys[1:] == keys[:-1]) & (more[1:] == more[:-1])
        hit = np.append(False, same)[:len(keys)]  # asked by an earlier group, too
        if not last:
            hit |= np.append(same, False)[:len(keys)]
        out = list(answers(asker[hit], keys[hit]))
        return pa.table([pa.array([a for a, _ in out], pa.int32()), pa.array([p[0] for _, p in out], pa.binary())],
                        names=["asker", "keys"])

    for level, length in enumerate(lengths):
        if repeated is None:
            questions = texts.groupBy("asker").applyInArrow(lambda own: emit(0, own, None), ASKED)
        else:
            questions = texts.groupBy("asker").cogroup(repeated.groupBy("asker")).applyInArrow(
                _bound(emit, level), ASKED)
        repeated = questions.groupBy("bucket").applyInArrow(
            (lambda rows: answer(True, rows)) if length == window else (lambda rows: answer(False, rows)),
            "asker int, keys binary")

    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL(
        f"`{into}` struct<n_words:long,n_removed:long,kept:string>").fields])

    def remove(own: pa.Table, found: pa.Table) -> pa.Table:
        if not own.num_rows:
            return own.drop_columns([group]).append_column(into, pa.array([], pa.struct(
                [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])))
        g = Group(own, key, text)
        whole = g.windows(window)
        hit = (_member(whole, unpack(found.column("keys"))) | g.earlier_here(whole)) & (whole != _END)
        n_words, n_removed, kept = g.without(hit, window)
        result = pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["n_words", "n_removed", "kept"])
        return g.docs.drop_columns([group]).append_column(into, result)

    return grouped.groupBy(group).cogroup(repeated.groupBy("asker")).applyInArrow(remove, schema)


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without the words that repeat an earlier document; columns stay.

    Untouched texts keep their white space, others have single blanks and a
    new ``n_chars`` (if that column exists).  Documents that lose all their
    words are dropped.
    """
    into = free_name(docs, "repeats")
    cut = F.col(f"{into}.n_removed") > 0
    found = drop_repeats(docs, into, window).filter(~cut | (F.col(f"{into}.n_removed") < F.col(f"{into}.n_words")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(cut, F.length(f"{into}.kept").cast(docs.schema["n_chars"].dataType))
                                 .otherwise(F.col("n_chars")))
    return found.withColumn("text", F.when(cut, F.col(f"{into}.kept")).otherwise(F.col("text"))).drop(into)


def repeats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats of earlier documents, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = drop_repeats(docs, "repeats")
    return found.select("doc_id", F.col("repeats.n_words").alias("n_words"), F.col("repeats.n_removed").alias("n_removed"),
                        F.sha2(F.col("repeats.kept"), 256).alias("kept_sha256"))
