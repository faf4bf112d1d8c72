"""Words of whole text columns, found and hashed on their UTF-8 bytes.

Everything here works on one Arrow column at a time inside a Spark task.  A
null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_BYTES = np.arange(256)
#: Bytes of a word that ends at white space: all but space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Bytes of a word of letters and digits: ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = (_BYTES >= 0x80) | np.isin(_BYTES, [*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz",
                                                   *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
#: Each byte, with A-Z in lower case.
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
#: Texts are worked on in runs of about this many bytes, so temporary arrays stay small.
RUN_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_cache: dict[int, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    base = pow(int(_BASE), -1, 2**64) if inverse else int(_BASE)
    if len(_cache.get(base, ())) < n:
        _cache[base] = _powers(base, max(n, RUN_BYTES + 1))
    return _cache[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and the bounds of each text in it."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """The words of some texts: word ``i`` is ``data[starts[i]:ends[i]]``, and
    text ``j`` holds the words ``first[j]`` to ``first[j + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[self.data] * powers(n), out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * powers(n + 1, inverse=True)[self.starts])

    def windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and 64-bit hash of every run of ``length`` words within one text."""
        n = len(hashes)
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers(n), out=total[1:])
        found = (total[length:] - total[:-length]) * powers(n + 1, inverse=True)[:n - length + 1]
        last = np.repeat(self.first[1:], self.counts)[:n - length + 1]
        at = np.flatnonzero(np.arange(n - length + 1) + length <= last)
        return at, mix(found[at] + np.uint64(length))


def find_words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray, lower: bool = False) -> Words:
    """The words of texts given as bytes and bounds: longest runs of bytes that ``kind`` allows."""
    if lower:
        data = LOWER[data]
    inside = kind[data]
    begin, stop = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    stop[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begin[cuts] = inside[cuts]
    stop[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begin)
    return Words(data, starts, np.flatnonzero(stop) + 1, np.searchsorted(starts, bounds))


def runs(bounds: np.ndarray, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``size`` bytes; a longer text is a range of its own."""
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_runs(texts: pa.Array, kind: np.ndarray, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """The words of a text column, range after range: first text, last text (exclusive), words."""
    data, bounds = text_bytes(texts)
    for i, j in runs(bounds):
        yield i, j, find_words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], kind, lower)


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of one value per word over the words of each text."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_result(docs: DataFrame, text: str, work: Callable[[pa.Array], pa.Array], into: str,
                kind: str) -> DataFrame:
    """``docs`` with the column ``into`` of the SQL type ``kind``, which ``work`` makes from each batch of ``text``."""
    at = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL(f"`{into}` {kind}").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, work(batch.column(at))],
                                             names=[*batch.schema.names, into])

    return docs.mapInArrow(run, schema)
