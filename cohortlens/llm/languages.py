"""Language identification with a bit-sliced Bloom filter of letter n-grams.

The filter is one table of bit masks, a bit per language.  An n-gram sets its
languages' bits at a few hashed places; looking it up combines the masks found
there and so answers for all languages at once.  A text goes to the language
that holds most of its n-grams, after the hits expected by chance are taken
off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.words import free_name, mix, per_text, runs, text_bytes, with_result
from cohortlens.sources.tables import read_table

GRAM = 5  # bytes, with one blank before and after each word
#: N-grams are counted by the low bits of their hash: this many counters per language and task.
COUNTERS = 1 << 20
#: Languages that a task counts at a time, 8 MB each.
TOGETHER = 32
#: An n-gram belongs to a language if it makes up this share of the language's n-grams; at most 1 / MIN_SHARE do.
MIN_SHARE = 1e-5
#: Texts whose corrected share of known n-grams is lower belong to no language.
MIN_SCORE = 0.2
UNKNOWN = "und"
RESULT = "struct<lang:string,score:double>"

_LETTERS = np.zeros(256, np.uint8)  # ASCII letters in lower case and bytes beyond ASCII as they are; 0 for the rest
_LETTERS[0x80:] = np.arange(0x80, 0x100)
for _c in range(ord("a"), ord("z") + 1):
    _LETTERS[_c] = _LETTERS[_c - 32] = _c


def grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """N-gram hashes of a text column, range after range: first text, last text (exclusive), hashes, bounds by text."""
    # The blanks around each text also keep n-grams from reaching over its ends: two in a row are in none.
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, bounds = text_bytes(pc.binary_join_element_wise(blank, lower, blank, nothing))
    for i, j in runs(bounds):
        letters = _LETTERS[data[bounds[i]:bounds[j]]]
        n = len(letters) - GRAM + 1
        if n <= 0:
            yield i, j, np.zeros(0, np.uint64), np.zeros(j - i + 1, np.int64)
            continue
        found = np.zeros(n, np.uint64)
        for k in range(GRAM):
            found |= letters[k:k + n].astype(np.uint64) << np.uint64(8 * k)
        keep = letters[GRAM // 2:GRAM // 2 + n] > 0
        blank = letters == 0
        for k in range(GRAM - 1):
            keep &= ~(blank[k:k + n] & blank[k + 1:k + 1 + n])
        at = np.flatnonzero(keep)
        yield i, j, mix(found[at]), np.searchsorted(at, bounds[i:j + 1] - bounds[i])


@dataclass
class LanguageFilter:
    """``masks[slot]`` has bit ``k`` (of word ``k // 64``) set if an n-gram of language ``k`` hashes to the slot."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray
    hashes: int = 2

    @classmethod
    def build(cls, languages: list[str], ids: list[np.ndarray], hashes: int = 2) -> LanguageFilter:
        """From the counter ids of each language's n-grams."""
        size = 1 << max(12, int(np.ceil(np.log2(16 * max([1, *map(len, ids)])))))
        masks = np.zeros((-(-len(languages) // 64) or 1, size), np.uint64)
        for k, own in enumerate(ids):
            for slot in cls._slots(own.astype(np.uint64), size, hashes):
                masks[k // 64, slot] |= np.uint64(1 << k % 64)
        out = cls(languages, masks, np.zeros(len(languages)), hashes)
        # An n-gram that no language has falls on any counter, so chance hits are the share of counters that are found.
        found = out.found(np.arange(COUNTERS, dtype=np.uint64))
        out.chance = np.array([np.mean(found[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))])
        return out

    @staticmethod
    def _slots(ids: np.ndarray, size: int, hashes: int) -> Iterator[np.ndarray]:
        mixed = mix(ids + np.uint64(1))
        for k in range(hashes):
            yield (mixed >> np.uint64(32 * k) & np.uint64(size - 1)).astype(np.int64)

    def found(self, hashes: np.ndarray) -> np.ndarray:
        """For each n-gram, the mask of the languages that contain it."""
        out = None
        for slot in self._slots(hashes & np.uint64(COUNTERS - 1), self.masks.shape[1], self.hashes):
            out = self.masks[:, slot] if out is None else out & self.masks[:, slot]
        return out

    def shares(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text and language, the share of n-grams known to it, less those expected by chance."""
        masks, n = self.found(hashes), np.maximum(np.diff(bounds), 1)
        hits = np.stack([per_text((masks[k // 64] >> np.uint64(k % 64) & np.uint64(1)).astype(np.int64), bounds)
                         for k in range(len(self.languages))], axis=1)
        return np.clip((hits / n[:, None] - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", min_share: float = MIN_SHARE) -> LanguageFilter:
    """A filter of the n-grams that are common in each language of the labelled texts.

    All rows with a non-null language are counted.  Tasks add up their counts
    in ``COUNTERS`` counters per language before anything is shuffled; what
    reaches the driver is bounded by 1 / ``min_share`` n-grams per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for name, own in totals.items():
                ids = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(ids), pa.string()), pa.array(ids), pa.array(own[ids])],
                                                 names=["lang", "id", "n"])
            totals.clear()

        for batch in batches:
            coded = batch.column(1).dictionary_encode()
            langs, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            for i, j, hashes, bounds in grams(batch.column(0)):
                owner = np.repeat(codes[i:j], np.diff(bounds))
                for code in np.unique(codes[i:j]).tolist():
                    name, ids = langs[code], (hashes[owner == code] & np.uint64(COUNTERS - 1)).astype(np.int64)
                    if name not in totals:
                        if len(totals) == TOGETHER:
                            yield from counted()
                        totals[name] = np.zeros(COUNTERS, np.int64)
                    totals[name] += np.bincount(ids, minlength=COUNTERS)
        yield from counted()

    counted = (labelled.filter(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
               .mapInArrow(count, "lang string, id long, n long").groupBy("lang", "id").agg(F.sum("n").alias("n")))
    total = counted.groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("total"))
    common: pd.DataFrame = (counted.join(total, F.col("lang") == F.col("of"))
                            .filter(F.col("n") >= F.col("total") * F.lit(min_share)).select("lang", "id").toPandas())
    languages = sorted(common["lang"].unique())
    return LanguageFilter.build(languages, [np.sort(common["id"][common["lang"] == x].to_numpy(np.int64))
                                            for x in languages])


def _decide(model: LanguageFilter, min_score: float, spark: SparkSession) -> Callable[[pa.Array], pa.Array]:
    shared = spark.sparkContext.broadcast(model)

    def work(texts: pa.Array) -> pa.Array:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        langs, scores = [], []
        # N-grams of dashes or quotes can be known, too, so the score does not show whether a text has letters.
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        for i, j, hashes, bounds in grams(texts):
            if not known.languages:
                langs += [UNKNOWN] * (j - i)
                scores += [0.0] * (j - i)
                continue
            shares = known.shares(hashes, bounds)
            best, score = shares.argmax(axis=1), shares.max(axis=1)
            best[(score < min_score) | ~lettered[i:j]] = len(known.languages)
            langs += names[best].tolist()
            scores += score.tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang", "score"])

    return work


def identify(docs: DataFrame, model: LanguageFilter, into: str, text: str = "text",
             min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with one struct column ``into``: lang and score.

    ``score`` (0 to 1) is the corrected share of the text's n-grams that the
    language knows.  A null or empty text, one without letters, and one that
    scores below ``min_score`` in every language get ``und``.  Ties go to the
    first language in alphabetical order.  The decision rests on the text only.
    """
    return with_result(docs, text, _decide(model, min_score, docs.sparkSession), into, RESULT)


def in_known_language(docs: DataFrame, labelled: Column, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents in one of the languages learned from those rows that ``labelled`` selects; columns stay."""
    into = free_name(docs, "identified")
    return (identify(docs, learn(docs.filter(labelled), text, lang), into, text)
            .filter(F.col(f"{into}.lang") != UNKNOWN).drop(into))


def fold(key: str, folds: int) -> Column:
    """A stable fold number of each row: the CRC-32 of the key as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def document_languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the last third is held out for evaluation."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", fold("doc_id", 3) == 1)
    model = learn(docs.filter(~F.col("held_out")))
    found = identify(docs.drop("lang"), model, "found", min_score=0.0)
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
