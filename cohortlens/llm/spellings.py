"""Spelling variants of a vocabulary, found with an index of variable-length grams.

Frequent letter sequences form a dictionary of grams.  Every word is read in
its longest grams, from both ends, so an edit at one place affects only the
grams that hold the place: those that end before it and those that start after
it stay.  Two words that differ by one edit therefore share all grams that one
place leaves alone.  The gram lists are merged by joining words on all these
grams at once; what then meets differs at one place only, at most one word per
letter, however large the vocabulary grows.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialized

LONGEST_GRAM = 6
#: A gram enters the dictionary if this share of all words holds it, so its size does not depend on the vocabulary's.
GRAM_SHARE = 1e-4
#: Longer words travel as a short label while they are compared.
LONG = 100
_ROWS = 50_000
_NEAR = "key long, place int, label string, n long"
#: What a word's own letters say at a place: all are there, or one is taken out, which is counted where a run of one
#: letter starts or elsewhere.
WHOLE, START, WITHIN = 0, 1, 2


def gram_dictionary(words: DataFrame, share: float = GRAM_SHARE) -> dict[str, int]:
    """Numbers, above those of single letters, of the grams of 2 to ``LONGEST_GRAM`` letters that at least ``share`` of the words hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(g for w in batch.column(0).to_pylist()
                            for g in {w[i:i + q] for q in range(2, LONGEST_GRAM + 1) for i in range(len(w) - q + 1)})
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             names=["gram", "n"])

    total = words.count()
    grams = (words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= max(2.0, share * total)).select("gram").collect())
    return {g: i for i, g in enumerate(sorted(r.gram for r in grams), sys.maxunicode + 1)}


def gram_chains(word: str, grams: dict[str, int]) -> tuple[list[int], list[int]]:
    """For every place in a word, one number for the grams that end before it and one for those that start after it."""
    n = len(word)
    before, after = [0] * (n + 1), [0] * (n + 1)
    for end in range(1, n + 1):
        for size in range(min(LONGEST_GRAM, end), 0, -1):
            gram = grams.get(word[end - size:end]) if size > 1 else ord(word[end - 1])
            if gram is not None:
                before[end] = hash((before[end - size], gram))
                break
    for start in range(n - 1, -1, -1):
        for size in range(min(LONGEST_GRAM, n - start), 0, -1):
            gram = grams.get(word[start:start + size]) if size > 1 else ord(word[start])
            if gram is not None:
                after[start] = hash((after[start + size], gram))
                break
    return before, after


def unaffected(word: str, grams: dict[str, int]) -> Iterator[tuple[int, int]]:
    """(key of the grams left alone, kind of place) for every place where a near word can differ."""
    before, after = gram_chains(word, grams)
    for place in range(len(word) + 1):
        yield hash((before[place], after[place])), WHOLE
        if place < len(word):
            yield (hash((before[place], after[place + 1])),
                   START if place == 0 or word[place] != word[place - 1] else WITHIN)


def _near_words(words: DataFrame, grams: dict[str, int]) -> DataFrame:
    """(label, n_near, best) of every word that has near words; ``best`` is the most frequent, as (-n, label)."""
    shared = words.sparkSession.sparkContext.broadcast(grams)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: tuple[list, ...] = ([], [], [], [])
        kinds = (pa.int64(), pa.int32(), pa.string(), pa.int64())

        def packed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, kinds, strict=True)],
                                               names=["key", "place", "label", "n"])
            for c in rows:
                c.clear()
            return batch

        for batch in batches:
            for word, label, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for row in unaffected(word, shared.value):
                    for c, value in zip(rows, (*row, label, n), strict=True):
                        c.append(value)
                    if len(rows[0]) >= _ROWS:
                        yield packed()
        yield packed()

    def one_edit(a: Column, b: Column) -> Column:
        return (F.length(a) > LONG) | (F.length(b) > LONG) | (F.levenshtein(a, b, 1) >= 0)

    members = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "label", "place")))
    met = (words.select("word", "label", "n").mapInArrow(emit, _NEAR).groupBy("key").agg(members.alias("all"))
           .filter(F.size("all") > 1)
           .select(F.filter("all", lambda x: one_edit(x["label"], F.col("all")[0]["label"])).alias("all"))
           .select("all", F.filter("all", lambda x: x["place"] != WHOLE).alias("cut"),
                   F.filter("all", lambda x: x["place"] == START).alias("start"),
                   F.get(F.filter("all", lambda x: x["place"] == WHOLE), F.lit(0)).alias("whole"))
           .select(F.explode("all").alias("x"), "cut", "start", "whole"))
    other = F.when(F.get("cut", F.lit(0))["label"] == F.col("x.label"), F.get("cut", F.lit(1))).otherwise(
        F.get("cut", F.lit(0)))
    longer, shorter = F.get("start", F.lit(0)), F.when(F.col("x.place") == START, F.col("whole"))
    is_whole = F.col("x.place") == WHOLE
    best = F.when(is_whole, longer).otherwise(F.least(other, shorter))
    near = F.when(is_whole, F.size("start")).otherwise(F.size("cut") - 1 + shorter.isNotNull().cast("int"))
    return (met.select("x.label", near.alias("near"), F.struct(best["less"].alias("less"), best["label"].alias("label"))
                       .alias("best")).filter("near > 0")
            .groupBy("label").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def spelling_variants(words: DataFrame, times: float = 10) -> DataFrame:
    """The usual form of every rare spelling: (word, form, root, n, n_near, form_n).

    ``words`` has one row for each distinct ``word`` and how often it occurs,
    ``n``.  Two words are near if one inserted, deleted or replaced character
    makes one into the other; ``n_near`` counts a word's near words.  ``form``
    is the most frequent of them (of equally frequent ones the first by code
    point) if it occurs at least ``times`` as often, else null.  ``root`` is
    where following the forms ends, the word itself if it has none.  Rows whose
    word is null or empty are left out.
    """
    label = F.when(F.length("word") <= LONG, F.col("word")).otherwise(
        F.concat(F.substring("word", 1, LONG), F.sha2("word", 256)))
    words = materialized(words.filter("word != ''").select("word", "n", label.alias("label")), "words")
    near = _near_words(words, gram_dictionary(words))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = materialized(words.join(near, "label", "left").select(
        "word", "n", "label", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.label")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(found.filter("form is not null").select("label", F.col("form").alias("root")))
    named = found.join(roots, "label", "left")
    long_words = words.filter(F.length("word") > LONG)
    for column in ("form", "root"):
        whole = long_words.select(F.col("label").alias(column), F.col("word").alias("whole"))
        named = named.join(whole, column, "left").withColumn(column, F.coalesce("whole", column)).drop("whole")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """(label, root): where following the steps from every label ends.

    Each round doubles the way that every root has come.  Counts grow by a
    factor at each step, so a few rounds are enough.
    """
    while True:
        further = steps.select(F.col("label").alias("root"), F.col("root").alias("next"))
        moved = materialized(steps.join(further, "root", "left"), "roots")
        steps = moved.select("label", F.coalesce("next", "root").alias("root"))
        if moved.filter("next is not null").isEmpty():
            return steps
