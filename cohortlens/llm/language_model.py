"""A hashed maximum-entropy language model with a class-factored softmax.

A word's probability is that of its class in its context times that of the
word in its class.  The class comes from a softmax over hashed features: the
words before (one, two together) and skip features (the words two and three
back, the classes of the last three).  Classes are the most frequent word
endings, so unseen words have one, too.  The weights are trained by gradient
steps in all tasks at once, whose results are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.groups import ASKED, answers, ask, asked, by_range, n_buckets, unpack
from cohortlens.llm.languages import fold
from cohortlens.llm.words import SPACED, Words, free_name, mix, per_text, word_runs
from cohortlens.sources.tables import read_table

CLASSES = 32
#: Rows of the hashed weight table.
ROW_BITS = 14
ROWS = 1 << ROW_BITS
ROUNDS = 2
_BATCH = 8192
_RATE = 0.5
_END, _START = np.uint64(0xE0D), np.uint64(0x57A27)  # stand for the end of a text, and for what lies before it
_NO_WORD = 1 << 16  # the ending of the end token
_SHIFT = np.uint64(40)  # a token's ending and its count share one 64-bit number
_COUNT = np.uint64((1 << 40) - 1)


@dataclass
class Tokens:
    """Hash and ending (the last two bytes) of each token; every text closes with an end token."""

    hashes: np.ndarray
    endings: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Tokens:
        n = len(words.first) - 1
        at = np.arange(len(words)) + words.text_of()
        hashes, endings = np.full(len(words) + n, _END), np.full(len(words) + n, _NO_WORD, np.int64)
        hashes[at] = words.hashes()
        if len(words):
            endings[at] = (words.data[np.maximum(words.ends - 2, words.starts)].astype(np.int64) << 8
                           | words.data[words.ends - 1])
        return cls(hashes, endings, words.first + np.arange(n + 1))

    def counted(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct tokens, and for each its ending and its count in the texts that ``rows`` selects."""
        keys, at, which = np.unique(self.hashes, return_index=True, return_inverse=True)
        n = np.bincount(which, np.repeat(rows, np.diff(self.first)), minlength=len(keys)).astype(np.uint64)
        return keys, self.endings[at].astype(np.uint64) << _SHIFT | n


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several lists, with their counts added up."""
    keys, more = (np.concatenate([np.zeros(0, np.uint64), *p]) for p in zip(*parts, strict=True)) if parts else (
        np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    order = np.argsort(keys, kind="stable")
    keys, more = keys[order], more[order]
    if not len(keys):
        return keys, more
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], more[starts] & ~_COUNT | np.add.reduceat(more & _COUNT, starts)


def _ask_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """Counts of each batch's tokens in training texts, by bucket; ``docs`` holds text and learns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learns = batch.column(1).to_numpy(zero_copy_only=False).astype(np.float64)
            parts = [Tokens.of(words).counted(learns[i:j]) for i, j, words in
                     word_runs(batch.column(0), SPACED, lower=True)]
            yield from ask(0, buckets, *_joined(parts)).to_batches()

    return docs.mapInArrow(run, ASKED)


def ending_counts(docs: DataFrame) -> pd.DataFrame:
    """For each word ending, the number of training tokens and of distinct ones (at most 65,537 rows)."""
    def total(rows: pa.Table) -> pa.Table:
        _, keys, more = asked(rows)
        _, more = _joined([(keys, more)])
        more = more[(more & _COUNT) > 0]
        endings = (more >> _SHIFT).astype(np.int64)
        n = np.bincount(endings, (more & _COUNT).astype(np.float64), minlength=_NO_WORD + 1)
        types = np.bincount(endings, minlength=_NO_WORD + 1)
        present = np.flatnonzero(types)
        return pa.table([pa.array(present), pa.array(n[present].astype(np.int64)), pa.array(types[present])],
                        names=["ending", "n", "types"])

    return (_ask_counts(docs.filter("learns"), n_buckets(docs.sparkSession)).groupBy("bucket")
            .applyInArrow(total, "ending long, n long, types long")
            .groupBy("ending").agg(F.sum("n").alias("n"), F.sum("types").alias("types")).toPandas())


@dataclass
class LanguageModel:
    tokens: int
    types: int
    class_of: np.ndarray  # by ending
    class_size: np.ndarray  # log10 of each class's tokens, types, and one unseen type
    prior: np.ndarray  # log probability of each class without its context
    weights: np.ndarray

    @classmethod
    def untrained(cls, endings: pd.DataFrame) -> LanguageModel:
        """The most frequent endings get a class each, all others share the last one."""
        endings = endings.sort_values(["n", "ending"], ascending=[False, True])
        class_of = np.full(_NO_WORD + 1, CLASSES - 1, np.int64)
        top = endings["ending"].to_numpy(np.int64)[:CLASSES - 1]
        class_of[top] = np.arange(len(top))
        own = class_of[endings["ending"].to_numpy(np.int64)]
        n, types = endings["n"].to_numpy(np.int64), endings["types"].to_numpy(np.int64)
        size = np.bincount(own, n, CLASSES)
        return cls(int(n.sum()), int(types.sum()), class_of,
                   np.log10(size + np.bincount(own, types, CLASSES) + 1),
                   np.log((size + 1) / (size.sum() + CLASSES)).astype(np.float32), np.zeros((ROWS, CLASSES), np.float32))

    def features(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The class of each token, and the weight rows of its context."""
        within = np.arange(len(tokens.hashes)) - np.repeat(tokens.first[:-1], np.diff(tokens.first))
        classes = self.class_of[tokens.endings]

        def back(x: np.ndarray, k: int) -> np.ndarray:
            out = np.full(len(x), _START)
            out[k:] = x[:-k]
            return np.where(within >= k, out, _START)

        one, two, three = (back(tokens.hashes, k) for k in (1, 2, 3))
        kinds = [back(classes.astype(np.uint64), k) & np.uint64(0xFF) for k in (1, 2, 3)]
        found = [one, mix(one) + two, two, three, kinds[0] << np.uint64(16) | kinds[1] << np.uint64(8) | kinds[2]]
        rows = [(mix(x + np.uint64(k << 56)) >> np.uint64(64 - ROW_BITS)).astype(np.int16) for k, x in enumerate(found)]
        return classes, np.stack(rows)

    def class_odds(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The odds of all classes, one line for each token, and their sums."""
        z = self.weights.take(rows[0], axis=0)
        for r in rows[1:]:
            z += self.weights.take(r, axis=0)
        z += self.prior
        z -= z.max(axis=1, keepdims=True)
        return np.exp(z, out=z), z.sum(axis=1, keepdims=True)

    def learn(self, tokens: Tokens, hits: np.ndarray) -> None:
        """Gradient steps over the tokens in turn; rows that were met more often move less."""
        classes, rows = self.features(tokens)
        for i in range(0, len(classes), _BATCH):
            own, part = classes[i:i + _BATCH], rows[:, i:i + _BATCH]
            wrong, total = self.class_odds(part)
            wrong /= total
            wrong[np.arange(len(own)), own] -= 1
            for r in part:
                order = np.argsort(r, kind="stable")  # a radix sort, for 16-bit numbers
                r = r[order]
                starts = np.flatnonzero(np.append(True, r[1:] != r[:-1]))
                met, n = r[starts], np.diff(np.append(starts, len(r)))
                hits[met] += n
                step = (_RATE / np.sqrt(hits[met] * n)).astype(np.float32)
                self.weights[met] -= step[:, None] * np.add.reduceat(wrong.take(order, axis=0), starts)

    def class_scores(self, tokens: Tokens) -> np.ndarray:
        """log10 of each token's class probability, less log10 of the size of its class."""
        classes, rows = self.features(tokens)
        out = np.zeros(len(classes))
        for i in range(0, len(classes), _BATCH):
            own = classes[i:i + _BATCH]
            odds, total = self.class_odds(rows[:, i:i + _BATCH])
            out[i:i + _BATCH] = np.log10(np.maximum(odds[np.arange(len(own)), own] / total[:, 0], 1e-30))
        return out - self.class_size[classes]


def train(docs: DataFrame, rounds: int = ROUNDS) -> LanguageModel:
    """A model of the texts of ``docs`` (text, learns) for which ``learns`` holds.

    In each round every task starts from the same weights, makes gradient
    steps over all its texts, and returns the change; the changes are averaged
    in a tree.  What reaches the driver is one weight table.
    """
    spark = docs.sparkSession
    model = LanguageModel.untrained(ending_counts(docs))
    for _ in range(rounds):
        changes = docs.filter("learns").select("text").mapInArrow(_trainer(model, spark), "n long, change binary")
        n, change = changes.rdd.map(lambda r: (r[0], r[0] * np.frombuffer(r[1], np.float16).astype(np.float32))).treeAggregate(
            (0, np.zeros(1, np.float32)), _add, _add)
        if n:
            model = replace(model, weights=model.weights + (change / n).reshape(ROWS, CLASSES))
    return model


def _add(x: tuple[int, np.ndarray], y: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
    return x[0] + y[0], x[1] + y[1]


def _trainer(model: LanguageModel, spark: SparkSession) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(shared.value, weights=shared.value.weights.copy())
        hits, n = np.ones(ROWS), 0
        for batch in batches:
            for _, _, words in word_runs(batch.column(0), SPACED, lower=True):
                tokens = Tokens.of(words)
                own.learn(tokens, hits)
                n += len(tokens.hashes)
        if n:
            change = (own.weights - shared.value.weights).astype(np.float16)
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([change.tobytes()])], names=["n", "change"])

    return run


def score(docs: DataFrame, learns: Column, into: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one struct column ``into``: n_tokens, n_known, train_tokens, base, score.

    The model learns from the rows that ``learns`` selects, and all rows are
    scored.  ``score`` is the log10 probability of the text with its end,
    ``base`` that of a word-frequency model with one added to every count.
    Null and empty texts consist of their end.  Every unseen word of a class
    has the probability of one word that was never counted.
    """
    spark, buckets = docs.sparkSession, n_buckets(docs.sparkSession)
    model = train(docs.select(F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns")))
    shared = spark.sparkContext.broadcast(model)
    group, learning = free_name(docs, "group_no"), free_name(docs, "learns")
    grouped = by_range(docs.withColumn(learning, F.coalesce(learns, F.lit(False))), key, group)

    def own_tokens(own: pa.Table) -> tuple[list[Tokens], tuple[np.ndarray, np.ndarray]]:
        learned = own.column(learning).to_numpy().astype(np.float64)
        found = [(i, j, Tokens.of(words)) for i, j, words in word_runs(own.column(text), SPACED, lower=True)]
        return [t for _, _, t in found], _joined([t.counted(learned[i:j]) for i, j, t in found])

    def emit(own: pa.Table) -> pa.Table:
        return ask(own.column(group)[0].as_py(), buckets, *own_tokens(own)[1])

    def answer(rows: pa.Table) -> pa.Table:
        """The corpus count of each key, to those groups whose own count differs."""
        asker, keys, more = asked(rows)
        distinct, total = _joined([(keys, more)])
        total = total[np.searchsorted(distinct, keys)] & _COUNT
        other = total != more & _COUNT
        out = list(answers(asker[other], keys[other], total[other].astype(np.uint64)))
        return pa.table([pa.array([a for a, _ in out], pa.int32()), *(
            pa.array([p[k] for _, p in out], pa.binary()) for k in (0, 1))], names=["asker", "keys", "counts"])

    def rate(own: pa.Table, found: pa.Table) -> pa.Table:
        model: LanguageModel = shared.value
        tokens, (keys, counts) = own_tokens(own)
        counts = (counts & _COUNT).astype(np.float64)
        if found.num_rows:
            counts[np.searchsorted(keys, unpack(found.column("keys")))] = unpack(found.column("counts"))
        size, parts = np.log10(model.tokens + model.types + 1), []
        for t in tokens:
            c = counts[np.searchsorted(keys, t.hashes)]
            each = np.log10(c + 1)
            parts.append((np.diff(t.first), per_text((c > 0).astype(np.int64), t.first), per_text(each - size, t.first),
                          per_text(each + model.class_scores(t), t.first)))
        n, known, base, full = (np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in range(4))
        result = pa.StructArray.from_arrays(
            [pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(np.full(len(n), model.tokens, np.int64)),
             pa.array(base), pa.array(full)], names=["n_tokens", "n_known", "train_tokens", "base", "score"])
        return own.drop_columns([group, learning]).append_column(into, result)

    counts = (grouped.groupBy(group).applyInArrow(emit, ASKED).groupBy("bucket")
              .applyInArrow(answer, "asker int, keys binary, counts binary"))
    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL(
        f"`{into}` struct<n_tokens:long,n_known:long,train_tokens:long,base:double,score:double>").fields])
    return grouped.groupBy(group).cogroup(counts.groupBy("asker")).applyInArrow(rate, schema)


def document_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document; a seventh of the documents is held out of the training."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), fold("doc_id", 7) == 2
    found = score(docs, ~held_out, "of")
    return found.select("doc_id", held_out.alias("held_out"), F.col("of.n_tokens").alias("n_tokens"),
                        F.col("of.n_known").alias("n_known"), F.col("of.train_tokens").alias("train_tokens"),
                        F.col("of.base").alias("base_score"), F.col("of.score").alias("score"))
