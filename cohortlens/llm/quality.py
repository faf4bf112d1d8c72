"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, of which only the bag has a label.  Every
passage is encoded; a gated attention network, trained on document labels,
weighs the passages, and the weighted passage representation is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.languages import fold
from cohortlens.llm.words import SPACED, mix, with_result, word_runs
from cohortlens.sources.tables import read_table

PASSAGE = 100  # words
#: Most labelled documents the network is fitted on.
SAMPLE = 6000
_HIDDEN, _GATES, _EPOCHS, _BATCH = 24, 12, 30, 64

_CLASS = np.full(256, 95, np.int64)  # printable ASCII each for itself, all other ASCII together, the rest together
_CLASS[0x20:0x7F] = np.arange(95)
_CLASS[0x80:] = 96
FEATURES = 97 + 3


def passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encoded passages of a text column, range after range: one row per passage, and the passages of each text.

    The features are the square-rooted shares of character classes, the mean
    word length, and the shares of distinct words and of words that repeat
    the one before.  A text without words is one passage of zeros.
    """
    for i, j, words in word_runs(texts, SPACED):
        of_text = np.maximum(1, -(-words.counts // PASSAGE))
        first = np.concatenate([[0], np.cumsum(of_text)])
        n, hashes = int(first[-1]), words.hashes()
        within = np.arange(len(words)) - np.repeat(words.first[:-1], words.counts)
        owner = first[words.text_of()] + within // PASSAGE
        size = np.maximum(1, np.bincount(owner, minlength=n))
        x = np.zeros((n, FEATURES), np.float32)
        if len(words):
            # Bytes from a word's start to the next word's start; what follows a text's last word is white space.
            spans = np.diff(np.append(words.starts, len(words.data)))
            classes = _CLASS[words.data[words.starts[0]:]]
            count = np.bincount(np.repeat(owner, spans) * 97 + classes, minlength=n * 97).reshape(n, 97)
            x[:, :97] = np.sqrt(count / np.maximum(1, count.sum(axis=1, keepdims=True)))
            x[:, 97] = np.bincount(owner, words.ends - words.starts, minlength=n) / size / 10
            keys = np.sort(mix(hashes + owner.astype(np.uint64)) & ~np.uint64(0xFFFFF) | owner.astype(np.uint64))
            new = np.append(True, keys[1:] != keys[:-1])
            x[:, 98] = np.bincount((keys[new] & np.uint64(0xFFFFF)).astype(np.int64), minlength=n)[:n] / size
            same = np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
            x[:, 99] = np.bincount(owner[same], minlength=n) / size
        yield x, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionNetwork:
    """Gated attention over encoded passages, scored by a logistic layer."""

    def __init__(self, seed: int = 0) -> None:
        r = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, _HIDDEN), "shift": (_HIDDEN,), "tanh": (_HIDDEN, _GATES), "gate": (_HIDDEN, _GATES),
                  "weigh": (_GATES,), "score": (_HIDDEN,), "bias": ()}
        self.w = {k: (r.normal(size=s) / np.sqrt(max(1, s[0])) if len(s) else np.zeros(s)) if k not in ("shift", "bias")
                  else np.zeros(s) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, counts = self.w, np.diff(first)
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        e = (t * g) @ w["weigh"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first[:-1]), counts))
        a = e / np.repeat(np.add.reduceat(e, first[:-1]), counts)
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["score"] + w["bias"])}

    def gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the bags."""
        w, f, counts = self.w, self.forward(x, first), np.diff(first)
        d = (f["p"] - labels) / len(labels)
        dz = np.repeat(d[:, None] * w["score"], counts, axis=0)
        da = (dz * f["h"]).sum(axis=1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, first[:-1]), counts))
        dt = de[:, None] * w["weigh"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * w["weigh"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ dh, "shift": dh.sum(axis=0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "weigh": (f["t"] * f["g"]).T @ de, "score": f["z"].T @ d, "bias": d.sum()}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, seed: int = 0, rate: float = 0.01) -> AttentionNetwork:
        """Adam steps over shuffled batches of bags."""
        rows = np.concatenate(bags)
        self.mean, self.scale = rows.mean(axis=0), np.maximum(rows.std(axis=0), 1e-3)
        m, v, step = {k: 0.0 for k in self.w}, {k: 0.0 for k in self.w}, 0
        r = np.random.default_rng(seed)
        for _ in range(_EPOCHS):
            order = r.permutation(len(bags))
            for i in range(0, len(order), _BATCH):
                part, step = order[i:i + _BATCH], step + 1
                first = np.concatenate([[0], np.cumsum([len(bags[b]) for b in part])])
                for k, d in self.gradients(np.concatenate([bags[b] for b in part]), first, labels[part]).items():
                    d = d + 1e-4 * self.w[k]
                    m[k], v[k] = 0.9 * m[k] + 0.1 * d, 0.999 * v[k] + 0.001 * d * d
                    self.w[k] = self.w[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return self


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, text: str = "text", key: str = "doc_id",
          label: str = "quality") -> AttentionNetwork:
    """A network fitted on at most ``sample`` labelled documents, chosen by a hash of their keys.

    Labels other than 0 and 1 and keys with contradicting labels are left out.
    Without any labelled document the network scores every text alike.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("of"))
              .agg(F.min(label).alias("label"), F.max(label).alias("other")).filter("label = other")
              .orderBy(F.xxhash64("of"), "of").limit(sample).select("of", "label"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [x[a:b].tobytes() for x, first in passages(batch.column(0))
                    for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(bags, pa.binary())],
                                             names=["of", "label", "bag"])

    rows = (docs.select(F.col(text).alias("text"), F.col(key).alias("of")).join(F.broadcast(chosen), "of")
            .select("text", "of", F.col("label").cast("double"))
            .mapInArrow(encode, "of long, label double, bag binary").limit(sample).collect())
    rows.sort(key=lambda x: (x["of"], bytes(x["bag"])))
    network = AttentionNetwork()
    if not rows:
        return network
    return network.fit([np.frombuffer(x["bag"], np.float32).reshape(-1, FEATURES) for x in rows],
                       np.array([x["label"] for x in rows]))


def score(docs: DataFrame, network: AttentionNetwork, into: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``into``: the probability (0 to 1) that the text is of good quality.

    It rests on the text only; null and empty texts get the score of an empty passage.
    """
    return with_result(docs, text, _scorer(network, docs.sparkSession), into, "double")


def _scorer(network: AttentionNetwork, spark: SparkSession) -> Callable[[pa.Array], pa.Array]:
    shared = spark.sparkContext.broadcast(network)
    return lambda texts: pa.array(np.concatenate(
        [np.zeros(0), *(shared.value.forward(x, first)["p"] for x, first in passages(texts))]))


def good(score: str) -> Column:
    return (F.col(score) >= 0.5).cast("int")


def document_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds; the last third is held out for evaluation."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), fold("doc_id", 3) == 1
    network = learn(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return score(docs, network, "score").select("doc_id", held_out.alias("held_out"), "score",
                                                good("score").alias("predicted"))
