"""Toxicity of documents by a weighted lexicon with exception phrases.

Texts are folded first, so that look-alike letters, accents and digits or signs
in place of letters don't hide a word.  One Aho-Corasick automaton then finds
all entries and exceptions in a single pass.  The weights found, for each word
of the text, give the score.  Entries, weights, exceptions and the scale of the
score are learned from labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.languages import fold as key_fold
from cohortlens.llm.words import free_name, runs, with_result
from cohortlens.session import materialized
from cohortlens.sources.tables import read_table

#: Most labelled documents the lexicon is learned from.
SAMPLE = 20_000
#: Most stems that are tried, and most exception phrases that are kept.
CANDIDATES, EXCEPTIONS = 20_000, 2_000
#: Documents that have to support an entry or an exception.
SUPPORT = 3
#: An entry is at least this many times as frequent in toxic documents as in others.
LIFT = 5

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("авеёікмнорстухѕјԁԛԝɡαβεικνορτυχωı", "abeeikmhopctyxsjdqwgabeiknoptuxwi", strict=True))
#: Digits and signs that stand in for letters.
STAND_INS = dict(zip("0134567892@$€!|+", "oieasgtbgzaseiit", strict=True))

_SPACE, _DROP, _LETTER, _DIGIT, _SIGN = range(5)
_END = 10  # between texts


@cache
def _folding() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, the letter it is read as and its kind."""
    letters, kinds = np.arange(0x110000, dtype=np.uint32), np.full(0x110000, _LETTER, np.uint8)
    kinds[0x2190:0x3000] = kinds[0x1F000:0x20000] = _SPACE  # arrows, shapes, emoji
    for code in (*range(0x2190), *range(0x3000, 0x3040), *range(0xFE00, 0x10000), *range(0x1D400, 0x1D800)):
        base = unicodedata.normalize("NFKD", chr(code).lower())[:1]
        base = LOOK_ALIKES.get(base, base)
        if base in STAND_INS:
            kinds[code] = _DIGIT if base.isdigit() else _SIGN
        elif unicodedata.category(chr(code)) in ("Mn", "Me", "Cf"):
            kinds[code] = _DROP
        elif not base.isalpha():
            kinds[code] = _SPACE
        base = STAND_INS.get(base, base)
        letters[code] = ord("i" if base == "l" else base)  # I, l and 1 are told apart by no reader
    return letters, kinds


def folded(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts folded into one, where each begins in it (and the end), and how many words each has.

    Words are separated by one blank; one more blank surrounds every text.
    Digits and signs are letters only within a word that has others.
    """
    sizes = np.array([len(t) + 3 for t in texts])
    codes = np.frombuffer("".join(f" {t} \n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters, kinds = _folding()
    kind, end = kinds[codes], np.cumsum(sizes) - 1
    kind[end] = _SPACE
    keep = kind != _DROP
    place = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], end + 1])]
    out, kind = letters[codes[keep]], kind[keep]
    solid = (kind == _LETTER) | (kind == _DIGIT)
    solid |= (kind == _SIGN) & np.append(solid[1:], False)
    starts = np.flatnonzero(solid & ~np.append(False, solid[:-1]))
    if len(starts):
        lettered = np.add.reduceat((kind == _LETTER).astype(np.int64), starts) > 0
        word = np.cumsum(np.bincount(starts, minlength=len(out))) - 1
        solid &= lettered[np.maximum(word, 0)]
        starts = starts[lettered]
    out[~solid] = ord(" ")
    out[place[1:] - 1] = _END
    blank = out == ord(" ")
    keep = ~(blank & np.append(False, blank[:-1]))
    moved = np.concatenate([[0], np.cumsum(keep)])
    return (out[keep].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass"), moved[place],
            np.diff(np.searchsorted(starts, place)))


def pattern(phrase: str) -> str:
    """A phrase as it is searched for in folded texts; with ``*`` at its end, its last word may go on."""
    text = folded([phrase.removesuffix("*")])[0][:-1]
    return text.rstrip(" ") if phrase.endswith("*") else text


@dataclass
class Lexicon:
    """Weighted words, stems (ending in ``*``) and phrases, and phrases in which they don't count.

    The score of a text is ``1 / (1 + exp(-(slope * x + shift)))``, where x is
    the logarithm of 1 plus the weight found in a thousand words.
    """

    weights: dict[str, float]
    exceptions: Iterable[str] = ()
    slope: float = 1.0
    shift: float = -3.0
    _automaton: ahocorasick.Automaton = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        self.entries = list(self.weights)
        values = {pattern(e): i for i, e in enumerate(self.entries)} | {pattern(e): -1 for e in self.exceptions}
        for text, value in values.items():
            if text.strip():
                self._automaton.add_word(text, (len(text), value))
        self._automaton.make_automaton()

    def hits(self, text: str) -> np.ndarray:
        """(place, entry) of the entries in a folded text: the longest at each place, none inside an exception."""
        if not len(self._automaton):
            return np.zeros((0, 2), np.int64)
        found = np.array([(end - size + 1, size, value) for end, (size, value) in self._automaton.iter(text)],
                         np.int64).reshape(-1, 3)
        spared, found = found[found[:, 2] < 0], found[found[:, 2] >= 0]
        found = found[np.lexsort((-found[:, 1], found[:, 0]))]
        found = found[np.append(True, found[1:, 0] != found[:-1, 0])[:len(found)]]
        if len(spared):
            spared = spared[np.argsort(spared[:, 0], kind="stable")]
            reach = np.maximum.accumulate(spared[:, 0] + spared[:, 1] - 1)  # the blank at the end belongs to the next word
            before = np.searchsorted(spared[:, 0], found[:, 0], side="right") - 1
            found = found[(before < 0) | (found[:, 0] >= reach[np.maximum(before, 0)])]
        return found[:, [0, 2]]

    def score(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        x = np.log1p(1000 * weight / np.maximum(words, 1))
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.shift, -30, 30)))


def _text_runs(texts: pa.Array) -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray]]:
    """Ranges of a text column, folded: first text, last text (exclusive), folded text, bounds, number of words."""
    values = [t or "" for t in texts.to_pylist()]
    for i, j in runs(np.concatenate([[0], np.cumsum([len(t) + 1 for t in values])]).astype(np.int64)):
        yield i, j, *folded(values[i:j])


def _scorer(lexicon: Lexicon, spark: SparkSession) -> Callable[[pa.Array], pa.Array]:
    shared = spark.sparkContext.broadcast((lexicon.weights, list(lexicon.exceptions), lexicon.slope, lexicon.shift))
    built: list[Lexicon] = []

    def work(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(Lexicon(*shared.value))
        found, scores = built[0], [np.zeros(0)]
        weights = np.array([*found.weights.values(), 0.0])
        for i, j, text, bounds, words in _text_runs(texts):
            hits = found.hits(text)
            owner = np.searchsorted(bounds, hits[:, 0], side="right") - 1
            scores.append(found.score(np.bincount(owner, weights[hits[:, 1]], minlength=j - i), words))
        return pa.array(np.concatenate(scores))

    return work


def score(docs: DataFrame, lexicon: Lexicon, into: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``into``: the probability (0 to 1) that the text is toxic.

    It rests on the text only.  Null and empty texts hold no entry and get the
    lowest score.
    """
    return with_result(docs, text, _scorer(lexicon, docs.sparkSession), into, "double")


def _sample(docs: DataFrame, labels: DataFrame, sample: int, text: str, key: str, label: str) -> DataFrame:
    """Up to ``sample`` labelled texts, as (text, toxic); equal texts count once, contradicting labels not at all."""
    of, docs_key = free_name(docs, "of"), F.col(key)
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias(of))
              .agg(F.min(label).alias("toxic"), F.max(label).alias("other")).filter("toxic = other")
              .orderBy(F.xxhash64(of), of).limit(sample).select(of, F.col("toxic").cast("int").alias("toxic")))
    texts = docs.select(docs_key.alias(of), F.col(text).alias("text")).join(F.broadcast(chosen), of)
    return materialized(texts.groupBy("text").agg(F.max("toxic").alias("toxic")).filter("text is not null"), "labelled")


def _stems(texts: DataFrame) -> list[str]:
    """Words and stems that toxic texts hold more often than others do."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = Counter(), Counter()
            toxic = batch.column(1).to_pylist()
            for i, _, text, bounds, _ in _text_runs(batch.column(0)):
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    found[toxic[i + k]].update(set(text[a:b].split()))
            words = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(
                pa.array([f[w] for w in words], pa.int64()) for f in found)], names=["word", "others", "toxic"])

    counted = (texts.mapInArrow(count, "word string, others long, toxic long").groupBy("word")
               .agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic")))
    total = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    ends = F.sequence(F.lit(3), F.least(F.greatest(F.length("word"), F.lit(3)), F.lit(12)))
    stems = F.array_union(F.transform(ends, lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*"))), F.array("word"))
    lift = F.col("toxic") * total.get(0, 0) >= LIFT * F.col("others") * total.get(1, 0)
    return [r.stem for r in counted.filter("length(word) <= 40").select(F.explode(stems).alias("stem"), "others", "toxic")
            .groupBy("stem").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic"))
            .filter((F.col("toxic") >= SUPPORT) & lift)
            .orderBy(F.desc(F.col("toxic") - F.col("others")), "stem").limit(CANDIDATES).collect()]


def _held(texts: DataFrame, weights: dict[str, float], exceptions: list[str], longest: bool) -> list[tuple]:
    """(toxic, words, entries held) of every text; without ``longest``, of all entries that begin at one place."""
    shared = texts.sparkSession.sparkContext.broadcast((weights, exceptions))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*shared.value)
        for batch in batches:
            held: list[list[int]] = [[] for _ in range(batch.num_rows)]
            sizes = []
            for i, _, text, bounds, words in _text_runs(batch.column(0)):
                sizes += words.tolist()
                if longest:
                    hits = lexicon.hits(text)
                else:
                    hits = np.array([(e - n + 1, v) for e, (n, v) in lexicon._automaton.iter(text)], np.int64).reshape(-1, 2)
                for owner, entry in zip((np.searchsorted(bounds, hits[:, 0], side="right") - 1).tolist(),
                                        hits[:, 1].tolist(), strict=True):
                    held[i + owner].append(entry)
            held = held if longest else [sorted(set(x)) for x in held]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32()))],
                                             names=["toxic", "words", "held"])

    return [(r.toxic, r.words, r.held) for r in
            texts.mapInArrow(find, "toxic int, words long, held array<int>").collect()] if weights else []


def _chosen(stems: list[str], found: list[tuple]) -> list[str]:
    """Stems that mark toxic texts, the strongest evidence first.

    A stem is taken if it is the only sign of several toxic texts.  Others are
    taken if they are too frequent there to be chance, and not rare beside the
    most frequent ones, as words are that only near copies of one text share.
    """
    texts: list[set[int]] = [set() for _ in stems]
    others = np.zeros(len(stems), np.int64)
    n_toxic = 0
    for toxic, _, held in found:
        for entry in held:
            if toxic:
                texts[entry].add(n_toxic)
            else:
                others[entry] += 1
        n_toxic += toxic
    n_others, support = len(found) - n_toxic, np.array([len(x) for x in texts], np.int64)
    lift = (support + 0.5) / (n_toxic + 1) * (n_others + 1) / (others + 0.5)
    evidence = np.where((support >= SUPPORT) & (lift >= LIFT), support * np.log(np.maximum(lift, 1)), 0)
    chance = math.log(20 * len(stems) + 1) / math.log(max((len(found) + 1) / (n_toxic + 1), 1.1))
    unexplained, out, most = set(range(n_toxic)), [], 0
    for i in sorted(np.flatnonzero(evidence).tolist(), key=lambda i: (-evidence[i], -len(stems[i]), stems[i])):
        alone = len(texts[i] & unexplained) >= SUPPORT
        stem = stems[i].removesuffix("*")
        if (alone or support[i] - others[i] >= max(chance, most / 10)) and not any(
                stem.startswith(s) or s.startswith(stem) for s in (x.removesuffix("*") for x in out)):
            out.append(stems[i])
            unexplained -= texts[i]
            most = max(most, int(support[i]))
    return out


def _spared(texts: DataFrame, entries: list[str]) -> list[str]:
    """Words that hold an entry, alone or with a neighbour, and that texts without toxicity use."""
    shared = texts.sparkSession.sparkContext.broadcast(entries)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(dict.fromkeys(shared.value, 1.0))
        for batch in batches:
            toxic, rows = batch.column(1).to_pylist(), []
            for i, _, text, bounds, _ in _text_runs(batch.column(0)):
                hits = lexicon.hits(text)[:, 0]
                phrases = set()
                for at, owner in zip(hits.tolist(), (np.searchsorted(bounds, hits, side="right") - 1).tolist(), strict=True):
                    before = text[max(bounds[owner], at - 40):at].split()[-1:]
                    after = text[at:min(bounds[owner + 1], at + 80)].split()[:2]
                    phrases |= {(owner, " ".join(p)) for p in (after[:1], after, before + after[:1])}
                rows += [(phrase, toxic[i + owner]) for owner, phrase in phrases]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.int32())], names=["phrase", "toxic"])

    counts = texts.mapInArrow(find, "phrase string, toxic int").groupBy("phrase").agg(
        F.count_if(F.col("toxic") == 0).alias("others"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    return [r.phrase for r in counts.filter((F.col("others") >= SUPPORT) & (F.col("others") > LIFT * F.col("toxic")))
            .orderBy(F.desc("others"), "phrase").limit(EXCEPTIONS).collect()]


def learn(docs: DataFrame, labels: DataFrame, exceptions: Iterable[str] = (), sample: int = SAMPLE, text: str = "text",
          key: str = "doc_id", label: str = "toxic") -> Lexicon:
    """A lexicon learned from at most ``sample`` labelled documents, chosen by a hash of their keys.

    ``exceptions`` are added to those learned.  Labels other than 0 and 1 and
    keys with contradicting labels are left out.  Without any toxic document
    the lexicon is empty and all texts score alike.
    """
    texts = _sample(docs, labels, sample, text, key, label)
    stems = _stems(texts)
    entries = _chosen(stems, _held(texts, dict.fromkeys(stems, 1.0), [], longest=False))
    spared = [*exceptions, *(_spared(texts, entries) if entries else [])]
    found = _held(texts, dict.fromkeys(entries, 1.0), spared, longest=True)
    if not found:
        return Lexicon({}, spared)
    toxic, words = np.array([f[0] for f in found]), np.array([f[1] for f in found])
    held = np.zeros((2, len(entries)))
    for y, _, own in found:
        held[y, list(set(own))] += 1
    odds = np.log((held[1] + 0.5) / (toxic.sum() + 1)) - np.log((held[0] + 0.5) / ((1 - toxic).sum() + 1))
    weights = np.maximum(odds, 0)
    x = np.log1p(1000 * np.array([weights[own].sum() for *_, own in found]) / np.maximum(words, 1))
    slope, shift = _scale(x, toxic)
    return Lexicon(dict(zip(entries, weights.tolist(), strict=True)), spared, slope, shift)


def _scale(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the labels, by Newton's method; both classes weigh alike."""
    rows = np.stack([x, np.ones_like(x)], axis=1)
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve((rows * (share * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2),
                               rows.T @ (share * (p - toxic)) + 1e-3 * w)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def document_toxicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths; the last fifth is held out for evaluation."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), key_fold("doc_id", 5) == 0
    lexicon = learn(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return score(docs, lexicon, "score").select("doc_id", held_out.alias("held_out"), "score",
                                                (F.col("score") >= 0.5).cast("int").alias("predicted"))
