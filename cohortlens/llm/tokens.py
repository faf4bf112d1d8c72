"""Token counts of documents under a unigram vocabulary.

A word's tokens are its most probable split into vocabulary pieces.  The best
score up to a position depends only on the letters before it, so words that
begin alike share it: the distinct words of a run of texts form a trie, which
is walked once; every node gets its forward score, every word's last node
its token count.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.words import SPACED, per_text, with_result, word_runs
from cohortlens.sources.tables import read_table

MARK = "▁"  # begins every word
#: Words whose counts a task remembers.
_MEMORY = 400_000


def load_pieces(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece model file with log probabilities.

    The file ranks pieces by frequency; probabilities follow Zipf's law over
    the ranks.  Control and byte pieces are left out.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
    return {p: -math.log(r + 1) - total for r, p in enumerate(pieces)}


def count_tokens(words: list[str], pieces: dict[str, float], longest: int, unknown: float) -> list[int]:
    """The number of tokens of each word; the words come sorted, which is a depth-first walk of their trie.

    ``scores[d]`` and ``counts[d]`` belong to the node at depth ``d`` on the
    way to the current word.  A character that no piece holds is spelled in
    bytes, one token each, at the score ``unknown``.
    """
    scores, counts, out, last = [0.0], [0], [], ""
    for word in words:
        shared, most = 0, min(len(word), len(last))
        while shared < most and word[shared] == last[shared]:
            shared += 1
        del scores[shared + 1:], counts[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            best, tokens = scores[end - 1] + unknown * size, counts[end - 1] + size
            for start in range(max(0, end - longest), end):
                p = pieces.get(word[start:end])
                if p is not None:
                    s, n = scores[start] + p, counts[start] + 1
                    if s > best or s == best and n < tokens:
                        best, tokens = s, n
            scores.append(best)
            counts.append(tokens)
        out.append(counts[-1])
        last = word
    return out


def _counter(pieces: dict[str, float], spark: SparkSession) -> Callable[[pa.Array], pa.Array]:
    unknown = min(pieces.values(), default=0.0) - 10
    shared = spark.sparkContext.broadcast((pieces, max(map(len, pieces), default=0), unknown))
    known: dict[int, int] = {}

    def work(texts: pa.Array) -> pa.Array:
        words_of, tokens_of = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, _, words in word_runs(texts, SPACED):
            hashes, at, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
            keys = hashes.tolist()
            new = sorted((MARK + words.data[words.starts[a]:words.ends[a]].tobytes().decode("utf-8", "replace"), h)
                         for h, a in zip(keys, at.tolist(), strict=True) if h not in known)
            found = dict(zip((h for _, h in new), count_tokens([w for w, _ in new], *shared.value), strict=True))
            sizes = np.array([found[h] if h in found else known[h] for h in keys], np.int64)
            if len(known) > _MEMORY:
                known.clear()
            known.update(found)
            words_of.append(words.counts)
            tokens_of.append(per_text(sizes[which] if len(sizes) else sizes, words.first))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(words_of)), pa.array(np.concatenate(tokens_of))],
                                          names=["words", "tokens"])

    return work


def token_counts(docs: DataFrame, pieces: dict[str, float], into: str, text: str = "text") -> DataFrame:
    """``docs`` with one struct column ``into``: words (separated by white space) and tokens.

    Null and empty texts have none.  Of equally probable splits, the one of
    fewest tokens counts.
    """
    return with_result(docs, text, _counter(pieces, docs.sparkSession), into, "struct<words:long,tokens:long>")


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Words and tokens of every document under the vocabulary of a sentencepiece model file."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts(docs, load_pieces(model_path), "n")
    return counted.select("doc_id", counted["n.words"].alias("n_words"), counted["n.tokens"].alias("n_tokens"))


def document_tokens_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``document_tokens`` with the 32k vocabulary in the folder that the variable TOKENIZER_DIR names."""
    import os
    return document_tokens(spark, tables_dir, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
