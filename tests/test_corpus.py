"""Corpus reports against SQL, plus tokeniser cases and a brute-force hash check."""

import math
import struct

import pytest

from cohortlens.plans import corpus as C
from cohortlens.sources.schemas import CORPUS_SCHEMA

CASES = [
    ("corpus_validation", C.corpus_validation_from_tables),
    ("normalized_corpus", C.normalized_corpus_from_tables),
    ("stripped_corpus", C.stripped_corpus_from_tables),
    ("corpus_tokens_whitespace", C.corpus_tokens_whitespace_from_tables),
    ("corpus_tokens_words", C.corpus_tokens_words_from_tables),
    ("corpus_tokens_language_pattern", C.corpus_tokens_language_pattern_from_tables),
    ("term_document_frequency", C.term_document_frequency_from_tables),
    ("tfidf_weights", C.tfidf_weights_from_tables),
    ("document_top_terms", C.document_top_terms_from_tables),
    ("corpus_language_stats", C.corpus_language_stats_from_tables),
    ("duplicate_documents", C.duplicate_documents_from_tables),
]


def _corpus(spark, rows):
    return spark.createDataFrame(rows, CORPUS_SCHEMA)


def test_tokeniser_cases(spark):
    docs = _corpus(spark, [(1, "en", "  Big  Data, big!"), (2, "es", "Año x_1"), (3, "ru", "Ёж Тест2"),
                           (4, "en", None), (5, "en", " \t\x0b ")])
    ws = {r.id: r.tokens for r in C.corpus_tokens_whitespace(C.normalized_corpus(docs)).collect()}
    assert ws == {1: ["big", "data,", "big!"], 2: ["año", "x_1"], 3: ["ёж", "тест2"]}
    words = {r.id: r.tokens for r in C.corpus_tokens_words(docs).collect()}
    assert words == {1: ["big", "data", "big"], 2: ["a", "o", "x_1"], 3: ["ёж", "тест", "2"], 4: [], 5: []}
    lang = {r.id: r.tokens for r in C.corpus_tokens_language_pattern(docs).collect()}
    assert lang[3] == ["ёж", "тест"] and lang[2] == ["a", "o", "x_1"] and lang[4] == []
    stripped = {r.id: r.text for r in C.stripped_corpus(_corpus(spark, [(1, "es", "Año, x_1!")])).collect()}
    assert stripped == {1: "ao x_1"}


def test_stop_words_keep_order_and_repeats(spark):
    docs = _corpus(spark, [(1, "en", "The cat and THE dog the end"), (2, "en", None)])
    tokens = C.corpus_tokens_words(docs)
    got = {r.id: (r.tokens, r.n_removed) for r in C.stop_word_removal(tokens, ["the", "AND"]).collect()}
    assert got == {1: (["cat", "dog", "end"], 4), 2: ([], 0)}
    same = {r.id: r.tokens for r in C.stop_word_removal(tokens, []).collect()}
    assert same == {r.id: r.tokens for r in tokens.collect()}
    default = {r.id: r.tokens for r in C.stop_word_removal(tokens).collect()}
    assert default[1] == ["cat", "dog", "end"]


def murmur3_bucket(term: str, buckets: int = 10000) -> int:
    """MurmurHash3 x86_32, seed 42, trailing bytes mixed one by one, sign-extended."""
    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    def mix_k(k):
        k = (k * 0xCC9E2D51) & 0xFFFFFFFF
        return (rotl(k, 15) * 0x1B873593) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= k
        return (rotl(h, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF

    data = term.encode("utf-8")
    h = 42
    full = len(data) - len(data) % 4
    for i in range(0, full, 4):
        h = mix_h(h, mix_k(struct.unpack("<I", data[i:i + 4])[0]))
    for b in data[full:]:
        h = mix_h(h, mix_k((b - 256 if b > 127 else b) & 0xFFFFFFFF))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    signed = h - (1 << 32) if h & 0x80000000 else h
    return signed % buckets


def test_hashed_counts_match_brute_force(spark, sf001):
    tokens = C.corpus_tokens_whitespace_from_tables(spark, sf001)
    want = {}
    for r in tokens.collect():
        for t in r.tokens:
            key = (r.id, murmur3_bucket(t))
            want[key] = want.get(key, 0) + 1
    got = {(r.id, r.bucket): r.n for r in C.hashed_term_counts(tokens).collect()}
    assert got == want


def test_dense_export_matches_sparse_weights(spark, sf001):
    tokens = C.corpus_tokens_whitespace_from_tables(spark, sf001)
    counts = C.hashed_term_counts(tokens).collect()
    n_docs = tokens.count()
    df = {}
    for r in counts:
        df[r.bucket] = df.get(r.bucket, 0) + 1
    dense = {r.id: r.features for r in C.dense_feature_export(tokens).collect()}
    assert len(dense) == n_docs
    assert all(len(v) == 10000 for v in dense.values())
    for r in counts[:500]:
        want = r.n * math.log((n_docs + 1) / (df[r.bucket] + 1))
        assert abs(dense[r.id][r.bucket] - want) < 1e-9
    nonzero = sum(1 for v in dense.values() for x in v if x != 0.0)
    assert nonzero <= len(counts)


def test_validation_counts_sum_to_rows(spark, tmp_path):
    docs = _corpus(spark, [(1, "en", "a"), (1, "en", "a"), (2, "en", None), (2, "en", None), (3, "en", " \n"),
                           (4, None, "b"), (5, "EN", "c")])
    report = {"valid": 2, "repeated_row": 2, "null_desc": 1, "blank_desc": 1, "null_lang": 1}
    assert dict(C.corpus_validation(docs).collect()) == report
    assert C.write_corpus_validation(docs, f"{tmp_path}/bad", f"{tmp_path}/good") == report
