"""Text operators on tables with large keys, clashing column names and many languages; all rows are made up."""

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import languages, mixing, near_duplicates, quality, substrings

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree at night"


@pytest.mark.parametrize("base", [0, 2**60, -(2**62)])
def test_repeats_under_keys_of_any_size(spark, base):
    docs = spark.createDataFrame([(base + i, PROSE) for i in (2, 0, 1)] + [(None, PROSE)], "doc_id long, text string")
    kept = {r.doc_id: r.r.n_removed for r in substrings.drop_repeats(docs, "r").collect()}
    n = len(PROSE.split())
    assert kept == {base: 0, base + 1: n, base + 2: n, None: n}
    assert [r.doc_id for r in substrings.cut_repeats(docs).collect()] == [base]


def test_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, PROSE + f" {i}", "en", "a", i, "x", "y") for i in range(6)],
                                 "doc_id long, text string, lang string, source string, of int, drawn string, label string")
    mixed = mixing.with_copies(docs, [1.0])
    assert mixed.columns == [*docs.columns, "copies"] and {r.drawn for r in mixed.collect()} == {"x"}
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    scored = quality.score(docs, quality.learn(docs, labels), "score")
    assert scored.columns == [*docs.columns, "score"] and scored.count() == 6


def test_stages_keep_clean_documents_and_drop_the_others(spark):
    rows = [(1, PROSE, "en"), (2, PROSE, None), (3, "12 34 !", "en"), (4, None, "en"), (5, "", None),
            (6, "wohin gehen wir denn heute abend mit den kindern und dem hund spazieren", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = languages.in_known_language(docs, docs["lang"].isNotNull())
    assert known.columns == docs.columns and {r.doc_id for r in known.collect()} == {1, 2, 6}
    first = near_duplicates.first_of_each(docs)
    assert first.columns == docs.columns and {r.doc_id for r in first.collect()} == {1, 3, 4, 5, 6}


def test_filter_finds_what_was_put_in_and_knows_its_chance_hits():
    r = np.random.default_rng(5)
    own = [np.unique(r.integers(0, languages.COUNTERS, n)) for n in (90_000, 300)]
    known = languages.LanguageFilter.build(["a", "b"], own)
    for k, ids in enumerate(own):
        assert (known.found(ids.astype(np.uint64))[0] >> np.uint64(k) & np.uint64(1)).all()
    unseen = known.found(r.integers(0, 2**63, 200_000, dtype=np.uint64))[0]
    for k in range(2):
        assert abs(np.mean(unseen >> np.uint64(k) & np.uint64(1)) - known.chance[k]) < 0.003


def test_grams_are_counted_for_more_languages_than_a_task_holds(spark, monkeypatch):
    monkeypatch.setattr(languages, "TOGETHER", 2)
    words = ["apfel", "birne", "cherry", "dattel", "erizo"]
    docs = spark.createDataFrame([(w, w) for w in words * 2], "text string, lang string").coalesce(1)
    known = languages.learn(docs)
    assert known.languages == words
    (_, _, hashes, bounds), = languages.grams(pa.array(words))
    assert (known.shares(hashes, bounds).argmax(axis=1) == np.arange(5)).all()
