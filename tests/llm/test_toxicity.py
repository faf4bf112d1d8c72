"""The toxicity lexicon on texts made up for the tests; their insults are harmless stand-ins."""

import random

import numpy as np
import pytest

from cohortlens.llm.toxicity import Lexicon, folded, learn, pattern, score

PLAIN = "the quick brown fox jumps over lazy dogs while seven wise owls watch from an old oak tree at night".split()


def texts(n, seed, insults=("zorgle", "blarnik", "blarniks", "blarnikish"), size=40):
    """(text, toxic): every third text holds insults; "zorgle soup" is a dish and insults nobody."""
    r, out = random.Random(seed), []
    for i in range(n):
        words = r.choices(PLAIN, k=size)
        if i % 3 == 0:
            for at in r.sample(range(size), 3):
                words[at] = r.choice(insults)
        elif i % 30 == 1:
            words[r.randrange(size)] = "zorgle soup"
        out.append((" ".join(words), int(i % 3 == 0)))
    return out


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [(i, t, y, "x") for i, (t, y) in enumerate(texts(600, 1))]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, of string").repartition(3)
    return learn(table.drop("toxic"), table.drop("text"))


def scores(spark, lexicon, rows):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, words int").repartition(2)
    return [r.toxicity for r in score(docs, lexicon, "toxicity").orderBy("doc_id").collect()]


def test_folding_reads_look_alikes_and_stand_ins_as_letters():
    text, bounds, words = folded(["Z0rgle, zоrglé! ＺＯＲＧＬＥ z​org1e", "", "12 % 3.5 km"])
    assert [text[a:b].split() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [["zorgie"] * 4, [], ["km"]]
    assert words.tolist() == [4, 0, 1]
    assert pattern("Zorgle*") == " zorgie" and pattern("zorgle soup") == " zorgie soup "


def test_hits_equal_a_search_word_by_word():
    r = random.Random(3)
    found = Lexicon({"ab*": 1.0, "abc": 2.0, "b a": 3.0}, ["ab ba", "aba*"])
    for _ in range(300):
        words = ["".join(r.choices("abc", k=r.randint(1, 4))) for _ in range(r.randint(0, 8))]
        expected = []
        for i, w in enumerate(words):
            pair = words[i:i + 2]
            spared = w.startswith("aba") or pair == ["ab", "ba"] or words[i - 1:i + 1] == ["ab", "ba"] and i > 0
            entry = 2 if pair == ["b", "a"] else 1 if w == "abc" else 0 if w.startswith("ab") else None
            if entry is not None and not spared:
                expected.append(entry)
        assert found.hits(folded([" ".join(words)])[0])[:, 1].tolist() == expected, words


def test_learned_lexicon_knows_stems_and_exceptions(lexicon):
    assert {e.removesuffix("*") for e in lexicon.weights} == {"zorgie", "biarnik"}
    assert any("zorgie soup" in e for e in lexicon.exceptions)


def test_held_out_texts_are_told_apart_also_in_disguise(spark, lexicon):
    rows = texts(150, 2)
    rows += [(t.replace("zorgle", "z0rg1e").replace("blarnik", "вlаrnik"), y) for t, y in texts(90, 3)]
    got = scores(spark, lexicon, [t for t, _ in rows])
    assert [int(s >= 0.5) for s in got] == [y for _, y in rows]


def test_score_depends_on_the_share_of_words(spark, lexicon):
    one = "zorgle " + " ".join(PLAIN)
    short, long, none, empty, null = scores(spark, lexicon, [one, one + " tree" * 60_000, "tree " * 9, "", None])
    assert short > 0.5 > long > none == empty == null


def test_without_toxic_documents_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 0), (None, 1), (2, 1), (2, 0), (3, 7)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        assert len(set(np.round(scores(spark, learn(docs, some), ["a b", "zorgle", None]), 9))) == 1
    assert score(docs.limit(0), Lexicon({"a": 1.0}), "toxicity").count() == 0
