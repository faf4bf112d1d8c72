"""Spelling variants against comparing every word with every other, on words made up for the tests."""

import random

import pytest

from cohortlens.llm.spellings import LONG, gram_chains, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(words, times=10):
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= times * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def found(spark, rows, **options):
    words = spark.createDataFrame(rows, "word string, n long").repartition(3)
    got = spelling_variants(words, **options).collect()
    assert len(got) == len({r.word for r in got})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got}


@pytest.mark.parametrize("letters", ["ab", "aeé𝒳ou"])
def test_variants_equal_the_comparison_of_all_words(spark, letters):
    r = random.Random(len(letters))
    words = {"".join(r.choices(letters, k=r.randint(3, 8))): r.choice([1, 2, 2, 20, 30, 400, 5000]) for _ in range(400)}
    assert found(spark, list(words.items())) == by_hand(words)


def test_chains_of_forms_odd_and_very_long_words(spark):
    long = "ab" * LONG
    words = {"colour": 100_000, "color": 9_000, "colr": 400, "clr": 30, "cl": 3, long: 50, long + "b": 2, "x": 7}
    got = found(spark, [*words.items(), ("", 5), (None, 9)])
    assert got == by_hand(words)
    assert got["cl"][1] == "colour" and got[long + "b"][:2] == (long, long)
    assert found(spark, []) == {}


def test_grams_away_from_an_edit_stay():
    grams = {"tion": 2_000_000, "na": 2_000_001, "ati": 2_000_002, "on": 2_000_003}
    a, b = gram_chains("nation", grams), gram_chains("natixon", grams)
    assert a[0][:5] == b[0][:5] and a[1][4:] == b[1][5:]
