"""The corpus operators against brute-force versions, on the small tables and on odd rows made up here."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import (
    decontaminate,
    language_model,
    languages,
    mixing,
    near_duplicates,
    quality,
    search,
    substrings,
    tokens,
)
from cohortlens.llm.words import SPACED, word_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree at night"
#: Made-up rows: null key, null and empty texts, repeated rows, a very long text, and a column that clashes in name.
ODD = [(1, PROSE, "en", "a", 1), (2, PROSE, "en", "a", 1), (2, PROSE, "en", "a", 1), (3, None, None, None, None),
       (None, PROSE + " again", "en", "b", 2), (4, "", "en", "b", 0), (5, " \t\n", None, "b", 3), (6, "☃ 12 !", "en", "c", 3),
       (7, " ".join(f"w{i % 5000}" for i in range(60_000)), "en", "c", 9), (8, "one", "de", "c", 3)]
COLUMNS = "doc_id long, text string, lang string, source string, n_words long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, COLUMNS).repartition(3)


def documents(spark, folder, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", *columns).collect()]


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def without_repeats(docs):
    """(doc_id, kept words) by comparing every window of 13 words with every other."""
    rank = [(math.inf if i is None else i, WORD.findall(t or "")) for i, t in docs]
    first = {}
    for i, words in rank:
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            first[window] = min(first.get(window, i), i)
    out = []
    for (i, words), (doc_id, _) in zip(rank, docs, strict=True):
        hit = [False] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < i:
                hit[k:k + 13] = [True] * 13
        out.append((doc_id, len(words), sum(hit), " ".join(w for w, h in zip(words, hit, strict=True) if not h)))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repeats_match_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = substrings.repeats_from_tables(spark, folder).collect()
    expected = [(i, n, r, hashlib.sha256(kept.encode()).hexdigest())
                for i, n, r, kept in without_repeats(documents(spark, folder, "text"))]
    assert ordered(map(tuple, got)) == ordered(expected)


def test_repeats_of_odd_rows(spark, odd_docs):
    found = substrings.drop_repeats(odd_docs, "n_words_cut").select("doc_id", "n_words_cut.*").collect()
    assert ordered(map(tuple, found)) == ordered(without_repeats([r[:2] for r in ODD]))
    kept = substrings.cut_repeats(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, 5, 6, 7, 8, None}


def exact_components(docs, size, similarity=80):
    sets = {}
    for i, t in docs:
        words = WORD.findall(lower(t))
        sets[i] = set(zip(*(words[k:] for k in range(size)), strict=False)) or ({tuple(words)} if words else set())
    of = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if of[a] != of[b] and min(len(sets[a]), len(sets[b])) * 100 >= similarity * max(len(sets[a]), len(sets[b])) > 0:
                both = len(sets[a] & sets[b])
                if 100 * both >= similarity * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((of[a], of[b]))
                    of = {k: low if v == high else v for k, v in of.items()}
    return {i: (len(sets[i]), of[i]) for i in ids}


def test_near_duplicates_match_all_pairs(spark, sf001):
    expected = exact_components(documents(spark, sf001, "text"), 2)
    got = near_duplicates.duplicate_components_from_tables(spark, sf001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_copies_that_meet_only_in_their_original(spark, monkeypatch):
    """Each made-up copy changes other words, so copies are linked through the original, which has the largest id."""
    words = [f"w{i}" for i in range(200)]
    docs = [(i, " ".join("x%d_%d" % (i, k) if k % 25 == i % 25 and k < 200 else w for k, w in enumerate(words)))
            for i in range(20)] + [(99, " ".join(words))]
    expected = exact_components(docs, 2)
    assert {c for _, c in expected.values()} == {0}
    # The second and third compare the group in pairs of blocks, because of its documents and its shingles.
    for block, shingles in ((near_duplicates.BLOCK, near_duplicates.BLOCK_SHINGLES), (6, 10**6), (4000, 1000)):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", shingles)
        found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 2).collect()
        assert {r.id: (r.n_shingles, r.component_id) for r in found} == expected


def test_near_duplicates_behind_documents_that_share_passages(spark):
    """Short made-up documents with smaller ids come first for all join keys of two near duplicates."""
    words = [f"w{i}" for i in range(400)]
    pair = [" ".join([*words, *(f"{end}{k}" for k in range(30))]) for end in "xy"]
    passages = [" ".join(words[i:i + 2]) for i in range(399)]
    (_, _, found), = word_runs(pa.array([pair[0], *passages]), SPACED, lower=True)
    signature = near_duplicates.signatures(*near_duplicates.shingles(found, 2))
    holder = (signature[1:] == signature[0]).argmax(axis=0).reshape(near_duplicates.CHUNKS, -1)
    r = np.random.default_rng(5)
    docs = [(i, " ".join(passages[k] for k in r.permutation(holder[i % len(holder)]))) for i in range(60)]
    docs += [(1000, pair[0]), (1001, pair[1])]
    expected = exact_components(docs, 2)
    assert expected[1001][1] == 1000
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 2).collect()
    assert {x.id: (x.n_shingles, x.component_id) for x in found} == expected


def test_near_links_connect_every_near_pair(monkeypatch):
    """Documents of one key in a chain, each near the next one only, between others that are near to none."""
    r = np.random.default_rng(6)
    signature = r.integers(0, 2**16, (60, near_duplicates.SYMBOLS)).astype(np.uint16)
    for k in range(3, 60, 3):
        signature[k] = signature[k - 3]
        signature[k, r.permutation(near_duplicates.SYMBOLS)[:20]] += 1
    sketch, keys = near_duplicates.sketches(signature), np.repeat(np.uint64([7, 8]), [59, 1])
    for few in (near_duplicates.FEW, 64):
        monkeypatch.setattr(near_duplicates, "FEW", few)
        group = np.arange(60)
        for _ in group:
            for a, b in zip(*near_duplicates.near_links(keys, np.arange(60), sketch), strict=True):
                group[[a, b]] = min(group[a], group[b])
        assert group.tolist() == [0 if k % 3 == 0 else k for k in range(60)]


def test_near_duplicates_of_odd_rows(odd_docs):
    found = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(found) == len(ODD)
    assert {r.id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, None: None}


def test_decontamination_of_short_and_repeated_items(spark, odd_docs):
    items = [(1, "lazy DOG, while"), (2, PROSE), (3, None), (4, "?!"), (10, "over the lazy dog while seven wise owls watch from an old oak"),
             (10, "lazy dog while")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.benchmark_hits(odd_docs, benchmark, "hits").select(
        "doc_id", "hits.*", decontaminate.words_hit("hits").alias("n_hit"),
        decontaminate.is_contaminated("hits").alias("bad")).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].items) == (21, 21, ["1", "10", "2"]) and found[1]["bad"]
    assert all(found[i].n_hit == 0 and not found[i]["bad"] for i in (3, 4, 5, 6, 7, 8))
    in_blocks = decontaminate.benchmark_hits(odd_docs, benchmark, "hits", block_windows=4)
    assert {r.doc_id: (r.hits.spans, sorted(r.hits["items"])) for r in in_blocks.collect()} == {
        i: (r.spans, r["items"]) for i, r in found.items()}
    kept = decontaminate.drop_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 7, 8}


def test_search_matches_all_products(spark):
    r = np.random.default_rng(3)
    rows = [(i, [float(x) for x in r.normal(size=8)]) for i in range(300)] + [(i, [1.0] * 8) for i in range(300, 340)]
    rows += [(400, None), (500, [None] * 8), (600, [math.nan] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    got = search.top_k(table, F.col("vec_id") % 100 == 0).collect()
    whole = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows[:340]]
    expected = []
    for q, v in whole:
        if q % 100 == 0:
            best = sorted((-int(v @ u), i) for i, u in whole if i != q)[:10]
            expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert search.top_k(table.limit(0), F.lit(True)).collect() == []


def test_search_adds_up_only_what_can_reach_the_cutoff():
    r = np.random.default_rng(5)
    entries = [r.integers(-1000, 1000, (20, 400)) for _ in range(search.LISTS)]
    whole = sum(entries)
    best = search.totals_of_best(entries, 10)
    assert best.shape[1] <= 10 * search.LISTS
    cutoff = np.sort(best, axis=1)[:, -10]
    assert (cutoff <= np.sort(whole, axis=1)[:, -10]).all()
    q, v, total = search.totals_of_sufficient(entries, cutoff)
    assert (total == whole[q, v]).all() and len(q) < whole.size
    assert {*zip(*np.nonzero(whole >= cutoff[:, None]), strict=True)} <= {*zip(q, v, strict=True)}


def test_language_of_held_out_documents(spark, sf001, odd_docs):
    truth = dict(documents(spark, sf001, "lang"))
    found = languages.document_languages_from_tables(spark, sf001).collect()
    held_out = [r for r in found if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in found)
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.98 * len(held_out)
    model = languages.learn(spark.read.parquet(f"{sf001}/documents.parquet"))
    odd = {r.doc_id: r.of.lang for r in languages.identify(odd_docs, model, "of", min_score=0.0).collect()}
    assert [odd[i] for i in (1, 3, 4, 5, 6)] == ["en", "und", "und", "und", "und"]
    nothing = languages.learn(odd_docs.filter("false"))
    assert {r.of.lang for r in languages.identify(odd_docs, nothing, "of").collect()} == {"und"}


def test_known_dashes_are_no_language(spark):
    """Made-up texts: the dash is a common n-gram of the language, but a text of numbers and dashes has no letters."""
    model = languages.learn(spark.createDataFrame([("one – two – three – four", "en")], "text string, lang string"))
    docs = spark.createDataFrame([(1, "12 – 34"), (2, "two – three"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.of.lang for r in languages.identify(docs, model, "of").collect()} == {1: "und", 2: "en", 3: "und"}


def test_quality_of_held_out_documents(spark, sf001, odd_docs):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    found = [r for r in quality.document_quality_from_tables(spark, sf001).collect() if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in found) >= 0.95 * len(found)
    scores = quality.score(odd_docs, quality.AttentionNetwork(), "score").collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)


def test_attention_gradients():
    r, network = np.random.default_rng(0), quality.AttentionNetwork()
    x, first, labels = r.normal(size=(7, quality.FEATURES)), np.array([0, 3, 4, 7]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = network.forward(x, first)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in network.gradients(x, first, labels).items():
        at = tuple(0 for _ in np.shape(gradient))
        w, base = np.array(network.w[name], float), network.w[name]
        w[at] += 1e-5
        network.w[name] = w
        more = loss()
        network.w[name] = base
        assert (more - loss()) / 1e-5 == pytest.approx(np.asarray(gradient)[at], abs=1e-4)


def test_token_counts_match_all_splits(spark, odd_docs):
    pieces = {"▁": -3.0, "▁a": -1.0, "b": -1.5, "ab": -1.2, "▁ab": -2.6, "c": -2.0, "bc": -2.2}

    def best(word):  # the best (score, -tokens) over all splits
        if not word:
            return 0.0, 0
        options = [(pieces[word[:k]], 1, word[k:]) for k in range(1, len(word) + 1) if word[:k] in pieces]
        size = len(word[0].encode())
        options.append((size * (min(pieces.values()) - 10), size, word[1:]))
        return max((s + best(rest)[0], best(rest)[1] - n) for s, n, rest in options)

    texts = ["abc abcab aab", "cab abé", "", None, "a"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n["words"], r.n["tokens"]) for r in tokens.token_counts(docs, pieces, "n").collect()}
    assert found == {i: (len(WORD.findall(t or "")), sum(-best("▁" + w)[1] for w in WORD.findall(t or "")))
                     for i, t in enumerate(texts)}
    assert tokens.token_counts(odd_docs, pieces, "n").count() == len(ODD)


def test_mix_meets_its_targets(spark, odd_docs):
    docs = spark.createDataFrame([(i, "w " * (1 + i * 7 % 41), f"s{i % 4}" if i % 4 else None) for i in range(800)],
                                 "doc_id long, text string, source string")
    found = mixing.mix(docs, [5.0, 2.0, 1.0]).collect()
    again = mixing.mix(docs.repartition(7), [5.0, 2.0, 1.0]).collect()
    assert len(found) == 800 and {(r.doc_id, r.taken) for r in found} == {(r.doc_id, r.taken) for r in again}
    targets = {r.source: (r.target, r.source_size) for r in found}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert all(t <= 2 * s for t, s in targets.values()) and all(r.taken <= 2 * r["size"] for r in found)
    for source, (target, _) in targets.items():
        assert abs(sum(r.taken for r in found if r.source == source) - target) <= 1
    odd = mixing.mix(odd_docs, [5.0, 2.0, 1.0]).collect()
    assert len(odd) == len(ODD) and all(r.taken == 0 for r in odd if r["size"] == 0)
    assert mixing.mix(docs.limit(0), [1.0]).count() == 0


def test_fill_of_a_source_that_few_documents_dominate():
    def filled(sizes, counts, budget):
        sizes, counts = np.array(sizes), np.array(counts)
        taken = mixing.fill(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        return int((taken * sizes).sum())

    assert filled([100, 1], [1, 100], 180) == 180
    assert filled([100, 1], [1, 170], 180) == 180
    r = np.random.default_rng(4)
    for _ in range(300):  # against all sums
        sizes = np.unique(np.append(r.integers(0, 9, 3), r.integers(20, 300, 3)))
        counts = np.where(sizes < 9, r.integers(0, 60, len(sizes)), r.integers(0, 3, len(sizes)))
        sums = {0}
        for size, n in zip(sizes.tolist(), counts.tolist(), strict=True):
            sums = {x + k * size for x in sums for k in range(n + 1)}
        budget = int(r.integers(0, max(sums) + 1))
        assert filled(sizes, counts, budget) == max(x for x in sums if x <= budget)


def test_language_model_beats_word_frequencies(spark, sf001, odd_docs):
    found = language_model.document_scores_from_tables(spark, sf001).collect()
    docs = {i: [*WORD.findall(lower(t)), None] for i, t in documents(spark, sf001, "text")}
    held_out = {i for i in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, words in docs.items() if i not in held_out for w in words)
    total = sum(counts.values())
    for r in found:
        words = docs[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held_out, len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    test = [r for r in found if r.held_out]
    assert sum(r.score for r in test) > sum(r.base_score for r in test)
    odd = language_model.score(odd_docs, F.col("doc_id") != 1, "of").collect()
    assert len(odd) == len(ODD) and all(r["of"]["n_tokens"] >= 1 and r["of"]["score"] < 0 for r in odd)


def test_class_probabilities_add_up():
    endings = language_model.pd.DataFrame({"ending": [1, 2, 70], "n": [5, 3, 2], "types": [2, 1, 1]})
    model = language_model.LanguageModel.untrained(endings)
    model.weights = np.random.default_rng(0).normal(size=model.weights.shape).astype(np.float32)
    odds, total = model.class_odds(np.random.default_rng(1).integers(0, 100, (5, 20)).astype(np.int16))
    assert np.allclose((odds / total).sum(axis=1), 1)


def test_empty_tables(spark, odd_docs):
    nothing = odd_docs.filter("false")
    assert substrings.drop_repeats(nothing, "x").count() == 0
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert decontaminate.benchmark_hits(nothing, nothing.withColumnRenamed("doc_id", "item_id"), "x").count() == 0
    assert language_model.score(nothing, F.lit(True), "x").count() == 0
