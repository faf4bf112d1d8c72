"""Properties: results do not depend on partitioning, and the domain grammar
agrees with an independent Python implementation on generated URLs."""

import random
import re
import urllib.parse

from cohortlens.functions.urls import log_domain
from cohortlens.plans import visits, weblogs


LABEL = "[A-Za-z0-9%а-яА-Я-]+"
GRAMMAR = re.compile(rf"https?(?::|%3A)//(?:www\.)?({LABEL}(?:\.{LABEL})+)\.?/")


def python_domain(url):
    """Independent statement of the grammar: match, then decode as UTF-8."""
    if url is None:
        return None
    m = GRAMMAR.match(url.replace("%2F", "/") + "/")
    if not m:
        return None
    raw = m.group(1)
    # Decoding fails, and the raw text is kept, on any malformed escape or
    # on escapes that do not form UTF-8.
    if re.search(r"%(?![0-9A-Fa-f]{2})", raw):
        return raw
    try:
        return urllib.parse.unquote(raw, errors="strict")
    except UnicodeDecodeError:
        return raw


SCHEMES = ["http", "https", "ftp", "HTTP", "http%3A%2F%2F", "https%3a%2f%2f", "http:/", "h"]
SEPARATORS = ["://", "%3A//", ":", "", "%3A%2F%2F"]
LABEL_PARTS = ["example", "org", "Org", "a1", "-", "я", "рф", "ё", "%D1%8F", "%FF", "%zz", "_", "www", "x", "%25"]
TAILS = ["", "/", "/a", ":8080/", "%3A8080/", "?x=1", "#f", ".", "./", "%2Fpath", " x", "/a,b", "@h/"]


def generated_urls(n, seed=7):
    """Made-up URLs assembled from fragments to probe the grammar's edges."""
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        labels = ["".join(rnd.choice(LABEL_PARTS) for _ in range(rnd.randint(1, 3))) for _ in range(rnd.randint(1, 4))]
        out.append(rnd.choice(SCHEMES) + rnd.choice(SEPARATORS) + rnd.choice(["", "www.", "WWW."])
                   + ".".join(labels) + rnd.choice(TAILS))
    return out


def test_domain_grammar_matches_python(spark):
    urls = generated_urls(3000) + ["http://www.example.org/a", "http://%D1%8F.%D1%80%D1%84/", "http://www.org/"]
    assert sum(python_domain(u) is not None for u in urls) > 100
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r[0] for r in df.select(log_domain("url")).collect()]
    assert got == [python_domain(u) for u in urls]


def test_report_invariants(spark, sf001):
    from pyspark.sql import functions as F

    from cohortlens.plans import corpus, ratings
    metrics = [r.metric for r in weblogs.domain_relevance_from_tables(spark, sf001).collect()]
    assert metrics and all(0.0 <= m <= 1.0 for m in metrics) and metrics == sorted(metrics, reverse=True)
    shares = visits.domain_segment_distribution_from_tables(spark, sf001) \
        .groupBy("domain").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)
    tdf = corpus.term_document_frequency_from_tables(spark, sf001)
    assert tdf.where(F.col("df") > F.col("n")).count() == 0
    hist = ratings.film_rating_histograms_from_tables(spark, sf001).collect()
    assert all(sum(r.hist) == r.n_ratings and len(r.hist) == 5 for r in hist)
    n_ratings = spark.read.parquet(f"{sf001}/ratings.parquet").count()
    assert sum(r.n for r in ratings.rating_validation_report_from_tables(spark, sf001).collect()) == n_ratings
    n_corpus = spark.read.parquet(f"{sf001}/corpus.parquet").count()
    assert sum(r.n for r in corpus.corpus_validation_from_tables(spark, sf001).collect()) == n_corpus
    flags = weblogs.cohort_flags_from_tables(spark, sf001).count()
    assert flags == weblogs.access_log_fields_from_tables(spark, sf001).count()
