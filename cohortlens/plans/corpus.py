"""Document corpus: validation, cleaning, tokenising and term statistics.

The corpus has columns ``(id, lang, desc)``; rows with equal ``id`` are
copies, so every report first keeps one row per id (an aggregation, so copies
collapse map-side).  Token arrays stay per document; term statistics explode
them and aggregate in two partial-aggregated stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.hashing import DEFAULT_NUM_BUCKETS, term_bucket
from cohortlens.functions.text import is_blank, language_tokens, normalize_text, strip_text, \
    whitespace_tokens, word_tokens
from cohortlens.operators import quality
from cohortlens.operators.tfidf import document_frequency, smoothed_idf
from cohortlens.sources.tables import read_table


def distinct_documents(corpus: DataFrame) -> DataFrame:
    """One row per id.  Rows sharing an id are copies, so de-duplicating whole
    rows is enough; it runs as a hash aggregate whose map side collapses
    copies, instead of a sort-based ``first()`` over the texts."""
    return corpus.select("id", "lang", "desc").distinct()


# --- cleaning --------------------------------------------------------------

def normalized_corpus(corpus: DataFrame) -> DataFrame:
    """``(id, lang, text, n_chars)``: whitespace collapsed, trimmed and
    lower-cased text of every document whose text is not blank."""
    docs = distinct_documents(corpus).where(~is_blank("desc"))
    text = normalize_text("desc")
    return docs.select("id", "lang", text.alias("text"), F.length(text).alias("n_chars"))


def stripped_corpus(corpus: DataFrame) -> DataFrame:
    """Like :func:`normalized_corpus` after deleting every character except
    word characters, Russian letters and whitespace."""
    docs = distinct_documents(corpus).where(F.col("desc").isNotNull())
    cleaned = docs.select("id", "lang", strip_text("desc").alias("text")).where(F.col("text") != "")
    return cleaned.withColumn("n_chars", F.length("text"))


# --- tokens ------------------------------------------------------------------

def corpus_tokens_whitespace(normalized: DataFrame) -> DataFrame:
    """Whitespace tokens of normalised text; punctuation stays attached."""
    return normalized.select("id", "lang", whitespace_tokens("text").alias("tokens"))


def corpus_tokens_words(corpus: DataFrame) -> DataFrame:
    """Word tokens (ASCII word runs or Russian-letter runs) of every document."""
    return distinct_documents(corpus).select("id", "lang", word_tokens("desc").alias("tokens"))


def corpus_tokens_language_pattern(corpus: DataFrame) -> DataFrame:
    """Tokens split at a separator chosen by the document's language."""
    return distinct_documents(corpus).select("id", "lang", language_tokens("desc", "lang").alias("tokens"))


def default_stop_words(language: str = "english") -> list[str]:
    """Spark ML's stop-word list for ``language``."""
    from pyspark.ml.feature import StopWordsRemover
    return list(StopWordsRemover.loadDefaultStopWords(language))


def stop_word_removal(tokens: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """Drop tokens equal (ignoring case) to a stop word; order and repeats of
    the rest are kept.  ``n_removed`` counts the dropped tokens.  Spark ML's
    remover checks each token against a hash set of the words."""
    from pyspark.ml.feature import StopWordsRemover
    words = default_stop_words() if stop_words is None else list(stop_words)
    remover = StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=words, caseSensitive=False)
    kept = remover.transform(tokens.select("id", "lang", "tokens"))
    return kept.select("id", "lang", F.col("kept").alias("tokens"),
                       (F.size("tokens") - F.size("kept")).cast("int").alias("n_removed"))


# --- term statistics ---------------------------------------------------------

def term_counts(tokens: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """``(*keys, term, tf)``: occurrences of each term per document."""
    exploded = tokens.select(*keys, F.explode("tokens").alias("term"))
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_document_frequency(word_tokens_df: DataFrame) -> DataFrame:
    """``(lang, term, df, n)`` within each language (null language left out)."""
    counts = term_counts(word_tokens_df.where(F.col("lang").isNotNull()), ("lang", "id"))
    return counts.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("n"))


def tfidf_weights(whitespace_tokens_df: DataFrame) -> DataFrame:
    """``(id, term, tf, idf, weight)`` with idf = ln((N + 1) / (df + 1)) over
    the whole corpus."""
    tf = term_counts(whitespace_tokens_df)
    # Every document here has at least one token, so N can come from the
    # term counts and the tokens are not read again.
    n_docs = tf.select("id").distinct().agg(F.count(F.lit(1))).scalar()
    idf = document_frequency(tf, "term").withColumn("idf", smoothed_idf(n_docs, F.col("df")))
    joined = tf.join(idf, "term")
    return joined.select("id", "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def hashed_term_counts(whitespace_tokens_df: DataFrame, num_buckets: int = DEFAULT_NUM_BUCKETS) -> DataFrame:
    """``(id, bucket, n)``: tokens folded into hash buckets and counted."""
    exploded = whitespace_tokens_df.select("id", F.explode("tokens").alias("term"))
    return exploded.groupBy("id", term_bucket("term", num_buckets).alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("n"))


def hashed_tfidf(whitespace_tokens_df: DataFrame, num_buckets: int = DEFAULT_NUM_BUCKETS) -> DataFrame:
    """``(id, bucket, weight)`` with bucket counts weighted by bucket idf."""
    counts = hashed_term_counts(whitespace_tokens_df, num_buckets)
    n_docs = counts.select("id").distinct().agg(F.count(F.lit(1))).scalar()
    idf = document_frequency(counts, "bucket").withColumn("idf", smoothed_idf(n_docs, F.col("df")))
    return counts.join(idf, "bucket").select("id", "bucket", (F.col("n") * F.col("idf")).alias("weight"))


def dense_feature_export(whitespace_tokens_df: DataFrame, num_buckets: int = DEFAULT_NUM_BUCKETS) -> DataFrame:
    """``(id, features)``: each document's hashed TF-IDF as a dense array.

    A document's sparse entries (at most ``num_buckets``) are sorted by bucket
    and expanded in one pass: each entry contributes the zeros of the gap
    before it, then its weight, so building a vector is linear in its width.
    """
    weights = hashed_tfidf(whitespace_tokens_df, num_buckets)
    sparse = weights.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("bucket", "weight"))).alias("e"))
    zero = F.lit(0.0).cast("double")

    def piece(entry, k):
        start = F.when(k == 0, F.lit(0)).otherwise(F.get(F.col("e"), k - 1)["bucket"] + 1)
        return F.concat(F.array_repeat(zero, entry["bucket"] - start), F.array(entry["weight"]))

    tail_start = F.coalesce(F.get(F.col("e"), F.size("e") - 1)["bucket"] + 1, F.lit(0))
    dense = F.concat(F.flatten(F.transform("e", piece)), F.array_repeat(zero, F.lit(num_buckets) - tail_start))
    # Every document has at least one token, hence at least one bucket entry.
    return sparse.select("id", dense.alias("features"))


def document_top_terms(weights: DataFrame, k: int = 10) -> DataFrame:
    """Each document's ``k`` terms of highest TF-IDF weight."""
    w = Window.partitionBy("id").orderBy(F.round("weight", 9).desc(), F.col("term").asc())
    ranked = weights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("id", F.col("rank").cast("int"), "term", "weight")


def corpus_language_stats(corpus: DataFrame) -> DataFrame:
    """Per language: documents, blank documents and whitespace-token volume."""
    docs = distinct_documents(corpus)
    blank = is_blank("desc")
    n_tokens = F.when(blank, F.lit(0)).otherwise(F.size(F.split(normalize_text("desc"), " ")))
    per_lang = docs.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(blank).alias("n_blank"),
        F.sum(n_tokens).cast("long").alias("n_tokens"))
    filled = F.col("n_docs") - F.col("n_blank")
    return per_lang.select("lang", "n_docs", "n_blank", "n_tokens",
                           F.when(filled > 0, F.col("n_tokens") / filled).cast("double").alias("mean_tokens"))


def duplicate_documents(normalized: DataFrame) -> DataFrame:
    """Groups of two or more documents with identical cleaned text.

    Documents are first grouped by a SHA-256 digest of the text, so only the
    digest is shuffled for the whole corpus; the texts of documents whose
    digest repeats are then grouped exactly, so a digest collision cannot
    merge different texts.
    """
    keyed = normalized.select("id", "lang", "text", F.sha2("text", 256).alias("digest"))
    repeated = keyed.groupBy("digest").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).select("digest")
    candidates = keyed.join(repeated, "digest", "left_semi")
    groups = candidates.groupBy("digest", "text").agg(
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.sort_array(F.collect_set("lang")).alias("langs"))
    return groups.where(F.size("ids") > 1).select(
        F.col("ids")[0].alias("first_id"), "ids", F.size("ids").cast("long").alias("n"), "langs")


# --- validation ------------------------------------------------------------

CORPUS_COLUMNS = ["id", "lang", "desc"]
CORPUS_FAULTS = ("null_desc", "blank_desc", "null_lang")


def validate_corpus(corpus: DataFrame) -> DataFrame:
    """Distinct documents with ``rows``, ``reason`` and surplus ``copies``;
    every copy after the first is a repeat, whatever the checks say."""
    collapsed = quality.collapse_copies(corpus, CORPUS_COLUMNS)
    conditions = (F.col("desc").isNull(), is_blank("desc"), F.col("lang").isNull())
    reason = quality.first_reason(list(zip(CORPUS_FAULTS, conditions, strict=True)))
    return quality.assign_reason(collapsed, reason, repeats_before_checks=True)


def corpus_validation(corpus: DataFrame) -> DataFrame:
    """Documents per validation reason; the counts sum to the corpus rows."""
    return quality.reason_counts(validate_corpus(corpus), repeats_before_checks=True)


def write_corpus_validation(corpus: DataFrame, quarantine_path: str, clean_path: str) -> dict[str, int]:
    """Write quarantined and clean documents; returns the rows per reason, counted while they were checked."""
    return quality.write_validated(validate_corpus(corpus), CORPUS_COLUMNS, CORPUS_FAULTS, quarantine_path, clean_path,
                                   repeats_before_checks=True)


# --- table-folder wrappers -------------------------------------------------

def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus").select("id", "lang", "desc")


def _whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_tokens_whitespace(normalized_corpus(_corpus(spark, tables_dir)))


def corpus_validation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_validation(_corpus(spark, tables_dir))


def normalized_corpus_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_corpus(_corpus(spark, tables_dir))


def stripped_corpus_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stripped_corpus(_corpus(spark, tables_dir))


def corpus_tokens_whitespace_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _whitespace(spark, tables_dir)


def corpus_tokens_words_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_tokens_words(_corpus(spark, tables_dir))


def corpus_tokens_language_pattern_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_tokens_language_pattern(_corpus(spark, tables_dir))


def stop_word_removal_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_word_removal(corpus_tokens_words(_corpus(spark, tables_dir)))


def term_document_frequency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_document_frequency(corpus_tokens_words(_corpus(spark, tables_dir)))


def tfidf_weights_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf_weights(_whitespace(spark, tables_dir))


def hashed_term_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashed_term_counts(_whitespace(spark, tables_dir))


def dense_feature_export_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dense_feature_export(_whitespace(spark, tables_dir))


def document_top_terms_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_top_terms(tfidf_weights(_whitespace(spark, tables_dir)))


def corpus_language_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_language_stats(_corpus(spark, tables_dir))


def duplicate_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_documents(normalized_corpus(_corpus(spark, tables_dir)))
