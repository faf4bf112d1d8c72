"""Text and JSON-lines inputs: access logs, corpus, cohort and visit histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.schemas import COHORT_SCHEMA, CORPUS_SCHEMA, VISITS_SCHEMA


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Whole log lines as one ``value`` column.  Lines are not cut at commas."""
    return spark.read.text(path)


def read_corpus_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines corpus ``{id, lang, desc}`` with a declared schema."""
    return spark.read.schema(CORPUS_SCHEMA).json(path)


def read_visits_json(spark: SparkSession, path: str) -> DataFrame:
    """Visit histories ``{uid, gender_age?, visits: [{url, timestamp}]}``;
    timestamps are epoch milliseconds read as 64-bit integers."""
    return spark.read.schema(VISITS_SCHEMA).json(path)


def read_cohort_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Cohort files with an object ``{"autousers": [...]}`` on every line.

    With ``multiline`` a file is one object over several lines, or an array of
    objects.  Ids may be JSON numbers or numeric strings: a string-typed field
    keeps a number's text.
    """
    return spark.read.schema(COHORT_SCHEMA).option("multiLine", str(multiline).lower()).json(path)
