"""From raw documents to a training mix, stage by stage.

Every stage takes the documents that the one before it kept, stored as
Parquet, and its decisions take effect on them:

1. ``language_id`` drops documents in no known language.
2. ``near_duplicates`` keeps one document of each group of near duplicates.
3. ``repeated_passages`` cuts word sequences that an earlier document holds,
   and drops documents of which nothing is left.
4. ``decontamination`` drops documents that hold benchmark passages.
5. ``source_mix`` fits the sources to target weights: a column ``copies``
   says how often each document of the mix is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontaminate import drop_contaminated
from cohortlens.llm.languages import in_known_language
from cohortlens.llm.mixing import with_copies
from cohortlens.llm.near_duplicates import first_of_each
from cohortlens.llm.substrings import cut_repeats
from cohortlens.session import materialized
from cohortlens.sources.tables import read_table

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_known_language(docs, F.col("lang").isNotNull())


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return first_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return cut_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_copies(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the table ``documents``; every stage's result is stored under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
