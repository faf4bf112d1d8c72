"""Headerless delimited text: tab-separated ratings and pipe-separated films.

Readers declare the schema, so no inference pass runs; extra fields on a line
are ignored and an empty or malformed field becomes null.  Quoted text keeps
its outer spaces, line breaks and quotes (doubled), and may be empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.sources.schemas import FILMS_SCHEMA, RATINGS_SCHEMA


#: Stands for an unquoted empty field while it is read, which tells it from quoted empty text.
_NO_FIELD = "\0"


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str, multiline: bool = False) -> DataFrame:
    """Rows of ``schema``; ``multiline`` allows line breaks in quoted text, but then files aren't split."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("nullValue", _NO_FIELD)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("enforceSchema", "true")
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str) -> None:
    (
        df.write
        .option("sep", sep)
        .option("header", "false")
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_ratings_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings as ``user_id, item_id, rating, unix_epoch_time`` separated by tabs."""
    return read_delimited(spark, path, RATINGS_SCHEMA, "\t")


def read_films_psv(spark: SparkSession, path: str) -> DataFrame:
    """Films as ``item_id | item_title | release_date``; later fields are ignored."""
    return read_delimited(spark, path, FILMS_SCHEMA, "|", multiline=True)


def write_ratings_tsv(ratings: DataFrame, path: str) -> None:
    write_delimited(ratings.select(*RATINGS_SCHEMA.fieldNames()), path, "\t")


def write_films_psv(films: DataFrame, path: str) -> None:
    """An empty release date is written as a missing one."""
    films = films.withColumn("release_date", F.nullif("release_date", F.lit("")))
    write_delimited(films.select(*FILMS_SCHEMA.fieldNames()), path, "|")
