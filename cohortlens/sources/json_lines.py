"""Loading JSON-lines files without losing broken lines.

Spark's JSON reader turns a line it can't read into a row of nulls.  Here every
line is checked, and a broken one keeps its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROKEN_LINE = "broken_line"


def parsed_lines(lines: DataFrame, schema: T.StructType, broken_line: str = BROKEN_LINE) -> DataFrame:
    """The fields of ``schema`` from each JSON object in ``value``, and the column ``broken_line``.

    A line is broken if it is not exactly one JSON object, or if a field has
    another type than declared; its whole text is then the ``broken_line`` and
    the other columns are null.  Missing fields are null, unknown ones ignored.
    """
    with_text = T.StructType([*schema.fields, T.StructField(broken_line, T.StringType())])
    record = F.from_json("value", with_text, {"columnNameOfCorruptRecord": broken_line})
    # The parser stops after the first object of a line; as an array, the line shows whether more follows.
    alone = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    intact = F.coalesce(alone & F.col("record").isNotNull() & F.col(f"record.{broken_line}").isNull(), F.lit(False))
    return lines.select("value", record.alias("record")).select(
        *(F.when(intact, F.col("record")[name]).alias(name) for name in schema.fieldNames()),
        F.when(~intact, F.col("value")).alias(broken_line))


def load_json_lines(spark: SparkSession, source: str, schema: T.StructType, path: str) -> dict[str, int]:
    """Load the JSON lines below ``source`` into the new table ``path`` and return how many were ``loaded`` and ``broken``.

    One pass reads, checks, counts and writes.  :func:`loaded_records` and
    :func:`broken_lines` read the two parts of the table.
    """
    counts = Observation()
    rows = parsed_lines(spark.read.text(source), schema).withColumn("broken", F.col(BROKEN_LINE).isNotNull())
    rows.observe(counts, F.count_if(~F.col("broken")).alias("loaded"), F.count_if("broken").alias("broken")) \
        .write.partitionBy("broken").parquet(path)
    return {name: counts.get[name] for name in ("loaded", "broken")}


def _part(spark: SparkSession, schema: T.StructType, path: str, broken: bool) -> DataFrame:
    stored = T.StructType([*schema.fields, T.StructField(BROKEN_LINE, T.StringType()), T.StructField("broken", T.BooleanType())])
    return spark.read.schema(stored).parquet(path).where(F.col("broken") == broken)


def loaded_records(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The intact records of a loaded table."""
    return _part(spark, schema, path, False).select(*schema.fieldNames())


def broken_lines(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The broken lines of a loaded table, one column with their text."""
    return _part(spark, schema, path, True).select(BROKEN_LINE)
