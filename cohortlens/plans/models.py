"""A store of model versions, of which the newest complete one is in use.

Every save goes to a folder of its own below the store.  Only when all of it is
written does a row in the store's list of versions name the folder, in one
commit; until then, and if the save fails, readers go on with the model before.
Older versions stay, so a running reader never loses its model.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_VERSIONS = "version int, folder string, saved_at timestamp"


def current_version(spark: SparkSession, store: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete version, or None while the store has none."""
    versions = spark.read.schema(_VERSIONS).parquet(f"{store}/versions")
    newest = versions.orderBy(F.desc("version"), F.desc("saved_at"), "folder").first()
    return (newest.version, f"{store}/{newest.folder}") if newest else None


def save_model(model: PipelineModel, store: str) -> int:
    """Save ``model`` as the version in use from now on; returns its number, counted from 1."""
    spark = SparkSession.active()
    spark.createDataFrame([], _VERSIONS).write.mode("ignore").parquet(f"{store}/versions")  # of a new store
    folder = f"model-{uuid.uuid4().hex}"
    model.save(f"{store}/{folder}")
    version = (current_version(spark, store) or (0,))[0] + 1
    spark.range(1).select(F.lit(version).alias("version"), F.lit(folder).alias("folder"),
                          F.current_timestamp().alias("saved_at")).write.mode("append").parquet(f"{store}/versions")
    return version


def load_model(spark: SparkSession, store: str) -> PipelineModel:
    """The model in use."""
    found = current_version(spark, store)
    if found is None:
        raise ValueError(f"no complete model in {store}")
    return PipelineModel.load(found[1])
