"""Saved models that can be replaced while others use them.

A folder holds the first model itself. Each model that takes its place is saved below ``versions/`` and comes into
use with one row in ``promotions/``, written last: a job that dies before that leaves the model in use as it was.
Nothing is overwritten or removed, so earlier models can still be loaded.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedlang.storage import is_written, read_if_written

_PROMOTIONS = "number long, version string"


def _latest(spark: SparkSession, path: str) -> tuple[int, str] | None:
    promotions = read_if_written(spark, f"{path}/promotions", _PROMOTIONS)
    return promotions.agg(F.max(F.struct("number", "version"))).first()[0]


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model in use at ``path``; None if there is none."""
    latest = _latest(spark, path)
    if latest:
        return PipelineModel.load(f"{path}/versions/{latest[1]}")
    return PipelineModel.load(path) if is_written(spark, f"{path}/metadata") else None


def promote_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save ``model`` below ``path`` and put it in use there."""
    latest, version = _latest(spark, path), uuid.uuid4().hex
    model.write().save(f"{path}/versions/{version}")
    row = spark.createDataFrame([(latest[0] + 1 if latest else 1, version)], _PROMOTIONS)
    row.coalesce(1).write.mode("append").parquet(f"{path}/promotions")
