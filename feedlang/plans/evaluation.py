"""Metric jobs over scored labelled posts, where the score is the post's length in code points.

Length is a deliberately simple score: it needs no model, so the metrics can be checked exactly.
The scored rows (two small columns) are written once and every metric reads them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.operators import evaluation
from feedlang.operators.records import labeled_examples
from feedlang.sources.tables import landed_lines
from feedlang.storage import materialize


def length_scored(spark: SparkSession, folder: str) -> DataFrame:
    """``score, label``: each labelled post's length in code points, as a double, and its label."""
    examples = labeled_examples(landed_lines(spark, folder))
    scored = examples.select(F.length("text").cast("double").alias("score"), "label")
    return materialize(scored, "length-scores")


def roc_auc_score(spark: SparkSession, folder: str) -> DataFrame:
    """One row, ``auc``: exact area under the ROC curve, ties counting half."""
    return evaluation.one_value(spark, "auc", evaluation.roc_auc(length_scored(spark, folder)))


def binned_roc_auc(spark: SparkSession, folder: str, bins: int = 1000) -> DataFrame:
    """One row, ``auc``: area under a ROC curve down-sampled to at most ``bins`` thresholds."""
    return evaluation.one_value(spark, "auc", evaluation.roc_auc(length_scored(spark, folder), bins=bins))


def roc_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """``threshold, tpr, fpr`` for every distinct score."""
    return evaluation.roc_points(length_scored(spark, folder))


def pr_auc_score(spark: SparkSession, folder: str) -> DataFrame:
    """One row, ``pr_auc``: area under the precision-recall curve."""
    return evaluation.one_value(spark, "pr_auc", evaluation.pr_auc(length_scored(spark, folder)))
