"""Keep the saved language model up to date: a newer one takes its place only if it does better."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.functions.time import utc_instant
from feedlang.operators.records import labeled_examples
from feedlang.operators.saved_models import load_model, promote_model
from feedlang.plans.classification import DEFAULT_SCORE_CUTOFF, fit_on, scored_auc, term_counts, text_model
from feedlang.sources.tables import landed_lines
from feedlang.storage import materialize


def model_of_earlier_posts(spark: SparkSession, folder: str, cutoff: str) -> PipelineModel | None:
    """A model learned on all English and Spanish posts that arrived before ``cutoff``; None if there are none."""
    lines = landed_lines(spark, folder).where(F.col("arrived_at") < utc_instant(cutoff))
    examples = materialize(term_counts(labeled_examples(lines)).select("label", "tf"), "earlier-examples")
    return None if examples.isEmpty() else text_model(fit_on(examples))


def retrain_and_promote_model(
    spark: SparkSession, folder: str, model_path: str, cutoff: str = DEFAULT_SCORE_CUTOFF
) -> DataFrame:
    """Learn a model on posts that arrived before ``cutoff`` and compare it with the one in use at ``model_path``.

    Both score the same posts, those from ``cutoff`` on. The new model is put in use if its area under the ROC curve is
    larger, or if there is no other. Until then the old one stays in use, also if the job fails. Returns one row:
    n_test, current_auc, new_auc, promoted. An area is null without that model or without posts to score.
    """
    current, new = load_model(spark, model_path), model_of_earlier_posts(spark, folder, cutoff)
    later = landed_lines(spark, folder).where(F.col("arrived_at") >= utc_instant(cutoff))
    test = materialize(labeled_examples(later).select("text", "label"), "later-examples")
    n_test = test.count()
    current_auc, new_auc = (scored_auc(model.transform(test)) if model and n_test else None for model in (current, new))
    promoted = new_auc is not None and (current_auc is None or new_auc > current_auc)
    if promoted:
        promote_model(spark, new, model_path)
    schema = "n_test long, current_auc double, new_auc double, promoted boolean"
    return spark.createDataFrame([(n_test, current_auc, new_auc, promoted)], schema)
