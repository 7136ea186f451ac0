"""Language-classifier jobs: split, fit, score, evaluate, save and reload, cross-validate, tune.

The labelled examples' hashed term counts are written to the shared folder once per job (with their
split or fold), so posts are parsed and tokenized once however many passes feature fitting and forest
growing make, and the training and test sides stay fixed even if an executor is lost and work is
recomputed. Text is written only where a job returns it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from feedlang.functions.labels import language_label
from feedlang.functions.time import utc_instant
from feedlang.operators import evaluation, features, records, training
from feedlang.operators.records import labeled_examples
from feedlang.operators.saved_models import load_model
from feedlang.plans.parsing import parsed_lines
from feedlang.sources.tables import landed_lines, language_checks, read_table
from feedlang.storage import fresh_folder, is_written, materialize, write_table

# Rows that arrive before this instant train the model that scores later rows.
DEFAULT_SCORE_CUTOFF = "2026-03-22T00:00:00Z"


def _labelled(spark: SparkSession, folder: str, keys: Sequence[str] = ("line_id",)) -> DataFrame:
    return labeled_examples(landed_lines(spark, folder), keys=keys)


def term_counts(examples: DataFrame) -> DataFrame:
    """Append ``tf``, the hashed term counts of ``text``."""
    return PipelineModel(training.language_pipeline().getStages()[:2]).transform(examples).drop("tokens")


def split_train_test(spark: SparkSession, folder: str, weights=(0.7, 0.3), seed: int | None = None) -> DataFrame:
    """``line_id, text, label, split``: every labelled row once, 'train' at random with probability 0.7."""
    return training.random_split(_labelled(spark, folder), weights, seed)


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, text, label, split`` with the repeatable MD5-keyed 70/30 split."""
    return training.keyed_split(_labelled(spark, folder))


def scored_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of rows that a model has scored."""
    # The evaluator sorts the scores in several passes; two small columns are written once for them.
    probs = materialize(training.class_probabilities(scored).select("prob_es", "label"), "test-scores")
    return evaluation.roc_auc(probs, "prob_es", "label")


def fit_on(train: DataFrame) -> PipelineModel:
    """Fit IDF and the forest on ``train``, a written table with the columns tf and label."""
    train = training.spread_examples(train.select("label", "tf"), features.DEFAULT_BUCKETS, training.DEFAULT_TREES)
    return Pipeline(stages=training.language_pipeline().getStages()[2:]).fit(train)


def train_language_classifier(spark: SparkSession, folder: str, seed: int = training.DEFAULT_SEED) -> DataFrame:
    """The training job: random 70/30 split, fit on training rows, held-out ROC AUC.

    Returns one row: n_examples, n_train, n_test, auc. Without training rows the auc is 0.
    """
    split = training.random_split(_labelled(spark, folder), seed=seed)
    split = materialize(term_counts(split).drop("text"), "split-examples")
    sizes = split.groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in sizes}
    auc = 0.0
    if n.get("train"):
        model = fit_on(split.filter(F.col("split") == "train"))
        auc = scored_auc(model.transform(split.filter(F.col("split") == "test")))
    schema = StructType(
        [
            StructField("n_examples", LongType()),
            StructField("n_train", LongType()),
            StructField("n_test", LongType()),
            StructField("auc", DoubleType()),
        ]
    )
    n_train, n_test = n.get("train", 0), n.get("test", 0)
    return spark.createDataFrame([(n_train + n_test, n_train, n_test, auc)], schema)


def _keyed_model(spark: SparkSession, folder: str, keep_text: bool = False):
    examples = term_counts(training.keyed_split(_labelled(spark, folder)))
    examples = materialize(examples if keep_text else examples.drop("text"), "keyed-examples")
    model = fit_on(examples.filter(F.col("split") == "train"))
    return examples, model


def text_model(model: PipelineModel) -> PipelineModel:
    """``model``, which scores hashed term counts, with the stages before it that make them from text."""
    return PipelineModel(training.language_pipeline().getStages()[:2] + model.stages)


def saved_language_model(spark: SparkSession, folder: str, path: str) -> PipelineModel:
    """The model in use at ``path``, which scores raw text. If there is none yet, it is fitted on the keyed training
    rows and saved there first."""
    if not is_written(spark, path):
        _, model = _keyed_model(spark, folder)
        text_model(model).write().save(path)
    return existing_language_model(spark, path)


def existing_language_model(spark: SparkSession, path: str) -> PipelineModel:
    """The model in use at ``path``; fails if there is none."""
    model = load_model(spark, path)
    if model is None:
        raise FileNotFoundError(f"there is no saved model at {path}")
    return model


def fit_language_forest(spark: SparkSession, folder: str) -> DataFrame:
    """``tree_id, depth, num_nodes`` of the forest fitted on the keyed training rows."""
    _, model = _keyed_model(spark, folder)
    return training.tree_shapes(spark, training.forest_of(model))


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """``bucket, importance`` of the forest fitted on the keyed training rows."""
    _, model = _keyed_model(spark, folder)
    return training.bucket_importance(spark, training.forest_of(model))


def _predictions(spark: SparkSession, folder: str, keep_text: bool = False) -> DataFrame:
    examples, model = _keyed_model(spark, folder, keep_text)
    scored = model.transform(examples.filter(F.col("split") == "test"))
    return training.class_probabilities(scored).drop("split", "tf", "features", "rawPrediction", "probability")


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, label, prob_en, prob_es, prediction`` for the keyed test rows."""
    return _predictions(spark, folder).select("line_id", "label", "prob_en", "prob_es", "prediction")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """``label, prediction, n_rows`` over the keyed test rows."""
    return evaluation.confusion(_predictions(spark, folder))


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """``n_test, accuracy, error_rate`` over the keyed test rows."""
    return evaluation.accuracy(_predictions(spark, folder))


def misclassified_examples(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, text, label, prob_es`` of test rows whose prediction is wrong."""
    wrong = _predictions(spark, folder, keep_text=True).filter(F.col("prediction") != F.col("label").cast("double"))
    return wrong.select("line_id", "text", "label", "prob_es")


def score_later_lines(spark: SparkSession, folder: str, cutoff: str = DEFAULT_SCORE_CUTOFF) -> DataFrame:
    """Fit on posts that arrived before ``cutoff``, evaluate on later ones: n_train, n_test, auc."""
    instant = utc_instant(cutoff)
    examples = _labelled(spark, folder, keys=("line_id", "arrived_at"))
    dated = examples.withColumn("split", F.when(F.col("arrived_at") < instant, "train").otherwise("test"))
    dated = materialize(term_counts(dated).drop("text"), "dated-examples")
    n = {r["split"]: r["count"] for r in dated.groupBy("split").count().collect()}
    model = fit_on(dated.filter(F.col("split") == "train"))
    auc = scored_auc(model.transform(dated.filter(F.col("split") == "test")))
    schema = StructType(
        [StructField("n_train", LongType()), StructField("n_test", LongType()), StructField("auc", DoubleType())]
    )
    return spark.createDataFrame([(n.get("train", 0), n.get("test", 0), auc)], schema)


def cross_validated_auc(spark: SparkSession, folder: str, folds: int = 3) -> DataFrame:
    """``fold, n_train, n_test, auc``: each fold scored by a model fitted on the other folds."""
    examples = training.keyed_folds(_labelled(spark, folder), folds=folds)
    examples = materialize(term_counts(examples).drop("text"), "fold-examples")
    sizes = {r["fold"]: r["count"] for r in examples.groupBy("fold").count().collect()}
    total = sum(sizes.values())
    rows = []
    for k in range(folds):
        model = fit_on(examples.filter(F.col("fold") != k))
        auc = scored_auc(model.transform(examples.filter(F.col("fold") == k)))
        rows.append((k, total - sizes.get(k, 0), sizes.get(k, 0), auc))
    schema = StructType(
        [
            StructField("fold", IntegerType()),
            StructField("n_train", LongType()),
            StructField("n_test", LongType()),
            StructField("auc", DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def tune_buckets_and_trees(
    spark: SparkSession, folder: str, buckets: Sequence[int] = (20, 200, 2000), trees: Sequence[int] = (10, 50)
) -> DataFrame:
    """``num_buckets, num_trees, auc`` for every setting, fitted on keyed training rows.

    Tokens are written once; for each bucket count the TF-IDF features (IDF learned on training rows)
    are written once and every tree count's forest reads them, so the text is never re-tokenized.
    """
    examples = training.keyed_split(_labelled(spark, folder))
    tokens = materialize(features.tokenize(examples).select("split", "label", "tokens"), "example-tokens")
    rows = []
    for b in buckets:
        counts = features.hasher(b, "tokens", "tf").transform(tokens).select("split", "label", "tf")
        counts = materialize(counts, f"tf-{b}")
        weights = features.fit_idf(counts.filter(F.col("split") == "train"), "tf", "features")
        featured = materialize(weights.transform(counts).select("split", "label", "features"), f"tfidf-{b}")
        train = featured.filter(F.col("split") == "train")
        test = featured.filter(F.col("split") == "test")
        for t in trees:
            forest = training.forest_estimator(num_trees=t).fit(training.spread_examples(train, b, t))
            rows.append((b, t, scored_auc(forest.transform(test))))
    schema = StructType(
        [StructField("num_buckets", IntegerType()), StructField("num_trees", IntegerType()), StructField("auc", DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def batch_score_with_saved_model(
    spark: SparkSession, folder: str, model_path: str | None = None, output: str | None = None
) -> DataFrame:
    """Score every parsed post with the saved model at ``model_path``.

    If there is none yet, it is fitted on keyed training rows, saved and reloaded first. Writes and returns ``line_id, lang, prob_es, prediction``, one row per parsed row.
    """
    reloaded = saved_language_model(spark, folder, model_path or fresh_folder(spark, "language-model"))
    parsed = parsed_lines(spark, folder).select("line_id", "lang", F.col("tweet").alias("text"))
    scored = training.class_probabilities(reloaded.transform(parsed))
    target = output or fresh_folder(spark, "scored-posts")
    return write_table(scored.select("line_id", "lang", "prob_es", "prediction"), target)


def score_with_existing_model(spark: SparkSession, folder: str, model_path: str, output: str | None = None) -> DataFrame:
    """Score every post that has text, whatever its language, with the model saved at ``model_path``.

    Nothing is learned and no label is needed; without a saved model the job fails before it reads a post.
    Writes and returns ``line_id, prob_es, prediction``.
    """
    model = existing_language_model(spark, model_path)
    posts = parsed_lines(spark, folder, languages=None).select("line_id", F.col("tweet").alias("text"))
    scored = training.class_probabilities(model.transform(posts)).select("line_id", "prob_es")
    decided = scored.withColumn("prediction", (F.col("prob_es") > 0.5).cast("double"))
    return write_table(decided, output or fresh_folder(spark, "scored-posts"))


def evaluate_on_checked_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the classifier and of the feed's own labels on posts whose language people read.

    Checked lines never train the model. Returns one row: n_checked, feed_accuracy, model_accuracy, auc. What
    can't be told, for want of test posts or of training rows, is null.
    """
    posts = parsed_lines(spark, folder, languages=None).select("line_id", "lang", F.col("tweet").alias("text"))
    checks = language_checks(spark, folder).withColumn("checked", F.lit(True))
    # Texts become hashed counts before the join, so only those are shuffled.
    joined = materialize(term_counts(posts).drop("text").join(checks, "line_id", "left"), "checked-examples")
    train = records.keep_languages(joined.where("checked is null")).select(language_label(F.col("lang")).alias("label"), "tf")
    test = records.keep_languages(joined, lang_col="checked_lang").dropDuplicates(["line_id"])
    test = materialize(test.withColumn("label", language_label(F.col("checked_lang"))), "checked-posts")
    right = F.coalesce(F.col("lang") == F.col("checked_lang"), F.lit(False)).cast("double")
    n_checked, feed_accuracy = test.agg(F.count(F.lit(1)), F.avg(right)).first()
    model_accuracy = auc = None
    if n_checked and not train.isEmpty():
        scored = training.class_probabilities(fit_on(train).transform(test)).select("prob_es", "label")
        scored = materialize(scored, "test-scores")
        hit = (F.col("prob_es") > 0.5).cast("int") == F.col("label")
        model_accuracy = scored.agg(F.avg(hit.cast("double"))).first()[0]
        auc = evaluation.roc_auc(scored, "prob_es", "label")
    schema = "n_checked long, feed_accuracy double, model_accuracy double, auc double"
    return spark.createDataFrame([(n_checked, feed_accuracy, model_accuracy, auc)], schema)


def classify_documents_language(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate on the shared documents table with a keyed split on doc_id.

    Returns one row: n_train, n_test, auc.
    """
    schema = StructType(
        [StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType())]
    )
    docs = read_table(spark, folder, "documents", schema)
    examples = docs.filter(F.col("lang").isin("en", "es")).select(
        "doc_id", "text", language_label(F.col("lang")).alias("label")
    )
    split = term_counts(training.keyed_split(examples, key_col="doc_id")).drop("text")
    split = materialize(split, "document-examples")
    n = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    model = fit_on(split.filter(F.col("split") == "train"))
    auc = scored_auc(model.transform(split.filter(F.col("split") == "test")))
    out = StructType(
        [StructField("n_train", LongType()), StructField("n_test", LongType()), StructField("auc", DoubleType())]
    )
    return spark.createDataFrame([(n.get("train", 0), n.get("test", 0), auc)], out)
