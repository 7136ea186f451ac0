"""Jobs that tell all languages of the feed apart, not only English and Spanish.

Letters and pairs of letters show a post's script and language even where words are rare or not spaced. Their
hashed counts are written once, so posts are parsed and cut once however many passes the forest makes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import NGram, RegexTokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.operators import features, training
from feedlang.operators.indexer import CategoryIndexer
from feedlang.plans.parsing import parsed_lines
from feedlang.storage import fresh_folder, materialize, write_table

LETTER = r"[\p{L}\p{M}]"
LETTER_PAIR_BUCKETS = 512
TREES = 30
DEPTH = 10


class LanguageModel(NamedTuple):
    """A forest over letter pairs, and ``names`` (label, label_index) of the classes that it tells apart."""

    stages: PipelineModel
    names: DataFrame

    def predict(self, counted: DataFrame) -> DataFrame:
        """Add ``predicted``, the likeliest language, to rows with ``tf``."""
        scored = self.stages.transform(counted).select(*counted.columns, "prediction")
        # One row per class of the forest, which the driver holds whole.
        names = F.broadcast(self.names.select(F.col("label").alias("predicted"), F.col("label_index").alias("prediction")))
        return scored.join(names, "prediction").drop("prediction")


def letter_pair_counts(
    posts: DataFrame, text_col: str, pattern: str = LETTER, buckets: int = LETTER_PAIR_BUCKETS
) -> DataFrame:
    """Append ``tf``, the hashed counts of pairs of neighbouring ``pattern`` matches, and drop the text."""
    letters = RegexTokenizer(inputCol=text_col, outputCol="letters", pattern=pattern, gaps=False)
    pairs = NGram(n=2, inputCol="letters", outputCol="pairs")
    stages = PipelineModel([letters, pairs, features.hasher(buckets, "pairs", "tf")])
    return stages.transform(posts).drop(text_col, "letters", "pairs")


def fit_languages(train: DataFrame, label_col: str, trees: int = TREES, depth: int = DEPTH) -> LanguageModel:
    """Number the labels of ``train``, a written table with ``tf``, and learn weights and a forest for them."""
    index = CategoryIndexer(inputCol=label_col, outputCol="class").fit(train)
    classes = {"ml_attr": {"type": "nominal", "num_vals": max(2, index.num_categories)}}
    numbered = index.transform(train).withMetadata("class", classes)
    forest = training.forest_estimator(trees, depth, label_col="class")
    stages = Pipeline(stages=[features.idf_estimator("tf", "features"), forest]).fit(numbered.select("class", "tf"))
    return LanguageModel(stages, index.labels_table())


def train_all_languages_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learn one class for every language label of the feed and report held-out posts per language.

    Labels count as they are, case and white space included. Returns ``lang, n_test, n_predicted, n_right``
    for each language of the test posts. Without training posts nothing is predicted.
    """
    posts = parsed_lines(spark, folder, languages=None).where("lang is not null").select("line_id", "lang", "tweet")
    counted = materialize(letter_pair_counts(training.keyed_split(posts), "tweet"), "language-examples")
    train, test = (counted.where(F.col("split") == side) for side in ("train", "test"))
    if train.isEmpty():
        predicted = test.withColumn("predicted", F.lit(None).cast("string"))
    else:
        predicted = fit_languages(train, "lang").predict(test)
    pairs = materialize(predicted.groupBy("lang", "predicted").agg(F.count(F.lit(1)).alias("n")), "language-pairs")
    right = F.when(F.col("lang") == F.col("predicted"), F.col("n")).otherwise(0)
    found = pairs.groupBy("lang").agg(F.sum("n").alias("n_test"), F.sum(right).alias("n_right"))
    guesses = pairs.groupBy(F.col("predicted").alias("lang")).agg(F.sum("n").alias("n_predicted"))
    n_predicted = F.coalesce("n_predicted", F.lit(0)).cast("long").alias("n_predicted")
    return found.join(guesses, "lang", "left").select("lang", "n_test", n_predicted, "n_right")


def tidy_label(lang: Column) -> Column:
    """``lang`` without white space at its ends and with A to Z in lower case; null when nothing is left."""
    bare = F.regexp_replace(lang, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.nullif(F.translate(bare, upper, upper.lower()), F.lit(""))


def complete_language_labels(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Give every post with text a language: its tidied label, or where it has none the predicted one.

    The forest learns from the keyed training rows among the labelled posts; without any, ``predicted`` is null.
    Writes and returns ``line_id, label, predicted, language``.
    """
    posts = parsed_lines(spark, folder, languages=None).select("line_id", tidy_label(F.col("lang")).alias("label"), "tweet")
    counted = materialize(letter_pair_counts(training.keyed_split(posts), "tweet"), "language-examples")
    train = counted.where("split = 'train' and label is not null")
    if train.isEmpty():
        predicted = counted.withColumn("predicted", F.lit(None).cast("string"))
    else:
        predicted = fit_languages(train, "label").predict(counted)
    completed = predicted.select("line_id", "label", "predicted", F.coalesce("label", "predicted").alias("language"))
    return write_table(completed, output or fresh_folder(spark, "completed-languages"))
