"""Splits, the language-classifier pipeline, and summaries of a fitted forest.

Splits are columns, not separate DataFrames: every row gets ``split`` in one narrow pass, so the
training and test sides can never overlap or lose a row. The keyed split hashes a key column with
MD5 and therefore gives the same sides on any cluster layout and in every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from feedlang.functions.vectors import vector_element
from feedlang.operators.features import (
    ASCII_WORD_SEPARATOR,
    DEFAULT_BUCKETS,
    hasher,
    idf_estimator,
    tokenizer,
)

DEFAULT_TREES = 10
DEFAULT_DEPTH = 5
DEFAULT_SEED = 42
TASK_BYTES = 128 << 20
"""Binned features that a task keeps while a forest grows."""

TREE_SCHEMA = StructType(
    [
        StructField("tree_id", IntegerType()),
        StructField("depth", IntegerType()),
        StructField("num_nodes", IntegerType()),
    ]
)
IMPORTANCE_SCHEMA = StructType([StructField("bucket", IntegerType()), StructField("importance", DoubleType())])


def key_hash(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """First 8 hex digits of MD5('<seed>:<key>') read as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_split(
    df: DataFrame, key_col: str = "line_id", train_percent: int = 70, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append ``split``: 'train' when key_hash(key) mod 100 < ``train_percent``, else 'test'."""
    h = key_hash(F.col(key_col), seed)
    return df.withColumn(
        "split", F.when(F.pmod(h, F.lit(100)) < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))
    )


def keyed_folds(df: DataFrame, key_col: str = "line_id", folds: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Append ``fold`` in 0..folds-1 from the key's MD5 hash; equal keys share a fold."""
    return df.withColumn("fold", F.pmod(key_hash(F.col(key_col), seed), F.lit(folds)).cast("int"))


def random_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int | None = None) -> DataFrame:
    """Append ``split``: each row independently 'train' with probability w0 / (w0 + w1), else 'test'."""
    train_share = weights[0] / float(sum(weights))
    draw = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn("split", F.when(draw < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")))


def forest_estimator(
    num_trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
    label_col: str = "label",
    features_col: str = "features",
) -> RandomForestClassifier:
    """Random forest with Gini impurity, bootstrap samples, at most 32 bins and about sqrt(features)
    candidate features per split; ``seed`` makes it repeatable for a given partitioning."""
    return RandomForestClassifier(
        labelCol=label_col,
        featuresCol=features_col,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=32,
        impurity="gini",
        featureSubsetStrategy="auto",
        subsamplingRate=1.0,
        bootstrap=True,
        seed=seed,
    )


def spread_examples(examples: DataFrame, num_features: int, num_trees: int) -> DataFrame:
    """``examples`` dealt evenly to as many tasks as a forest of ``num_trees`` needs to grow on them.

    While it grows, each row is kept with four bytes for every feature, also those that are 0, and for every tree.
    A few files of sparse vectors can thus become many times their size. Examples that fit one task stay as they are.
    """
    needed = -(-examples.count() * 4 * (num_features + num_trees) // TASK_BYTES)
    return examples.repartition(max(needed, examples.rdd.getNumPartitions())) if needed > 1 else examples


def language_pipeline(
    num_buckets: int = DEFAULT_BUCKETS,
    num_trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
    pattern: str = ASCII_WORD_SEPARATOR,
    text_col: str = "text",
    label_col: str = "label",
) -> Pipeline:
    """Tokens -> hashed term counts -> IDF -> random forest, predicting 1 for Spanish."""
    forest = forest_estimator(num_trees, max_depth, seed, label_col)
    return Pipeline(
        stages=[
            tokenizer(text_col, "tokens", pattern),
            hasher(num_buckets, "tokens", "tf"),
            idf_estimator("tf", "features"),
            forest,
        ]
    )


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    return [s for s in model.stages if isinstance(s, RandomForestClassificationModel)][0]


def tree_shapes(spark, forest: RandomForestClassificationModel) -> DataFrame:
    """``tree_id, depth, num_nodes`` per tree (the forest is already on the driver)."""
    rows = [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(forest.trees)]
    return spark.createDataFrame(rows, TREE_SCHEMA)


def bucket_importance(spark, forest: RandomForestClassificationModel) -> DataFrame:
    """``bucket, importance``: the forest's normalised impurity-decrease importance per feature."""
    values = forest.featureImportances.toArray()
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], IMPORTANCE_SCHEMA)


def class_probabilities(scored: DataFrame) -> DataFrame:
    """Append ``prob_en`` and ``prob_es`` read from the model's ``probability`` vector.

    A model that was trained on English alone has no second class; its ``prob_es`` is 0.
    """
    return scored.withColumn("prob_en", vector_element(F.col("probability"), 0)).withColumn(
        "prob_es", F.coalesce(vector_element(F.col("probability"), 1), F.lit(0.0))
    )
