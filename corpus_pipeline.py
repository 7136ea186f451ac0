"""Turns raw documents into a clean training corpus, stage by stage.

Each stage takes the documents that the one before it kept. The last one adds the documents' piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlang.llm import decontamination, merge_dropout, quality, repeated_text, similarity_join
from feedlang.storage import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality network, trained on the labelled ones, takes for bad."""
    return quality.drop_bad_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    return similarity_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds."""
    return repeated_text.drop_repeated_passages(docs)


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's piece ids, and whether they decode to it."""
    return merge_dropout.encode_texts(docs, merge_dropout.read_model())


STAGES = [
    ("good texts", keep_good_texts),
    ("one copy of each", keep_one_copy),
    ("no repeated passages", cut_repeated_passages),
    ("no benchmark passages", leave_out_benchmarks),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
