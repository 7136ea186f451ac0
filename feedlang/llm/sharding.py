"""Shards for records by weighted rendezvous hashing.

A record's key gives every shard a score and the highest score wins. A shard's scores depend only on
the key, the shard's number and its weight, so adding a shard moves records only into the new shard, and
removing one moves only the records that it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlang.storage import materialize

SHARDS = 16
SLOT_BLOCK = 1 << 16
"""Rows of one written file that are numbered together."""


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that holds ``key``, with shares of the keys in proportion to ``weights``.

    A null key is a key like any other. Equal keys always share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("a shard needs a weight above zero")

    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(-float(weight))).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_within(df: DataFrame, group: str, slot: str) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each value of ``group``, in no particular order.

    The rows are written first. A row's place in its file then splits even the largest group, or a group
    of equal rows, into blocks of at most ``SLOT_BLOCK`` rows; a block's first slot is the number of rows
    in the blocks before it.
    """
    written = materialize(df, "shards").select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    blocks = written.withColumn("_block", F.floor(F.col("_row") / SLOT_BLOCK))
    order = Window.partitionBy(group).orderBy("_file", "_block")
    starts = (
        blocks.groupBy(group, "_file", "_block")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_start", F.sum("_rows").over(order) - F.col("_rows"))
        .drop("_rows")
    )
    within = Window.partitionBy(group, "_file", "_block").orderBy("_row")
    return (
        blocks.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, [group, "_file", "_block"])
        .withColumn(slot, F.col("_start") + F.col("_place"))
        .drop("_file", "_row", "_block", "_place", "_start")
    )


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], added: float = 1.0) -> DataFrame:
    """Add ``shard`` and ``grown_shard``: the shard with one more shard of weight ``added``."""
    return df.withColumns(
        {
            "shard": shard_of(F.col(key), weights),
            "grown_shard": shard_of(F.col(key), [*weights, added]),
        }
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put every document into one of 16 equal shards by its id, with a gapless slot in the shard.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` its checksum; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = number_within(assign_shards(rows, "doc_id", [1.0] * SHARDS), "shard", "slot")
    return sharded.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
