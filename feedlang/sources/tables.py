"""Readers for the landed tables, each with a declared schema.

A *table folder* holds one Parquet file or folder per table, named ``<table>.parquet``. Declaring the
schema avoids an inference pass and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlang import schemas
from feedlang.operators.records import require_string


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """Read table ``name`` of ``folder`` with the given schema."""
    return spark.read.schema(schema).parquet(table_path(folder, name))


def landed_lines(spark: SparkSession, folder: str, text_column: str = "value") -> DataFrame:
    """Landed feed lines: line_id, delivery_file, arrived_at, partition_key, value.

    A declared schema reads a missing column as nulls, so the table's own schema is checked first: without
    a string column ``text_column``, the one that the job works on, this fails before any row is read.
    """
    require_string(spark.read.parquet(table_path(folder, "tweet_lines")), text_column)
    return read_table(spark, folder, "tweet_lines", schemas.LANDED_LINES)


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery manifest, one row per listing of a file."""
    return read_table(spark, folder, "feed_files", schemas.FEED_FILES)


def delivery_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """The sender's receipts, one row per file sent."""
    return read_table(spark, folder, "delivery_receipts", schemas.DELIVERY_RECEIPTS)


def language_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-checked languages, one row per checked line."""
    return read_table(spark, folder, "language_checks", schemas.LANGUAGE_CHECKS)


def lang_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Language codes and their names."""
    return read_table(spark, folder, "lang_codes", schemas.LANG_CODES)
