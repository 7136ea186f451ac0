"""Declared schemas of the landed tables, so no job depends on schema inference."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per landed feed line; ``value`` is the raw line exactly as received.
LANDED_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("delivery_file", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("partition_key", StringType()),
        StructField("value", StringType()),
    ]
)

# One row per listing of a delivery file in the collector's manifest.
FEED_FILES = StructType(
    [
        StructField("delivery_file", StringType()),
        StructField("stream_name", StringType()),
        StructField("shard_id", IntegerType()),
        StructField("opened_at", TimestampType()),
        StructField("closed_at", TimestampType()),
        StructField("line_count", LongType()),
        StructField("byte_count", LongType()),
        StructField("status", StringType()),
        StructField("listed_at", TimestampType()),
    ]
)

# The sender's receipt for each delivery file it sent.
DELIVERY_RECEIPTS = StructType([StructField("delivery_file", StringType()), StructField("sent_bytes", LongType())])

# Languages that people read in some of the posts.
LANGUAGE_CHECKS = StructType([StructField("line_id", LongType()), StructField("checked_lang", StringType())])

# Language codes the feed uses, with their English names.
LANG_CODES = StructType(
    [
        StructField("code", StringType()),
        StructField("name", StringType()),
        StructField("script", StringType()),
        StructField("rtl", BooleanType()),
    ]
)

# A raw text line, as read from newline-delimited files.
TEXT_LINE = StructType([StructField("value", StringType())])
