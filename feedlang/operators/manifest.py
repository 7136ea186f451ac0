"""The delivery manifest: each file's latest state, and reconciliation with the landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTING_FIELDS = ("stream_name", "shard_id", "opened_at", "closed_at", "line_count", "byte_count", "status", "listed_at")


def latest_listing(files: DataFrame) -> DataFrame:
    """One row per delivery file holding its listing with the greatest ``listed_at``.

    ``max_by`` is an ordinary aggregate, so a file listed many times is combined map-side; listings
    tied on ``listed_at`` are exact repeats, so which one wins does not matter.
    """
    latest = F.max_by(F.struct(*LISTING_FIELDS), F.col("listed_at"))
    return files.groupBy("delivery_file").agg(latest.alias("__l")).select("delivery_file", "__l.*")


def ready_files(files: DataFrame) -> DataFrame:
    """Delivery files whose latest listing says 'closed', with the time of that listing."""
    latest = files.groupBy("delivery_file").agg(
        F.max_by("status", "listed_at").alias("status"), F.max("listed_at").alias("listed_at")
    )
    return latest.filter(F.col("status") == F.lit("closed")).select("delivery_file", "listed_at")


def reconcile(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivery file in either table: landed rows, distinct lines, latest status and declared count.

    ``matches`` is true when the declared count equals the distinct landed lines, false when it
    differs, and null when nothing was declared.
    """
    landed = lines.groupBy("delivery_file").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_distinct("line_id").alias("distinct_lines")
    )
    listed = latest_listing(files).select("delivery_file", "status", F.col("line_count").alias("declared_lines"))
    joined = landed.join(listed, "delivery_file", "full_outer")
    distinct_lines = F.coalesce("distinct_lines", F.lit(0)).cast("long")
    return joined.select(
        "delivery_file",
        F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
        distinct_lines.alias("distinct_lines"),
        "status",
        F.col("declared_lines").cast("long"),
        F.when(F.col("declared_lines").isNotNull(), F.col("declared_lines") == distinct_lines).alias("matches"),
    )


def compare_bytes(lines: DataFrame, files: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per delivery file in any of the tables: bytes sent and landed, and whether bytes or lines are missing.

    A landed line counts once, however often it landed, with its UTF-8 bytes and a line feed. Lengths are
    taken before the shuffle, which carries three short columns. ``truncated`` is null without a receipt,
    and ``matches`` as ``reconcile`` defines it.
    """
    size = F.coalesce(F.octet_length("value"), F.lit(0)) + 1
    once = lines.groupBy("delivery_file", "line_id").agg(F.max(size).alias("size"))
    landed = once.groupBy("delivery_file").agg(F.sum("size").alias("landed"), F.count(F.lit(1)).alias("distinct_lines"))
    listed = latest_listing(files).select("delivery_file", "line_count")
    joined = landed.join(listed, "delivery_file", "full_outer").join(receipts, "delivery_file", "full_outer")
    landed_bytes = F.coalesce("landed", F.lit(0))
    return joined.select(
        "delivery_file",
        "sent_bytes",
        landed_bytes.alias("landed_bytes"),
        (landed_bytes < F.col("sent_bytes")).alias("truncated"),
        (F.col("line_count") == F.coalesce("distinct_lines", F.lit(0))).alias("matches"),
    )
