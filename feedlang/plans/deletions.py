"""Honour deletion notices: posts whose authors deleted them must leave the parsed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from feedlang.functions.time import utc_date
from feedlang.operators import records
from feedlang.schemas import LANDED_LINES
from feedlang.sources.tables import landed_lines
from feedlang.storage import fresh_folder

MARKED_POSTS = StructType(
    list(LANDED_LINES.fields)
    + [StructField("tweet", StringType()), StructField("lang", StringType()), StructField("deleted", BooleanType())]
)
REMOVALS = StructType([StructField("day", DateType()), StructField("n_removed", LongType())])


def deleted_post_ids(lines: DataFrame) -> DataFrame:
    """``id_str``: the ids that deletion notices name, each once."""
    notices = records.extract_fields(lines.select("value"), {("delete", "status", "id_str"): "id_str"})
    return notices.filter(F.col("id_str").isNotNull()).select("id_str").distinct()


def mark_deleted(posts: DataFrame, deleted: DataFrame) -> DataFrame:
    """Append ``deleted``: whether the post's ``id_str`` is in ``deleted``. Posts without an id never are.

    Only posts with an id are joined, so those without one don't gather in a single task.
    """
    named = posts.filter(F.col("id_str").isNotNull()).join(deleted.withColumn("deleted", F.lit(True)), "id_str", "left")
    named = named.select(*posts.columns, F.coalesce("deleted", F.lit(False)).alias("deleted"))
    return named.unionByName(posts.filter(F.col("id_str").isNull()).withColumn("deleted", F.lit(False)))


def apply_deletion_notices(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the parsed posts that no deletion notice in the feed names, and return them.

    A notice counts wherever it lands, before or after the post. Under ``output``, ``posts/`` holds the
    remaining posts as ``deleted=false``, and of each removed one only its arrival as ``deleted=true``, so
    nothing of its content is kept. ``removals/`` reports the removed rows per UTC date of arrival.
    """
    target = output or fresh_folder(spark, "posts-after-deletions")
    lines = landed_lines(spark, folder)
    extracted = records.extract_fields(lines, {"text": "tweet", "lang": "lang", "id_str": "id_str"})
    posts = records.keep_languages(records.keep_text_present(extracted))
    marked = mark_deleted(posts, deleted_post_ids(lines)).drop("id_str")
    content = [name for name in marked.columns if name not in ("arrived_at", "deleted")]
    marked = marked.withColumns({name: F.when(~F.col("deleted"), F.col(name)) for name in content})
    marked.write.partitionBy("deleted").parquet(f"{target}/posts")
    written = spark.read.schema(MARKED_POSTS).parquet(f"{target}/posts")
    removals = written.filter("deleted").groupBy(utc_date(F.col("arrived_at")).alias("day"))
    removals.agg(F.count(F.lit(1)).alias("n_removed")).write.parquet(f"{target}/removals")
    return written.filter("not deleted").drop("deleted")


def removals_by_day(spark: SparkSession, output: str) -> DataFrame:
    """``day, n_removed``: the report that ``apply_deletion_notices`` wrote under ``output``."""
    return spark.read.schema(REMOVALS).parquet(f"{output}/removals")
