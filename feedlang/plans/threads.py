"""Reply threads: the post that each conversation started from, and how far down it a post is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.operators import records
from feedlang.sources.tables import landed_lines
from feedlang.storage import fresh_folder, materialize, write_table


def thread_starts(posts: DataFrame) -> DataFrame:
    """``id_str, root_id, depth`` of each post in ``posts``, a written table (id_str, answers) with unique ids.

    ``root_id`` is reached by stepping from a post to the one it answers, ``depth`` times, until a post answers
    nothing or is missing from ``posts``. Both are null if the steps run into a circle.

    Each round every open post takes over the steps of the post it has reached, so the steps double and a thread
    of a million replies takes 20 rounds. Only posts with replies take part; the others follow in one last join.
    """
    replies = posts.where("answers is not null")
    answered = posts.join(replies.select(F.col("answers").alias("id_str")).distinct(), "id_str", "left_semi")
    answered = materialize(_first_steps(answered), "answered-posts")
    settled, still_open = answered.where("settled"), answered.where("not settled")
    while not still_open.isEmpty():
        moved = materialize(_follow(still_open, settled.union(still_open)), "thread-steps")
        # The open post nearest to its root always arrives, so if none does, the rest go round in circles.
        if moved.where("settled").isEmpty():
            break
        settled, still_open = settled.union(moved.where("settled")), moved.where("not settled")
    lost = still_open.withColumns({"root_id": F.lit(None).cast("string"), "depth": F.lit(None).cast("long")})
    ends = _follow(_first_steps(replies), settled.union(lost))
    return _first_steps(posts.where("answers is null")).union(ends).select("id_str", "root_id", F.col("depth").cast("int"))


def _first_steps(posts: DataFrame) -> DataFrame:
    replies = F.col("answers").isNotNull()
    return posts.select(
        "id_str",
        F.coalesce("answers", "id_str").alias("root_id"),
        replies.cast("long").alias("depth"),
        (~replies).alias("settled"),
    )


def _follow(walking: DataFrame, reached: DataFrame) -> DataFrame:
    """Add to each walking post the steps of the post it has reached; without such a post it has arrived."""
    there = reached.select(
        F.col("id_str").alias("root_id"),
        F.struct(F.col("root_id").alias("root_id"), F.col("depth").alias("depth"), F.col("settled").alias("settled")).alias("next"),
    )
    missing = F.col("next").isNull()
    return walking.drop("settled").join(there, "root_id", "left").select(
        "id_str",
        F.when(missing, F.col("root_id")).otherwise(F.col("next.root_id")).alias("root_id"),
        F.when(missing, F.col("depth")).otherwise(F.col("depth") + F.col("next.depth")).alias("depth"),
        F.when(missing, F.lit(True)).otherwise(F.col("next.settled")).alias("settled"),
    )


def link_reply_threads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Link every post to the start of its reply thread, to read replies in context and keep threads together.

    A post is any record with an ``id_str``, whatever its text or language. If it landed on several lines, the
    lowest ``line_id`` tells what it answers. Writes and returns ``id_str, root_id, depth``; a root that never
    landed still holds its replies together.
    """
    fields = {"id_str": "id_str", "in_reply_to_status_id_str": "answers"}
    posts = records.extract_fields(landed_lines(spark, folder).select("line_id", "value"), fields)
    first = posts.where("id_str is not null").groupBy("id_str").agg(F.min(F.struct("line_id", "answers")).alias("first"))
    posts = materialize(first.select("id_str", "first.answers"), "reply-links")
    return write_table(thread_starts(posts), output or fresh_folder(spark, "reply-threads"))
