"""Exact duplicates of texts, found with an index of digests that outlives the job.

The index is a table in a folder, with one row for each different text. It is bucketed and sorted by digest, so
new documents are held against it by a merge of sorted buckets that leaves the index where it is. Only texts
that the index lacks are appended.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.storage import fresh_folder, materialize

BUCKETS = 64
BATCHES = 2
"""Batches in which a whole table is given to a new index, so that no more than one is compared at once."""
HOT_SHARE = 1000
"""A text with more than one in so many of all rows is joined by broadcast; there are fewer such texts."""


def text_digest(text: Column) -> Column:
    """SHA-256 of ``text`` with each run of ASCII white space as one space; a null text counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def open_index(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> str:
    """Name of the table that stands for the index in ``folder``, which is begun where there is none.

    ``buckets`` must stay the same for a folder.
    """
    name = f"text_index_{md5(folder.encode()).hexdigest()}"
    spark.sql(
        f"create table if not exists {name} (digest binary, first_id bigint) using parquet "
        f"clustered by (digest) sorted by (digest) into {buckets} buckets location '{folder}'"
    )
    return name


def add_texts(digests: DataFrame, index: str, buckets: int = BUCKETS) -> None:
    """Append the texts that ``index`` lacks, each with the smallest ``doc_id`` that has it in ``digests``.

    A batch that is given again, after a job that didn't end, changes nothing.
    """
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    known = digests.sparkSession.table(index)
    new = firsts.join(known.hint("merge"), "digest", "left_anti")
    new.write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index)


def find_copies(digests: DataFrame, index: str) -> DataFrame:
    """``doc_id``, ``digest``, ``keep_id`` and ``group_size`` of all rows of ``digests``, which ``index`` has seen.

    ``keep_id`` is the document that the text came with first, and ``group_size`` counts the rows with the text.
    """
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = sizes.join(digests.sparkSession.table(index).withColumnRenamed("first_id", "keep_id").hint("merge"), "digest")
    groups = materialize(groups, "text-groups")
    hot = F.broadcast(groups.where(F.col("group_size") * HOT_SHARE > digests.count()))
    rest = digests.join(hot, "digest", "left_anti").join(groups, "digest")
    return digests.join(hot, "digest").unionByName(rest)


def unique_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the one that stays of all with its text, the one with the smallest id.

    Texts are the same if they differ in white space alone. The documents are given to a new index in batches of
    rising ids. Rows that share both text and id all stay. A null id counts as none, so that its row stays only
    where all ids of its text are null.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    digests = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    folder = fresh_folder(spark, "text-index")
    index = open_index(spark, folder)
    shares = [batch / BATCHES for batch in range(1, BATCHES)]
    ends = digests.agg(F.percentile_approx("doc_id", shares)).first()[0] or []
    batch = F.coalesce(sum(((F.col("doc_id") > end).cast("int") for end in ends), F.lit(0)), F.lit(0))
    for number in range(BATCHES):
        add_texts(digests.where(batch == number), index)
    return find_copies(digests, index).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
