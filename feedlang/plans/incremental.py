"""Parse delivery files once each as the manifest shows them closed, resuming safely after a stop.

State lives in one folder:

- ``runs/run_id=<n>/``: the parsed rows written by run ``n``;
- ``log/``: one row per (delivery_file, run_id) committed, appended after the run's rows are written.

A file counts as processed only once its log row exists, and the current rows of a file are those
of the latest run that logged it. A run stopped after writing its rows but before logging them leaves
rows that no reader sees; the next run processes those files again under a new run id. So no stop
loses or doubles a row, and processing a file again replaces its earlier rows. Run ids grow with
time and are never reused, so no run writes into, or deletes, another run's folder.

The manifest and the log are small next to the lines (one row per file), and lines are selected with
a semi join on ``delivery_file``, so each run reads only the lines of the files it processes once
Parquet statistics or a layout by file prune the scan.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from feedlang.operators.manifest import ready_files
from feedlang.operators.records import parse_records
from feedlang.schemas import LANDED_LINES
from feedlang.sources.tables import feed_files, landed_lines
from feedlang.storage import fresh_folder, read_if_written

# Most delivery files in one run whose names are broadcast to the line scan.
MAX_BROADCAST_FILES = 1_000_000

# Most delivery files in one run whose names are pushed into the line scan as a filter.
MAX_PUSHED_FILES = 1000

LOG_SCHEMA = StructType(
    [
        StructField("delivery_file", StringType()),
        StructField("listed_at", TimestampType()),
        StructField("run_id", LongType()),
    ]
)
PARSED_RUN_SCHEMA = StructType(
    list(LANDED_LINES.fields)
    + [StructField("tweet", StringType()), StructField("lang", StringType()), StructField("run_id", LongType())]
)


def committed_log(spark: SparkSession, state: str) -> DataFrame:
    """The commit log; empty before the first run."""
    return read_if_written(spark, f"{state}/log", LOG_SCHEMA)


def lines_of_files(lines: DataFrame, names: DataFrame, count: int) -> DataFrame:
    """The ``lines`` of the delivery files in ``names``, which has ``count`` rows.

    A short list is a filter in the scan, which then skips row groups without these files. A longer one is
    broadcast only under a counted bound; above it the semi join shuffles and adaptive execution splits a file
    that holds a large share of the lines.
    """
    if count <= MAX_PUSHED_FILES:
        return lines.where(F.col("delivery_file").isin([row["delivery_file"] for row in names.collect()]))
    names = F.broadcast(names) if count <= MAX_BROADCAST_FILES else names
    return lines.join(names, "delivery_file", "left_semi").select(lines.columns)


def run_once(
    spark: SparkSession, folder: str, state: str, listed_before: str | None = None, commit: bool = True
) -> int:
    """Parse the ready files not yet committed and commit them; returns the number of files done.

    A committed file that a later listing closes again is parsed again, and its new rows replace the old.
    ``listed_before`` limits the manifest to listings taken before that instant (ISO-8601 with an
    offset), which replays the manifest as it stood at that time. With ``commit=False`` the rows are
    written but not logged, as a run that stops before its commit would leave them.
    """
    files = feed_files(spark, folder)
    if listed_before:
        files = files.filter(F.col("listed_at") < F.lit(listed_before).cast("timestamp"))
    log = committed_log(spark, state)
    done = log.groupBy("delivery_file").agg(F.max("listed_at").alias("done_at"))
    todo = ready_files(files).join(done, "delivery_file", "left")
    todo = todo.filter(F.col("done_at").isNull() | (F.col("listed_at") > F.col("done_at")))
    run_id = max(log.agg(F.max("run_id")).first()[0] or 0, int(time.time() * 1000)) + 1
    # The files of this run are written as a table first: the run works from a fixed list even if
    # the manifest changes meanwhile, and the list never passes through the driver. Spark broadcasts
    # it to the line scan only when it is small enough.
    pending_path = f"{state}/pending/run_id={run_id}"
    todo.select("delivery_file", "listed_at").write.parquet(pending_path)
    pending = spark.read.schema("delivery_file STRING, listed_at TIMESTAMP").parquet(pending_path)
    n_files = pending.count()
    if n_files == 0:
        return 0
    parse_records(lines_of_files(landed_lines(spark, folder), pending.select("delivery_file"), n_files)).write.parquet(f"{state}/runs/run_id={run_id}")
    if commit:
        pending.withColumn("run_id", F.lit(run_id).cast("long")).write.mode("append").parquet(f"{state}/log")
    return n_files


def current_rows(spark: SparkSession, state: str) -> DataFrame:
    """The parsed rows of every committed file, from the latest run that committed it."""
    latest = committed_log(spark, state).groupBy("delivery_file").agg(F.max("run_id").alias("run_id"))
    rows = read_if_written(spark, f"{state}/runs", PARSED_RUN_SCHEMA)
    kept = rows.join(latest, ["delivery_file", "run_id"], "left_semi")
    return kept.select("line_id", "delivery_file", "arrived_at", "partition_key", "value", "tweet", "lang")


def resume_parse_by_file(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Run once over the full manifest and return the parsed rows of all ready files."""
    target = state or fresh_folder(spark, "file-runs")
    run_once(spark, folder, target)
    return current_rows(spark, target)
