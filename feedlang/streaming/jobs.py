"""Structured Streaming jobs over landed lines: parse, count per hour, score, index, quarantine.

Every job reads landed-line Parquet files from a folder as a file stream with a declared schema,
records its progress in a checkpoint folder, and writes through a sink that commits each
micro-batch exactly once. Stopping a job at any point and starting it again with the same checkpoint
therefore neither loses nor repeats a row. ``run_available`` processes everything that has landed
and stops, which suits scheduled runs; the same query definitions also run continuously.

Hourly counts need no streaming state: each batch appends its own counts to a folder, and
``final_window_counts`` adds up the batches. A post counts however late it arrives, and one with a
wrong date in the future cannot push others out. A replayed batch holds the same files and so appends
the same counts again; one copy of them is used, and nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from feedlang.functions.time import epoch_millis_text, utc_hour
from feedlang.operators import records
from feedlang.operators.indexer import CategoryIndexModel
from feedlang.operators.training import class_probabilities
from feedlang.schemas import LANDED_LINES
from feedlang.storage import fresh_folder, read_if_written


def landed_line_stream(
    spark: SparkSession, path: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
):
    """Landed lines arriving as Parquet files under ``path`` (a folder or a path glob).

    ``file_glob`` keeps only files whose names match it.
    """
    reader = spark.readStream.schema(LANDED_LINES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(writer: DataStreamWriter) -> None:
    """Process every file that has landed, in as many micro-batches as needed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_to_table(
    stream: DataFrame, output: str, checkpoint: str, partition_by: tuple[str, ...] = ()
) -> DataStreamWriter:
    """An exactly-once Parquet sink: committed files are listed in the sink's own log."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def parsed_stream(lines: DataFrame) -> DataFrame:
    """The batch parse applied to a stream; stateless, so every row is handled once."""
    return records.parse_records(lines)


def routed_stream(lines: DataFrame) -> DataFrame:
    """Every line tagged with its ``outcome`` (quarantine or parsed), from one parse per line."""
    return records.route_lines(lines)


def posting_hours(lines: DataFrame) -> DataFrame:
    """``window_start, lang``: the UTC hour of posting (``timestamp_ms``) of each parsed post that has one."""
    fields = {"text": "tweet", "lang": "lang", "timestamp_ms": "timestamp_ms"}
    extracted = records.extract_fields(lines, fields)
    kept = records.keep_languages(records.keep_text_present(extracted))
    millis = epoch_millis_text(F.col("timestamp_ms"))
    # Times beyond the year 9999 don't fit a timestamp and would stop the stream for good.
    millis = F.when(millis < 253_402_300_800_000, millis)
    hours = kept.select(utc_hour(F.timestamp_millis(millis)).alias("window_start"), "lang")
    return hours.filter(F.col("window_start").isNotNull())


def window_counts_sink(hours: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Count each batch's posts per hour and language; batch ``b`` appends to ``output/batch_id=b``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("window_start", "lang").agg(F.count(F.lit(1)).alias("n_rows"))
        counts.write.mode("append").parquet(f"{output}/batch_id={batch_id}")

    return hours.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)


BATCH_COUNTS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("lang", StringType()),
        StructField("n_rows", LongType()),
        StructField("batch_id", LongType()),
    ]
)


def final_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """Posts per hour and language over all batches written by ``window_counts_sink``."""
    counts = read_if_written(spark, output, BATCH_COUNTS)
    batches = counts.groupBy("window_start", "lang", "batch_id").agg(F.max("n_rows").alias("n_rows"))
    return batches.groupBy("window_start", "lang").agg(F.sum("n_rows").alias("n_rows"))


def scored_stream(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Parsed posts scored by a fitted language model: ``line_id, lang, prob_es, prediction``."""
    parsed = parsed_stream(lines).select("line_id", "lang", F.col("tweet").alias("text"))
    scored = class_probabilities(model.transform(parsed))
    return scored.select("line_id", "lang", "prob_es", "prediction")


def indexed_stream(lines: DataFrame, index: CategoryIndexModel) -> DataFrame:
    """Parsed posts with ``category_index`` from a fitted index (a stream-static join)."""
    indexed = index.copy({index.outputCol: "category_index"}).transform(parsed_stream(lines))
    return indexed.select("line_id", "lang", "category_index")


def run_append_job(
    spark: SparkSession,
    source: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    output: str | None,
    checkpoint: str | None,
    purpose: str,
) -> DataFrame:
    """Run ``build(source)`` into an append-only table until all landed files are processed."""
    out = output or fresh_folder(spark, purpose)
    ck = checkpoint or fresh_folder(spark, f"{purpose}-checkpoint")
    built = build(source)
    run_available(append_to_table(built, out, ck))
    return spark.read.schema(built.schema).parquet(out)
