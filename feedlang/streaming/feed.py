"""Streaming jobs over a table folder whose landed lines arrive in ``tweet_lines.parquet``.

``tweet_lines.parquet`` may be a single file or a folder of part files that keeps growing; the
stream reads it through the path glob ``tweet_lines.parque[t]``, which matches either layout and no other name.
Each function runs its stream until every landed file is processed and returns the output table.
Passing the same ``output`` and ``checkpoint`` again resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlang.operators.indexer import CategoryIndexer, CategoryIndexModel
from feedlang.plans.classification import saved_language_model
from feedlang.operators import records
from feedlang.plans.parsing import parsed_lines, routed_table
from feedlang.storage import fresh_folder, is_written
from feedlang.streaming import jobs

LINES_GLOB = "tweet_lines.parque[t]"


def _lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return jobs.landed_line_stream(spark, f"{folder.rstrip('/')}/{LINES_GLOB}", None, max_files_per_trigger)


def stream_parse_tweets(spark: SparkSession, folder: str, output=None, checkpoint=None) -> DataFrame:
    """Parse landed lines as they arrive and append the kept posts; same rows as the batch parse."""
    return jobs.run_append_job(spark, _lines(spark, folder), jobs.parsed_stream, output, checkpoint, "stream-parsed")


def stream_quarantine_malformed(spark: SparkSession, folder: str, output=None, checkpoint=None) -> DataFrame:
    """Divert malformed landed lines to a quarantine table as they arrive; well-formed posts go on to
    the parsed side of the same output (``outcome=parsed``). Returns the quarantine table."""
    out = output or fresh_folder(spark, "stream-routed")
    ck = checkpoint or fresh_folder(spark, "stream-routed-checkpoint")
    routed = jobs.routed_stream(_lines(spark, folder))
    jobs.run_available(jobs.append_to_table(routed, out, ck, partition_by=("outcome",)))
    quarantined = routed_table(spark, out, records.QUARANTINED)
    return quarantined.select("line_id", "delivery_file", "value")


def stream_hourly_language_counts(spark: SparkSession, folder: str, output=None, checkpoint=None) -> DataFrame:
    """``window_start, lang, n_rows``: parsed posts per hour of posting time, late rows included."""
    out = output or fresh_folder(spark, "stream-hourly")
    ck = checkpoint or fresh_folder(spark, "stream-hourly-checkpoint")
    jobs.run_available(jobs.window_counts_sink(jobs.posting_hours(_lines(spark, folder)), out, ck))
    return jobs.final_window_counts(spark, out)


def _model_folder(spark: SparkSession, path: str | None, checkpoint: str | None, purpose: str) -> str:
    """Where a stream's model is kept: in the folder given, else beside the checkpoint, so restarts find it."""
    return path or (f"{checkpoint.rstrip('/')}-{purpose}" if checkpoint else fresh_folder(spark, purpose))


def stream_score_languages(
    spark: SparkSession, folder: str, output=None, checkpoint=None, model_path: str | None = None
) -> DataFrame:
    """Score the stream with the saved language model, which is fitted first if there is none yet.

    The model lies at ``model_path``, by default beside the checkpoint, and stays the same across restarts.
    """
    fixed = saved_language_model(spark, folder, _model_folder(spark, model_path, checkpoint, "language-model"))
    return jobs.run_append_job(
        spark, _lines(spark, folder), lambda s: jobs.scored_stream(s, fixed), output, checkpoint, "stream-scored"
    )


def stream_index_languages(
    spark: SparkSession, folder: str, output=None, checkpoint=None, model_path: str | None = None
) -> DataFrame:
    """Number the stream's languages by the saved index, which is fitted over the parsed table if there is none yet.

    The index lies at ``model_path``, by default beside the checkpoint, and stays the same across restarts.
    """
    path = _model_folder(spark, model_path, checkpoint, "language-index")
    if not is_written(spark, path):
        langs = parsed_lines(spark, folder).select("lang")
        CategoryIndexer(inputCol="lang", outputCol="category_index").fit(langs).write().save(path)
    fixed = CategoryIndexModel.load(path)
    return jobs.run_append_job(
        spark, _lines(spark, folder), lambda s: jobs.indexed_stream(s, fixed), output, checkpoint, "stream-indexed"
    )
