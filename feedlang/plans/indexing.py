"""Category-index jobs: learn numberings of languages and authors, apply them, save and reload them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.functions.time import utc_instant
from feedlang.operators import records
from feedlang.operators.indexer import CategoryIndexer, CategoryIndexModel
from feedlang.plans.parsing import parsed_lines
from feedlang.sources.tables import landed_lines
from feedlang.storage import fresh_folder, is_written, materialize

# Rows that arrive before this instant train the saved language index; later rows are indexed with it.
DEFAULT_INDEX_CUTOFF = "2026-03-15T00:00:00Z"


def fit_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """``label, label_index``: the numbering of the parsed posts' distinct languages."""
    langs = parsed_lines(spark, folder).select("lang")
    model = CategoryIndexer(inputCol="lang", outputCol="category_index").fit(langs)
    return model.labels_table().select("label", "label_index")


def apply_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, lang, lang_index`` for every landed line, indexed over all lines' languages."""
    extracted = records.extract_fields(landed_lines(spark, folder), {"lang": "lang"})
    langs = materialize(extracted.select("line_id", "lang"), "line-langs")
    model = CategoryIndexer(inputCol="lang", outputCol="lang_index").fit(langs)
    return model.transform(langs)


def index_all_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``label, label_index, n_rows`` over posts with text in any language, null and variants included."""
    parsed = records.parse_records(landed_lines(spark, folder), languages=None)
    langs = parsed.select("lang")
    model = CategoryIndexer(inputCol="lang", outputCol="lang_index").fit(langs)
    return model.labels_table()


def index_author_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, partition_key, author_index``: a large, skewed vocabulary of author keys.

    The vocabulary never passes through the driver, and the heaviest authors are spread over many
    tasks when the index is applied with a shuffle.
    """
    lines = landed_lines(spark, folder, "partition_key").select("line_id", "partition_key")
    model = CategoryIndexer(inputCol="partition_key", outputCol="author_index").fit(lines)
    return model.transform(lines)


def reapply_saved_language_index(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_INDEX_CUTOFF, model_path: str | None = None
) -> DataFrame:
    """Learn the language index on posts that arrived before ``cutoff`` (UTC), save it, reload it and
    index the posts that arrived at or after it. A later language never seen before fails the job.

    An index that is already at ``model_path`` is used as it is."""
    # Read twice (fit, then apply), so the three columns needed are written once.
    parsed = materialize(parsed_lines(spark, folder).select("line_id", "lang", "arrived_at"), "dated-langs")
    instant = utc_instant(cutoff)
    early = parsed.filter(F.col("arrived_at") < instant)
    later = parsed.filter(F.col("arrived_at") >= instant)
    path = model_path or fresh_folder(spark, "language-index")
    if not is_written(spark, path):
        CategoryIndexer(inputCol="lang", outputCol="category_index").fit(early).write().save(path)
    reloaded = CategoryIndexModel.load(path)
    return reloaded.transform(later).select("line_id", "lang", "category_index")
