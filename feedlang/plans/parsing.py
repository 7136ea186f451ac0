"""Parse jobs over a table folder: extract fields, filter, label, quarantine, deduplicate.

Each function takes the session and the folder holding ``tweet_lines.parquet`` and returns a
DataFrame. Jobs whose product is a table (``parse_tweets``, ``parse_and_index_languages``,
``malformed_line_quarantine``, ``dedupe_landed_lines``) write it under the shared folder and return
the written table; an ``output`` path can be given instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedlang.operators import records
from feedlang.operators.indexer import CategoryIndexer
from feedlang.schemas import LANDED_LINES
from feedlang.sources.tables import landed_lines
from feedlang.sources.text import scan_text
from feedlang.storage import fresh_folder, materialize, write_table

TOP_LEVEL_FIELDS = ("id_str", "created_at", "timestamp_ms", "source", "lang", "text")

ROUTED_SCHEMA = StructType(
    list(LANDED_LINES.fields)
    + [StructField("tweet", StringType()), StructField("lang", StringType()), StructField("outcome", StringType())]
)


def parsed_lines(spark: SparkSession, folder: str, languages=records.TARGET_LANGUAGES) -> DataFrame:
    """Landed lines with ``tweet`` and ``lang`` appended, keeping posts with text in ``languages``."""
    return records.parse_records(landed_lines(spark, folder), languages)


def parse_tweets(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The parse job: keep English and Spanish posts with text and write the parsed table."""
    target = output or fresh_folder(spark, "parsed")
    return write_table(parsed_lines(spark, folder), target)


def parse_text_files(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """The parse job over delivery files of newline-delimited JSON landed as ``delivery_file=<name>/``.

    Writes and returns ``delivery_file, value, tweet, lang`` for the English and Spanish posts with
    text; the file name comes from the folder each file sits in.
    """
    lines = scan_text(spark, path, partition_cols=("delivery_file",))
    parsed = records.parse_records(lines).select("delivery_file", "value", "tweet", "lang")
    return write_table(parsed, output or fresh_folder(spark, "parsed-text"))


def parse_and_index_languages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse, learn a numbering of the kept languages, append ``category_index`` and write the table.

    The parsed table is written first, so the index is learned and applied without parsing the JSON twice.
    """
    parsed = parse_tweets(spark, folder)
    model = CategoryIndexer(inputCol="lang", outputCol="category_index").fit(parsed)
    target = output or fresh_folder(spark, "parsed-indexed")
    return write_table(model.transform(parsed), target)


def extract_tweet_fields(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, tweet, lang`` for every landed line; null where a line or field cannot be read."""
    extracted = records.extract_fields(landed_lines(spark, folder))
    return extracted.select("line_id", "tweet", "lang")


def drop_missing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines whose extracted text is present (empty text included), any language."""
    extracted = records.extract_fields(landed_lines(spark, folder))
    return records.keep_text_present(extracted).select("line_id", "tweet", "lang")


def keep_target_languages(spark: SparkSession, folder: str, languages=records.TARGET_LANGUAGES) -> DataFrame:
    """Landed lines whose extracted language is exactly one of ``languages``, whatever their text."""
    extracted = records.extract_fields(landed_lines(spark, folder))
    return records.keep_languages(extracted, languages).select("line_id", "tweet", "lang")


def parse_all_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line with readable text, with its language as extracted (possibly null)."""
    return parsed_lines(spark, folder, languages=None).select("line_id", "tweet", "lang")


def parse_full_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse English and Spanish posts with their complete text.

    Long posts are cut off in ``text``; the whole is in ``extended_tweet.full_text``, or some posts carry only
    ``full_text``. Writes and returns ``line_id, full_text, lang``.
    """
    places = {("extended_tweet", "full_text"): "extended", "full_text": "whole", "text": "short", "lang": "lang"}
    extracted = records.extract_fields(landed_lines(spark, folder), places)
    posts = records.keep_languages(extracted).withColumn("full_text", F.coalesce("extended", "whole", "short"))
    kept = records.keep_text_present(posts, "full_text").select("line_id", "full_text", "lang")
    return write_table(kept, output or fresh_folder(spark, "full-text-posts"))


def extract_top_level_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Several top-level string fields of each record under the same tolerant rule."""
    extracted = records.extract_fields(landed_lines(spark, folder), list(TOP_LEVEL_FIELDS))
    return extracted.select("line_id", *TOP_LEVEL_FIELDS)


def route_and_write(spark: SparkSession, folder: str, output: str | None = None) -> str:
    """Write every landed line's outcome in one pass: ``outcome=quarantine/`` holds malformed lines,
    ``outcome=parsed/`` the parsed posts. Returns the folder."""
    target = output or fresh_folder(spark, "routed-lines")
    records.route_lines(landed_lines(spark, folder)).write.partitionBy("outcome").parquet(target)
    return target


def routed_table(spark: SparkSession, routed: str, outcome: str) -> DataFrame:
    """One side of a routed folder; the partition filter prunes the other side's files."""
    schema = ROUTED_SCHEMA
    return spark.read.schema(schema).parquet(routed).filter(F.col("outcome") == outcome).drop("outcome")


def malformed_line_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine lines that are not exactly one JSON object, passing the rest on to parsing.

    Returns the quarantine table; the parsed posts of the same pass are in
    ``routed_table(spark, <folder>, records.PARSED)``.
    """
    routed = route_and_write(spark, folder, output)
    return routed_table(spark, routed, records.QUARANTINED).select("line_id", "delivery_file", "value")


def encode_language_label(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, lang, label`` for every landed line: 0 English, 1 Spanish, -1 anything else."""
    extracted = records.extract_fields(landed_lines(spark, folder), {"lang": "lang"})
    return records.label_languages(extracted).select("line_id", "lang", "label")


def build_labeled_examples(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, text, label`` training rows of English (0) and Spanish (1) posts with text."""
    return records.labeled_examples(landed_lines(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Up to ``n`` parsed rows for a quick look; which rows is not defined."""
    return parsed_lines(spark, folder).select("line_id", "tweet", "lang").limit(n)


def dedupe_posts_by_id(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per post among the parsed posts, to count posts rather than deliveries.

    A post landing again on a new line keeps its ``id_str``; the earliest arrival (then lowest
    line id) is kept with ``n_copies``, the parsed rows sharing that id. Posts without a string
    ``id_str`` cannot be matched and are kept as they are. Writes and returns ``line_id, id_str,
    arrived_at, lang, tweet, n_copies``.
    """
    fields = {"text": "tweet", "lang": "lang", "id_str": "id_str"}
    extracted = records.extract_fields(landed_lines(spark, folder), fields)
    kept = records.keep_languages(records.keep_text_present(extracted))
    posts = materialize(kept.select("line_id", "id_str", "arrived_at", "lang", "tweet"), "parsed-posts")
    unique = records.first_copy_per_key(posts, "id_str", ["arrived_at", "line_id"])
    return write_table(unique, output or fresh_folder(spark, "unique-posts"))


def dedupe_landed_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write one copy of every landed line id."""
    target = output or fresh_folder(spark, "deduped-lines")
    return write_table(records.dedupe_lines(landed_lines(spark, folder)), target)


# Expected result of dedupe_landed_lines in DuckDB SQL: copies of a line id are equal in every column.
DEDUPE_LANDED_LINES_SQL = """
SELECT DISTINCT line_id, delivery_file, arrived_at, partition_key, value FROM tweet_lines
"""
