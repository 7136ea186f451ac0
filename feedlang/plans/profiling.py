"""Feed-profiling jobs: labels, languages, per-file outcomes, volumes, lateness and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.functions.labels import client_name, language_label
from feedlang.operators import manifest, profiles, records
from feedlang.plans.parsing import parsed_lines
from feedlang.sources.tables import delivery_receipts, feed_files, lang_codes, landed_lines


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """``label, n_rows, share`` over every landed line."""
    extracted = records.extract_fields(landed_lines(spark, folder), {"lang": "lang"})
    labels = extracted.select(language_label(F.col("lang")).alias("label"))
    return profiles.counts_with_share(labels, "label")


def language_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """``lang, name, n_rows, share`` per extracted language code over every landed line."""
    extracted = records.extract_fields(landed_lines(spark, folder), {"lang": "lang"})
    counted = profiles.counts_with_share(extracted.select("lang"), "lang")
    named = profiles.named_languages(counted, lang_codes(spark, folder))
    return named.select("lang", "name", "n_rows", "share")


def extraction_outcomes_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file: n_lines, n_records, n_text, n_lang, n_kept."""
    extracted = records.extract_fields(landed_lines(spark, folder), record_col="is_record")
    return profiles.outcomes_by_file(extracted)


def kept_rows_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """``hour, lang, n_rows``: parsed posts per UTC arrival hour and language."""
    return profiles.rows_by_hour(parsed_lines(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str, late_after_s: float = 3600.0) -> DataFrame:
    """``day, n_rows, n_late, max_delay_s`` per UTC arrival date."""
    extracted = records.extract_fields(landed_lines(spark, folder), {"timestamp_ms": "timestamp_ms"})
    return profiles.lateness_by_day(extracted, late_after_s)


def approx_distinct_authors_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """``lang, est_authors``: HyperLogLog estimate of distinct author keys per kept language."""
    return profiles.distinct_estimate(parsed_lines(spark, folder), "lang", "partition_key")


def approx_text_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """``lang, n_rows, p50, p90`` of post length in code points, with bounded rank error."""
    return profiles.length_quantiles(parsed_lines(spark, folder), "lang", "tweet")


def author_concentration(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``lang, rank, partition_key, n_rows, share, cumulative_share``: each kept language's ``k``
    heaviest authors and their share of its parsed posts, to watch bots and heavy posters that skew
    the training data. Shares are over all of the language's posts, authorless ones included."""
    parsed = parsed_lines(spark, folder).select("lang", "partition_key")
    return profiles.top_shares(parsed, "lang", "partition_key", k)


def language_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """``day, n_lines, share_en, share_es, share_other, share_unusable`` per UTC arrival date, to catch
    collector or feed changes before they reach training."""
    extracted = records.extract_fields(landed_lines(spark, folder))
    return profiles.outcome_shares_by_day(extracted)


def client_mix_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """``lang, client, n_rows, share``: parsed posts per posting client and language, with the client's
    share of the language's posts, to spot automated clients behind near-identical posts."""
    fields = {"text": "tweet", "lang": "lang", "source": "source"}
    extracted = records.extract_fields(landed_lines(spark, folder), fields)
    kept = records.keep_languages(records.keep_text_present(extracted))
    clients = kept.select("lang", client_name(F.col("source")).alias("client"))
    return profiles.shares_within_group(clients, "lang", "client")


def embedded_language_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """``kind, lang, n_posts, n_differ, differ_share``: how often the language label of a retweeted or quoted
    post differs from that of the post around it, to gauge how far the labels can be trusted for training."""
    embedded = {("retweeted_status", "lang"): "retweet", ("quoted_status", "lang"): "quote"}
    extracted = records.extract_fields(landed_lines(spark, folder), {"lang": "lang", **embedded})
    kinds = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("embedded_lang")) for kind in embedded.values()]
    return profiles.label_differences(extracted.select("lang", F.inline(F.array(*kinds))), "kind", "lang", "embedded_lang")


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """``delivery_file, reason, n_lines``: malformed landed lines per file and cause, to fix collectors.

    Only lines that fail the record rule are classified, so the extra checks cost nothing on the
    well-formed majority.
    """
    _, bad = records.quarantine_split(landed_lines(spark, folder))
    reasons = bad.select("delivery_file", records.malformed_reason(F.col("value")).alias("reason"))
    return reasons.groupBy("delivery_file", "reason").agg(F.count(F.lit(1)).alias("n_lines"))


def landed_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file: landed rows and distinct lines against the manifest's latest listing."""
    return manifest.reconcile(landed_lines(spark, folder), feed_files(spark, folder))


def truncated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file, whether all bytes sent have landed: tells cut files from miscounted ones."""
    return manifest.compare_bytes(landed_lines(spark, folder), feed_files(spark, folder), delivery_receipts(spark, folder))


# Expected result of truncated_deliveries, in DuckDB SQL over the tables of the same names.
TRUNCATED_DELIVERIES_SQL = """
WITH once AS (
  SELECT DISTINCT delivery_file, line_id, coalesce(strlen(value), 0) + 1 AS size FROM tweet_lines
), landed AS (
  SELECT delivery_file, sum(size) AS landed_bytes, count(*) AS lines FROM once GROUP BY delivery_file
), latest AS (
  SELECT delivery_file, arg_max(coalesce(line_count, -1), listed_at) AS line_count FROM feed_files GROUP BY delivery_file
), names AS (
  SELECT delivery_file FROM landed UNION SELECT delivery_file FROM latest UNION SELECT delivery_file FROM delivery_receipts
)
SELECT n.delivery_file, r.sent_bytes, coalesce(l.landed_bytes, 0)::BIGINT AS landed_bytes,
       coalesce(l.landed_bytes, 0) < r.sent_bytes AS truncated,
       nullif(f.line_count, -1) = coalesce(l.lines, 0) AS matches
FROM names n
LEFT JOIN landed l USING (delivery_file)
LEFT JOIN latest f USING (delivery_file)
LEFT JOIN delivery_receipts r USING (delivery_file)
"""

# Expected result of landed_file_reconciliation, in DuckDB SQL over tables named tweet_lines and feed_files.
LANDED_FILE_RECONCILIATION_SQL = """
WITH landed AS (
  SELECT delivery_file, count(*) AS landed_rows, count(DISTINCT line_id) AS distinct_lines
  FROM tweet_lines GROUP BY delivery_file
), ranked AS (
  SELECT delivery_file, status, line_count,
         row_number() OVER (PARTITION BY delivery_file ORDER BY listed_at DESC) AS rn
  FROM feed_files
), latest AS (
  SELECT delivery_file, status, line_count AS declared_lines FROM ranked WHERE rn = 1
)
SELECT coalesce(l.delivery_file, f.delivery_file) AS delivery_file,
       coalesce(l.landed_rows, 0) AS landed_rows,
       coalesce(l.distinct_lines, 0) AS distinct_lines,
       f.status,
       f.declared_lines,
       CASE WHEN f.declared_lines IS NULL THEN NULL
            ELSE f.declared_lines = coalesce(l.distinct_lines, 0) END AS matches
FROM landed l FULL OUTER JOIN latest f ON l.delivery_file = f.delivery_file
"""
