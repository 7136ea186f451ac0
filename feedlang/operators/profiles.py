"""Profiles of the landed feed: what the parse keeps and drops, volumes over time, lateness, sketches.

All of these are single aggregations with map-side partial aggregation. Shares divide by a total
taken over the aggregated groups (a handful of labels or language codes), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlang.functions.time import epoch_millis_text, seconds_between, utc_date, utc_hour
from feedlang.storage import broadcast_if_small


def counts_with_share(df: DataFrame, group_col: str) -> DataFrame:
    """``group_col, n_rows, share``; share is n_rows over all rows.

    The groups' counts are summed in their tasks first, so no task ever holds all groups.
    """
    counted = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_rows"))
    total = counted.agg(F.sum("n_rows").alias("__total"))
    return counted.crossJoin(F.broadcast(total)).select(group_col, "n_rows", (F.col("n_rows") / F.col("__total")).alias("share"))


# Largest code list that is broadcast; a longer one is joined with a shuffle.
MAX_BROADCAST_CODES = 100_000


def named_languages(distribution: DataFrame, codes: DataFrame, lang_col: str = "lang") -> DataFrame:
    """Add ``name`` from the code list where the code equals the language exactly.

    The code list is a small lookup table; it is broadcast once its row count is checked.
    """
    names = broadcast_if_small(codes.select(F.col("code").alias("__code"), "name"), MAX_BROADCAST_CODES)
    joined = distribution.join(names, F.col(lang_col) == F.col("__code"), "left")
    return joined.drop("__code")


def outcomes_by_file(extracted: DataFrame, languages=("en", "es")) -> DataFrame:
    """Per delivery file: lines, records, lines with text, lines with language, lines the parse keeps."""
    kept = F.col("tweet").isNotNull() & F.col("lang").isin(list(languages))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return extracted.groupBy("delivery_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(F.col("is_record")).alias("n_records"),
        count_if(F.col("tweet").isNotNull()).alias("n_text"),
        count_if(F.col("lang").isNotNull()).alias("n_lang"),
        count_if(kept).alias("n_kept"),
    )


def rows_by_hour(parsed: DataFrame, ts_col: str = "arrived_at", lang_col: str = "lang") -> DataFrame:
    """``hour, lang, n_rows``: rows per UTC hour of ``ts_col`` and language."""
    return parsed.groupBy(utc_hour(F.col(ts_col)).alias("hour"), F.col(lang_col)).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def lateness_by_day(
    extracted: DataFrame, late_after_s: float = 3600.0, ts_text_col: str = "timestamp_ms", arrived_col: str = "arrived_at"
) -> DataFrame:
    """Per UTC arrival date: rows with a readable posting time, rows later than ``late_after_s``, max delay."""
    millis = epoch_millis_text(F.col(ts_text_col))
    delays = extracted.select(
        utc_date(F.col(arrived_col)).alias("day"), seconds_between(F.col(arrived_col), millis).alias("delay_s")
    ).filter(F.col("delay_s").isNotNull())
    return delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("delay_s") > F.lit(late_after_s), 1).otherwise(0)).cast("long").alias("n_late"),
        F.max("delay_s").alias("max_delay_s"),
    )


def distinct_estimate(df: DataFrame, group_col: str, value_col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per group (relative s.d. ``rsd``)."""
    return df.groupBy(group_col).agg(F.approx_count_distinct(value_col, rsd).cast("double").alias("est_authors"))


def length_quantiles(df: DataFrame, group_col: str, text_col: str, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count and approximate median and 90th percentile of text length.

    Length is in Unicode code points. The rank error of each quantile is at most 1 / ``accuracy`` of
    the group's rows, and each reported value is a length that occurs.
    """
    length = F.length(F.col(text_col))
    q = F.percentile_approx(length, [0.5, 0.9], accuracy)
    return df.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("__q")).select(
        group_col, "n_rows", F.get("__q", 0).cast("int").alias("p50"), F.get("__q", 1).cast("int").alias("p90")
    )


def top_shares(df: DataFrame, group_col: str, key_col: str, k: int = 10) -> DataFrame:
    """Per group, the ``k`` keys with the most rows: ``group, rank, key, n_rows, share, cumulative_share``.

    Rows are counted per (group, key) with map-side partial aggregation, so one key holding a third
    of all rows is combined inside each task. Group totals are summed from those counts (null keys
    included) into one row per group, which is broadcast; no window ever spans all keys of a group,
    and the window group limit keeps only ``k`` candidates per group in each task before the ranking
    shuffle. Both branches share one exchange, so the input is read once.
    """
    per_key = df.groupBy(group_col, key_col).agg(F.count(F.lit(1)).alias("n_rows"))
    totals = per_key.groupBy(group_col).agg(F.sum("n_rows").alias("__total"))
    # Null keys rank after every real key and are dropped after ranking, which leaves the counts
    # subtree identical in both branches so its exchange is reused.
    order = Window.partitionBy(group_col).orderBy(
        F.col(key_col).isNull(), F.col("n_rows").desc(), F.col(key_col).asc()
    )
    ranked_keys = per_key.withColumn("rank", F.row_number().over(order))
    top = ranked_keys.filter((F.col("rank") <= k) & F.col(key_col).isNotNull())
    running = Window.partitionBy(group_col).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = top.join(F.broadcast(totals), group_col).select(
        group_col,
        F.col("rank").cast("int").alias("rank"),
        key_col,
        "n_rows",
        (F.col("n_rows") / F.col("__total")).alias("share"),
        (F.sum("n_rows").over(running) / F.col("__total")).alias("cumulative_share"),
    )
    return ranked


def outcome_shares_by_day(extracted: DataFrame, ts_col: str = "arrived_at") -> DataFrame:
    """Per UTC date of ``ts_col``: lines, and the shares that parse as English, as Spanish, as another
    language (text present, any other or no language) and that are unusable (no readable text).

    One aggregation with map-side partial sums; the four shares add up to 1 for every day.
    """
    has_text = F.col("tweet").isNotNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    daily = extracted.groupBy(utc_date(F.col(ts_col)).alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(has_text & (F.col("lang") == "en")).alias("__en"),
        count_if(has_text & (F.col("lang") == "es")).alias("__es"),
        count_if(has_text & ~F.coalesce(F.col("lang").isin("en", "es"), F.lit(False))).alias("__other"),
        count_if(~has_text).alias("__unusable"),
    )
    n = F.col("n_lines")
    return daily.select(
        "day",
        "n_lines",
        (F.col("__en") / n).alias("share_en"),
        (F.col("__es") / n).alias("share_es"),
        (F.col("__other") / n).alias("share_other"),
        (F.col("__unusable") / n).alias("share_unusable"),
    )


def shares_within_group(df: DataFrame, group_col: str, key_col: str) -> DataFrame:
    """``group, key, n_rows, share``: rows per (group, key) and their share of the group's rows.

    Counts combine map-side; group totals are summed from those counts (one row per group,
    broadcast), so no task ever holds all keys of a group.
    """
    per_key = df.groupBy(group_col, key_col).agg(F.count(F.lit(1)).alias("n_rows"))
    totals = per_key.groupBy(group_col).agg(F.sum("n_rows").alias("__total"))
    return per_key.join(F.broadcast(totals), group_col).select(
        group_col, key_col, "n_rows", (F.col("n_rows") / F.col("__total")).alias("share")
    )


def label_differences(df: DataFrame, kind_col: str, label_col: str, other_col: str) -> DataFrame:
    """Per kind and label: ``n_posts`` rows with both labels, ``n_differ`` whose labels differ, and their share."""
    both = df.filter(F.col(label_col).isNotNull() & F.col(other_col).isNotNull())
    counted = both.groupBy(kind_col, label_col).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col(label_col) != F.col(other_col)).alias("n_differ")
    )
    return counted.withColumn("differ_share", F.col("n_differ") / F.col("n_posts"))
