"""Per-file resumable parse: ready files only, resumes without loss, replaces uncommitted rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from feedlang.operators.manifest import latest_listing
from feedlang.plans import incremental, parsing
from feedlang.sources.tables import feed_files, landed_lines


def _expected(spark, folder):
    ready = latest_listing(feed_files(spark, folder)).filter(F.col("status") == "closed").select("delivery_file")
    parsed = parsing.parse_tweets(spark, folder).join(ready, "delivery_file", "left_semi")
    return Counter(tuple(r) for r in parsed.select("line_id", "delivery_file", "value", "lang").collect())


def _got(df):
    return Counter(tuple(r) for r in df.select("line_id", "delivery_file", "value", "lang").collect())


def test_single_run_keeps_ready_files(spark, odd):
    assert _got(incremental.resume_parse_by_file(spark, odd)) == _expected(spark, odd)


def test_runs_resume_from_manifest_snapshots(spark, odd, scratch):
    listed = [r[0] for r in feed_files(spark, odd).select("listed_at").distinct().orderBy("listed_at").collect()]
    middle = listed[len(listed) // 2].isoformat()
    first = incremental.run_once(spark, odd, scratch, listed_before=middle)
    second = incremental.run_once(spark, odd, scratch)
    third = incremental.run_once(spark, odd, scratch)
    assert third == 0
    assert first + second == latest_listing(feed_files(spark, odd)).filter(F.col("status") == "closed").count()
    assert _got(incremental.current_rows(spark, scratch)) == _expected(spark, odd)


def test_uncommitted_run_is_replaced(spark, odd, scratch):
    incremental.run_once(spark, odd, scratch, commit=False)
    assert incremental.current_rows(spark, scratch).count() == 0
    incremental.run_once(spark, odd, scratch)
    assert _got(incremental.current_rows(spark, scratch)) == _expected(spark, odd)


def test_file_closed_again_is_parsed_again(spark, scratch):
    """Lines that land later for a committed file arrive with a new listing (made-up rows)."""
    folder, state = f"{scratch}/tables", f"{scratch}/state"
    line = '{"text":"hola","lang":"es"}'
    lines = "line_id long, delivery_file string, arrived_at timestamp, partition_key string, value string"
    listing = "delivery_file string, status string, listed_at timestamp"
    for count, day in ((1, 1), (3, 2)):
        at = datetime(2026, 3, day)
        rows = [(number, "f", at, "1", line) for number in range(count)]
        spark.createDataFrame(rows, lines).write.mode("overwrite").parquet(f"{folder}/tweet_lines.parquet")
        spark.createDataFrame([("f", "closed", at)], listing).write.mode("append").parquet(f"{folder}/feed_files.parquet")
        assert incremental.run_once(spark, folder, state) == 1
        assert incremental.run_once(spark, folder, state) == 0
        assert incremental.current_rows(spark, state).count() == count


def test_few_files_are_pushed_into_the_scan(spark, odd):
    names = feed_files(spark, odd).select("delivery_file").distinct().orderBy("delivery_file").limit(3)
    lines = landed_lines(spark, odd)
    pushed = incremental.lines_of_files(lines, names, 3)
    plan = pushed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(delivery_file" in plan
    joined = incremental.lines_of_files(lines, names, incremental.MAX_PUSHED_FILES + 1)
    assert Counter(map(tuple, pushed.collect())) == Counter(map(tuple, joined.collect()))
