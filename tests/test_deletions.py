"""Posts that deletion notices name leave the parsed table, and the report counts them (made-up posts)."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from feedlang.plans import deletions, parsing


def _notice(id_str):
    return {"delete": {"status": {"id_str": id_str, "id": 1}}}


def _post(id_str, **more):
    return {"text": "hola", "lang": "es", "id_str": id_str, **more}


def _write(spark, folder, lines):
    rows = [(n, "f", datetime(2026, 3, 1 + n // 5, 12), None, json.dumps(line)) for n, line in enumerate(lines)]
    columns = "line_id long, delivery_file string, arrived_at timestamp, partition_key string, value string"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/tweet_lines.parquet")


def test_named_posts_are_removed_and_reported(spark, scratch):
    lines = [
        _notice("1"), _post("1"), _post("2"), _post("01"), _post("3", retweeted_status={"id_str": "1"}),
        _post("1"), _notice("2"), _notice("2"), _notice("unseen"), _post(None),
        _post(4), _notice(4), {"delete": "3"}, {"delete": {"status": ["3"]}}, {"delete": None},
    ]
    _write(spark, scratch, lines)
    kept = deletions.apply_deletion_notices(spark, scratch, output=f"{scratch}/out")
    assert kept.columns == parsing.parse_tweets(spark, scratch).columns
    assert sorted(r["line_id"] for r in kept.collect()) == [3, 4, 9, 10]
    report = {r["day"]: r["n_removed"] for r in deletions.removals_by_day(spark, f"{scratch}/out").collect()}
    assert report == {date(2026, 3, 1): 2, date(2026, 3, 2): 1}
    stored = spark.read.parquet(f"{scratch}/out/posts").filter("deleted = 'true'")
    assert {(r["value"], r["tweet"]) for r in stored.collect()} == {(None, None)}


def test_no_notices_remove_nothing(spark, scratch):
    _write(spark, scratch, [_post("1"), _post("2")])
    assert deletions.apply_deletion_notices(spark, scratch, output=f"{scratch}/out").count() == 2
    assert deletions.removals_by_day(spark, f"{scratch}/out").count() == 0


@pytest.mark.parametrize("column,error", [("line string", ValueError), ("value long", TypeError)])
def test_lines_without_a_string_value_are_refused(spark, scratch, column, error):
    spark.createDataFrame([(1, None)], f"line_id long, {column}").write.parquet(f"{scratch}/tweet_lines.parquet")
    with pytest.raises(error):
        parsing.parse_and_index_languages(spark, scratch)
