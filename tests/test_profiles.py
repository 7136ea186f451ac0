"""Feed profiles against brute-force Python and the DuckDB statement of the reconciliation."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import duckdb
import pytest

from feedlang.operators import profiles
from feedlang.plans import parsing, profiling
from feedlang.sources.tables import landed_lines
from tests.brute_force import json_object, label_of, string_field

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return landed_lines(spark, f"{data_dir}/odd").collect()


def test_label_balance(spark, odd, lines):
    expected = Counter(label_of(string_field(json_object(r["value"]), "lang")) for r in lines)
    got = {r["label"]: r for r in profiling.label_balance(spark, odd).collect()}
    assert {k: v["n_rows"] for k, v in got.items()} == dict(expected)
    assert sum(v["share"] for v in got.values()) == pytest.approx(1.0)


def test_shares_of_many_groups_need_no_single_task(spark):
    shares = profiles.counts_with_share(spark.range(1000).selectExpr("id % 500 as lang"), "lang")
    assert "Window" not in shares._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in shares.collect()} == {(n, 2, 0.002) for n in range(500)}


def test_language_distribution(spark, odd, lines):
    expected = Counter(string_field(json_object(r["value"]), "lang") for r in lines)
    got = profiling.language_distribution(spark, odd).collect()
    assert {r["lang"]: r["n_rows"] for r in got} == dict(expected)
    named = {r["lang"]: r["name"] for r in got}
    assert named.get("en") == "English" and named.get("es") == "Spanish"
    assert all(named[k] is None for k in named if k is not None and k != k.strip().lower())


def test_outcomes_by_file(spark, odd, lines):
    expected = {}
    for r in lines:
        obj = json_object(r["value"])
        t, l = string_field(obj, "text"), string_field(obj, "lang")
        c = expected.setdefault(r["delivery_file"], [0, 0, 0, 0, 0])
        for i, ok in enumerate([True, obj is not None, t is not None, l is not None, t is not None and l in ("en", "es")]):
            c[i] += ok
    got = profiling.extraction_outcomes_by_file(spark, odd).collect()
    assert {r["delivery_file"]: [r["n_lines"], r["n_records"], r["n_text"], r["n_lang"], r["n_kept"]] for r in got} == expected


def test_rows_by_hour(spark, odd):
    parsed = parsing.parse_tweets(spark, odd).collect()
    expected = Counter(
        (r["arrived_at"].astimezone(UTC).replace(minute=0, second=0, microsecond=0, tzinfo=None), r["lang"])
        for r in parsed
    )
    got = {
        (r["hour"].astimezone(UTC).replace(tzinfo=None), r["lang"]): r["n_rows"]
        for r in profiling.kept_rows_by_hour(spark, odd).collect()
    }
    assert got == dict(expected)


def test_late_arrival_profile(spark, odd, lines):
    expected = {}
    for r in lines:
        ts = string_field(json_object(r["value"]), "timestamp_ms")
        if ts is None or not re.fullmatch(r"[0-9]+", ts):
            continue
        arrived = r["arrived_at"].astimezone(UTC)
        epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
        delay = ((arrived - epoch) // dt.timedelta(microseconds=1) - int(ts) * 1000) / 1e6
        n, late, mx = expected.get(arrived.date(), (0, 0, None))
        expected[arrived.date()] = (n + 1, late + (delay > 3600), delay if mx is None else max(mx, delay))
    got = {r["day"]: (r["n_rows"], r["n_late"], r["max_delay_s"]) for r in profiling.late_arrival_profile(spark, odd).collect()}
    assert set(got) == set(expected)
    for day, (n, late, mx) in expected.items():
        assert got[day][:2] == (n, late)
        assert got[day][2] == pytest.approx(mx)


def test_sketches_stay_within_their_bounds(spark, odd):
    parsed = parsing.parse_tweets(spark, odd).collect()
    authors, lengths = {}, {}
    for r in parsed:
        if r["partition_key"] is not None:
            authors.setdefault(r["lang"], set()).add(r["partition_key"])
        lengths.setdefault(r["lang"], []).append(len(r["tweet"]))
    for r in profiling.approx_distinct_authors_by_language(spark, odd).collect():
        true = len(authors.get(r["lang"], ()))
        assert abs(r["est_authors"] - true) <= 0.05 * true
    for r in profiling.approx_text_length_quantiles(spark, odd).collect():
        values = sorted(lengths[r["lang"]])
        n = len(values)
        assert r["n_rows"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = -(-q * n // 1)
            positions = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_reconciliation_matches_duckdb(spark, odd, data_dir):
    con = duckdb.connect()
    for t in ("tweet_lines", "feed_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/odd/{t}.parquet')")
    expected = {r[0]: tuple(r[1:]) for r in con.execute(profiling.LANDED_FILE_RECONCILIATION_SQL).fetchall()}
    got = {
        r["delivery_file"]: (r["landed_rows"], r["distinct_lines"], r["status"], r["declared_lines"], r["matches"])
        for r in profiling.landed_file_reconciliation(spark, odd).collect()
    }
    assert got == expected


def test_dedupe_matches_duckdb(spark, odd, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tweet_lines AS SELECT * FROM read_parquet('{data_dir}/odd/tweet_lines.parquet')")
    expected = Counter((r[0], r[4]) for r in con.execute(parsing.DEDUPE_LANDED_LINES_SQL).fetchall())
    got = Counter((r["line_id"], r["value"]) for r in parsing.dedupe_landed_lines(spark, odd).collect())
    assert got == expected


def test_author_concentration_matches_python(spark, odd):
    parsed = parsing.parse_tweets(spark, odd).collect()
    totals = Counter(r["lang"] for r in parsed)
    per_author = Counter((r["lang"], r["partition_key"]) for r in parsed if r["partition_key"] is not None)
    got = profiling.author_concentration(spark, odd).collect()
    for lang, total in totals.items():
        ranked = sorted(((k, n) for (l, k), n in per_author.items() if l == lang), key=lambda kn: (-kn[1], kn[0]))[:10]
        rows = sorted((r for r in got if r["lang"] == lang), key=lambda r: r["rank"])
        assert [(r["partition_key"], r["n_rows"]) for r in rows] == ranked
        running = 0
        for r, (_, n) in zip(rows, ranked):
            running += n
            assert r["share"] == pytest.approx(n / total)
            assert r["cumulative_share"] == pytest.approx(running / total)


def test_daily_shares_add_up(spark, odd, lines):
    rows = profiling.language_drift_by_day(spark, odd).collect()
    assert sum(r["n_lines"] for r in rows) == len(lines)
    for r in rows:
        assert r["share_en"] + r["share_es"] + r["share_other"] + r["share_unusable"] == pytest.approx(1.0)


def test_client_names(spark):
    from pyspark.sql import functions as F

    from feedlang.functions.labels import client_name

    # Made-up source fields.
    rows = [
        ('<a href="https://apps.example/x" rel="nofollow">Poster 3</a>',),
        ("web",),
        ('<a href="https://apps.example/y"></a>',),
        ('<a href="https://apps.example/z">Z</a>\n',),
        (None,),
    ]
    df = spark.createDataFrame(rows, "source STRING")
    got = [r[0] for r in df.select(client_name(F.col("source"))).collect()]
    assert got == ["Poster 3", "web", '<a href="https://apps.example/y"></a>', '<a href="https://apps.example/z">Z</a>\n', None]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_bytes_sent_and_landed(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    con = duckdb.connect()
    for name in ("tweet_lines", "feed_files", "delivery_receipts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    expected = con.execute(profiling.TRUNCATED_DELIVERIES_SQL).fetchall()
    rows = profiling.truncated_deliveries(spark, folder).collect()
    assert Counter(map(tuple, rows)) == Counter(expected)
    assert {True, None} <= {row["truncated"] for row in rows}
