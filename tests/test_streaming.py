"""Streaming jobs: same rows as the batch jobs, and no loss or repeat across stops and restarts."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from feedlang.operators.indexer import CategoryIndexer
from feedlang.plans import parsing
from feedlang.sources.tables import landed_lines
from feedlang.streaming import feed, jobs


def _multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _land_in_parts(spark, folder, target, parts):
    """Write the landed lines as ``parts`` Parquet files split by line_id ranges, in line order."""
    lines = landed_lines(spark, folder)
    bounds = lines.approxQuantile("line_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    paths = []
    for k in range(parts):
        cond = F.lit(True)
        if edges[k] is not None:
            cond = cond & (F.col("line_id") > edges[k])
        if edges[k + 1] is not None:
            cond = cond & (F.col("line_id") <= edges[k + 1])
        path = f"{target}/part-{k}"
        lines.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(spark, src, landing, name):
    """Land one prepared file into the watched folder, as a collector would."""
    df = spark.read.parquet(src)
    df.coalesce(1).write.mode("append").parquet(f"{landing}/{name}")


def test_stream_parse_equals_batch(spark, sf01):
    cols = ["line_id", "value", "tweet", "lang"]
    assert _multiset(feed.stream_parse_tweets(spark, sf01), cols) == _multiset(parsing.parse_tweets(spark, sf01), cols)


def test_stream_quarantine_equals_batch(spark, odd):
    cols = ["line_id", "delivery_file", "value"]
    batch = parsing.malformed_line_quarantine(spark, odd)
    assert _multiset(feed.stream_quarantine_malformed(spark, odd), cols) == _multiset(batch, cols)


def test_restarts_neither_lose_nor_repeat_rows(spark, odd, scratch):
    parts = _land_in_parts(spark, odd, f"{scratch}/prepared", 4)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for k, path in enumerate(parts):
        _move_in(spark, path, landing, f"batch-{k}")
        source = jobs.landed_line_stream(spark, f"{landing}/*", max_files_per_trigger=1)
        built = jobs.parsed_stream(source)
        jobs.run_available(jobs.append_to_table(built, out, ck))
        if k == 1:
            # A run with nothing new must add nothing.
            jobs.run_available(jobs.append_to_table(jobs.parsed_stream(source), out, ck))
    cols = ["line_id", "value", "tweet", "lang"]
    result = spark.read.schema(built.schema).parquet(out)
    assert _multiset(result, cols) == _multiset(parsing.parse_tweets(spark, odd), cols)


def test_hourly_counts_match_batch_counts(spark, odd):
    out = feed.stream_hourly_language_counts(spark, odd)
    extracted = parsing.extract_top_level_fields(spark, odd)
    kept = extracted.filter(F.col("text").isNotNull() & F.col("lang").isin("en", "es"))
    kept = kept.filter(F.col("timestamp_ms").rlike("^[0-9]+\\z"))
    hours = kept.select(
        F.timestamp_seconds(F.floor(F.col("timestamp_ms").cast("long") / 3_600_000) * 3600).alias("window_start"), "lang"
    )
    expected = Counter({(r["window_start"], r["lang"]): r["count"] for r in hours.groupBy("window_start", "lang").count().collect()})
    got = Counter({(r["window_start"], r["lang"]): r["n_rows"] for r in out.collect()})
    assert got == expected


def test_stream_index_and_score(spark, sf01):
    parsed = parsing.parse_tweets(spark, sf01)
    indexed = feed.stream_index_languages(spark, sf01)
    assert indexed.count() == parsed.count()
    pairs = {(r["lang"], r["category_index"]) for r in indexed.collect()}
    assert len({l for l, _ in pairs}) == len(pairs) == len({i for _, i in pairs})
    scored = feed.stream_score_languages(spark, sf01).collect()
    assert len(scored) == parsed.count()
    for r in scored:
        assert 0.0 <= r["prob_es"] <= 1.0
        assert r["prediction"] == (1.0 if r["prob_es"] > 0.5 else 0.0)


def test_indexed_stream_uses_the_fitted_numbering(spark, sf01):
    parsed = parsing.parse_tweets(spark, sf01)
    model = CategoryIndexer(inputCol="lang", outputCol="category_index").fit(parsed)
    mapping = {r["label"]: r["label_index"] for r in model.labels_table().collect()}
    out = jobs.run_append_job(
        spark, feed._lines(spark, sf01), lambda s: jobs.indexed_stream(s, model), None, None, "test-indexed"
    )
    assert all(mapping[r["lang"]] == r["category_index"] for r in out.collect())


def test_window_counts_survive_restarts_across_batches(spark, odd, scratch):
    parts = _land_in_parts(spark, odd, f"{scratch}/prepared", 4)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ck"
    for k, path in enumerate(parts):
        _move_in(spark, path, landing, f"batch-{k}")
        source = jobs.landed_line_stream(spark, f"{landing}/*", max_files_per_trigger=1)
        jobs.run_available(jobs.window_counts_sink(jobs.posting_hours(source), out, ck))
    restarted = {(r["window_start"], r["lang"]): r["n_rows"] for r in jobs.final_window_counts(spark, out).collect()}
    single = {(r["window_start"], r["lang"]): r["n_rows"] for r in feed.stream_hourly_language_counts(spark, odd).collect()}
    assert restarted == single


def test_streams_read_a_table_written_as_a_folder_of_parts(spark, sf01, scratch):
    lines = landed_lines(spark, sf01)
    lines.repartition(5).write.parquet(f"{scratch}/tweet_lines.parquet")
    cols = ["line_id", "value", "tweet", "lang"]
    streamed = feed.stream_parse_tweets(spark, scratch)
    assert _multiset(streamed, cols) == _multiset(parsing.parse_tweets(spark, sf01), cols)


def test_streamed_routing_passes_well_formed_lines_to_parsing(spark, odd, scratch):
    out, ck = f"{scratch}/routed", f"{scratch}/routed-ck"
    feed.stream_quarantine_malformed(spark, odd, output=out, checkpoint=ck)
    parsed = parsing.routed_table(spark, out, "parsed")
    cols = ["line_id", "value", "tweet", "lang"]
    assert _multiset(parsed, cols) == _multiset(parsing.parse_tweets(spark, odd), cols)


def test_streamed_scores_depend_only_on_the_text(spark, odd):
    scored = feed.stream_score_languages(spark, odd)
    texts = parsing.parse_tweets(spark, odd).select("line_id", "tweet").distinct()
    per_text = scored.join(texts, "line_id").groupBy("tweet").agg(F.countDistinct("prob_es").alias("k"))
    assert per_text.filter("k > 1").count() == 0


def _land(spark, folder, first_id, posts):
    """Add a file of made-up posts to the landed lines of ``folder``."""
    rows = [(first_id + n, "f", None, "1", json.dumps({"text": "hola", **post})) for n, post in enumerate(posts)]
    columns = "line_id long, delivery_file string, arrived_at timestamp, partition_key string, value string"
    spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{folder}/tweet_lines.parquet")


def test_wrong_dates_do_not_push_other_posts_out_of_their_hour(spark, scratch):
    march, year_2100 = "1772366400000", "4102444800000"
    args = {"output": f"{scratch}/out", "checkpoint": f"{scratch}/ck"}
    _land(spark, scratch, 0, [{"lang": "es", "timestamp_ms": t} for t in (year_2100, "9" * 17, "9" * 30, march)])
    assert feed.stream_hourly_language_counts(spark, scratch, **args).count() == 2
    _land(spark, scratch, 10, [{"lang": "es", "timestamp_ms": march}] * 3)
    counts = feed.stream_hourly_language_counts(spark, scratch, **args)
    assert sorted(r["n_rows"] for r in counts.collect()) == [1, 4]


def test_a_replayed_batch_counts_once(spark, scratch):
    _land(spark, scratch, 0, [{"lang": "es", "timestamp_ms": "1772366400000"}] * 3)
    out = f"{scratch}/out"
    for attempt in ("first", "replay"):
        hours = jobs.posting_hours(feed._lines(spark, scratch))
        jobs.run_available(jobs.window_counts_sink(hours, out, f"{scratch}/{attempt}"))
    assert [r["n_rows"] for r in jobs.final_window_counts(spark, out).collect()] == [3]


def test_restarts_keep_the_index_and_the_model(spark, scratch):
    _land(spark, scratch, 0, [{"lang": "es", "text": f"hola {n}"} for n in range(20)] + [{"lang": "en"}] * 20)
    runs = {}
    for job, value in ((feed.stream_index_languages, "category_index"), (feed.stream_score_languages, "prob_es")):
        args = {"output": f"{scratch}/{value}", "checkpoint": f"{scratch}/{value}-ck"}
        runs[job] = args, value, job(spark, scratch, **args).count()
    _land(spark, scratch, 100, [{"lang": "en", "text": "hola 1"}] * 50 + [{"lang": "es", "text": "hola 1"}] * 5)
    for job, (args, value, before) in runs.items():
        rows = job(spark, scratch, **args)
        assert (before, rows.count()) == (40, 95)
        by = "lang" if value == "category_index" else "line_id = 1 or line_id >= 100"
        kinds = rows.groupBy(F.expr(by)).agg(F.countDistinct(value).alias("n")).collect()
        assert all(r["n"] == 1 for r in kinds if value == "category_index" or r[0])
