"""Field extraction, parse filters, labels, quarantine and dedupe, against brute-force Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlang.operators import records
from feedlang.operators.parser import FeedRecordParser
from feedlang.plans import parsing
from feedlang.sources.tables import landed_lines
from tests.brute_force import json_object, label_of, string_field

# Made-up feed lines covering every way a line can fail to be a record, plus nested look-alike keys.
EDGE_LINES = [
    (1, '{"text":"good morning","lang":"en"}', "good morning", "en", True),
    (2, '{"text":"ma\\u00f1ana ser\\u00e1","lang":"es"}', "mañana será", "es", True),
    (3, '{"text":"bonjour","lang":"fr"}', "bonjour", "fr", True),
    (4, '{"lang":"en"}', None, "en", True),
    (5, '{"text":null,"lang":"es"}', None, "es", True),
    (6, '{"text":"","lang":"en"}', "", "en", True),
    (7, '{"text":"no lang"}', "no lang", None, True),
    (8, '{"text":"upper","lang":"EN"}', "upper", "EN", True),
    (9, '{"user":{"lang":"es"},"quoted_status":{"text":"inner","lang":"es"},"text":"outer","lang":"en"}', "outer", "en", True),
    (10, '{"delete":{"status":{"id":1}}}', None, None, True),
    (11, '{"text":42,"lang":"en"}', None, "en", True),
    (12, '{"text":{"a":1},"lang":"en"}', None, "en", True),
    (13, '{"text":"cut","lang":"en"', None, None, False),
    (14, "", None, None, False),
    (15, '[{"text":"arr","lang":"en"}]', None, None, False),
    (16, "{'text':'single','lang':'en'}", None, None, False),
    (17, '{"text":"first","text":"last","lang":"en"}', "last", "en", True),
    (18, '{"text":"tail","lang":"en"} junk', None, None, False),
    (19, None, None, None, False),
    (20, '{"Text":"case","lang":"en"}', None, "en", True),
    (21, '\ufeff{"text":"bom","lang":"en"}', None, None, False),
    (22, ' \t{"text":"padded","lang":"en"}\r\n', "padded", "en", True),
    (23, '{"text":"a","lang":"en"}] x}', None, None, False),
    (24, '{"text":"a","lang":"en"},{"b":1}', None, None, False),
    (25, "null", None, None, False),
    (26, "<html><body>502 Bad Gateway</body></html>", None, None, False),
    (27, '{"text":"\\ud83d\\ude00","lang":"es"}', "\U0001F600", "es", True),
    (28, '{"text":"x","lang":"en"}}', None, None, False),
    (29, "\r", None, None, False),
    (30, '"just a string"', None, None, False),
    (31, '{"text":NaN,"lang":"en"}', None, None, False),
    (32, '{"text":"a\tb","lang":"en"}', None, None, False),
    (33, '{"text":"x","lang":"en",}', None, None, False),
    (34, '{"text":"x","lang":"en"} {"text":"y"}', None, None, False),
    (35, '{"text":"en\\t","lang":"en\\t"}', "en\t", "en\t", True),
    (36, "   ", None, None, False),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, v) for i, v, *_ in EDGE_LINES]
    return spark.createDataFrame(rows, "id INT, value STRING")


def test_edge_lines_follow_the_record_rule(edge):
    out = records.extract_fields(edge, record_col="is_record").orderBy("id").collect()
    got = {r["id"]: (r["tweet"], r["lang"], r["is_record"]) for r in out}
    for i, _, tweet, lang, is_record in EDGE_LINES:
        assert got[i] == (tweet, lang, is_record), i


def test_edge_lines_agree_with_python_json(edge):
    out = records.extract_fields(edge, record_col="is_record").collect()
    for r in out:
        obj = json_object(r["value"])
        assert r["is_record"] == (obj is not None), r["id"]
        assert r["tweet"] == string_field(obj, "text"), r["id"]
        assert r["lang"] == string_field(obj, "lang"), r["id"]


def test_parse_keeps_target_languages_with_text(edge):
    kept = sorted(r["id"] for r in records.parse_records(edge).collect())
    assert kept == [1, 2, 6, 9, 17, 22, 27]


def test_parse_runs_the_json_parse_once(edge):
    plan = records.parse_records(edge)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_extraction_matches_python_on_landed_lines(spark, data_dir, table):
    lines = landed_lines(spark, f"{data_dir}/{table}")
    keys = ["text", "lang", "id_str", "created_at", "timestamp_ms", "source"]
    out = records.extract_fields(lines, keys, record_col="is_record").collect()
    assert len(out) == lines.count()
    mismatches = []
    for r in out:
        obj = json_object(r["value"])
        expected = [obj is not None] + [string_field(obj, k) for k in keys]
        got = [r["is_record"]] + [r[k] for k in keys]
        if expected != got:
            mismatches.append((r["line_id"], expected, got))
    assert not mismatches, mismatches[:3]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_parse_tweets_matches_python(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    lines = landed_lines(spark, folder).collect()
    expected = Counter()
    for r in lines:
        obj = json_object(r["value"])
        t, l = string_field(obj, "text"), string_field(obj, "lang")
        if t is not None and l in ("en", "es"):
            expected[(r["line_id"], r["value"], t, l)] += 1
    out = parsing.parse_tweets(spark, folder)
    assert out.columns == ["line_id", "delivery_file", "arrived_at", "partition_key", "value", "tweet", "lang"]
    got = Counter((r["line_id"], r["value"], r["tweet"], r["lang"]) for r in out.collect())
    assert got == expected


def test_parse_steps_are_consistent(spark, sf01):
    extracted = parsing.extract_tweet_fields(spark, sf01)
    n_lines = landed_lines(spark, sf01).count()
    assert extracted.count() == n_lines
    with_text = parsing.drop_missing_text(spark, sf01)
    assert with_text.filter(F.col("tweet").isNull()).count() == 0
    assert with_text.count() == extracted.filter(F.col("tweet").isNotNull()).count()
    langs = parsing.keep_target_languages(spark, sf01)
    assert {r["lang"] for r in langs.select("lang").distinct().collect()} <= {"en", "es"}
    everything = parsing.parse_all_languages(spark, sf01)
    assert everything.count() == with_text.count()
    examples = parsing.build_labeled_examples(spark, sf01)
    parsed = parsing.parse_tweets(spark, sf01)
    assert examples.count() == parsed.count()
    assert examples.filter(F.col("text").isNull()).count() == 0


def test_language_labels(spark, sf01):
    for r in parsing.encode_language_label(spark, sf01).collect():
        assert r["label"] == label_of(r["lang"])


def test_quarantine_is_the_complement_of_records(spark, odd):
    lines = landed_lines(spark, odd)
    quarantined = parsing.malformed_line_quarantine(spark, odd)
    expected = Counter(
        (r["line_id"], r["value"]) for r in lines.collect() if json_object(r["value"]) is None
    )
    assert Counter((r["line_id"], r["value"]) for r in quarantined.collect()) == expected


def test_dedupe_keeps_one_row_per_line_id(spark, odd):
    lines = landed_lines(spark, odd)
    out = parsing.dedupe_landed_lines(spark, odd)
    assert out.count() == lines.select("line_id").distinct().count()
    assert out.exceptAll(lines).count() == 0


def test_preview_rows_are_parsed_rows(spark, sf01):
    preview = parsing.preview_rows(spark, sf01).collect()
    parsed = Counter(tuple(r) for r in parsing.parse_tweets(spark, sf01).select("line_id", "tweet", "lang").collect())
    assert len(preview) == min(20, sum(parsed.values()))
    for row, n in Counter(tuple(r) for r in preview).items():
        assert parsed[row] >= n


def test_parser_stage_checks_its_input(spark):
    bad = spark.createDataFrame([(1,)], "value INT")
    with pytest.raises(TypeError):
        FeedRecordParser().transform(bad)
    clash = spark.createDataFrame([("{}", "x")], "value STRING, lang STRING")
    with pytest.raises(ValueError):
        FeedRecordParser().transform(clash)


def test_parser_stage_saves_and_loads(spark, edge, scratch):
    stage = FeedRecordParser(languages=["en"])
    stage.write().save(f"{scratch}/parser")
    loaded = FeedRecordParser.load(f"{scratch}/parser")
    assert loaded.getOrDefault(loaded.languages) == ["en"]
    assert sorted(r["id"] for r in loaded.transform(edge).collect()) == [1, 6, 9, 17, 22]


def test_malformed_lines_get_one_reason(spark, edge):
    _, bad = records.quarantine_split(edge)
    got = {r["id"]: r["reason"] for r in bad.select("id", records.malformed_reason(F.col("value")).alias("reason")).collect()}
    expected = {
        13: "cut_off_or_invalid",
        14: "blank",
        15: "top_level_array",
        16: "non_standard_json",
        18: "trailing_content",
        19: "null",
        21: "byte_order_mark",
        23: "trailing_content",
        24: "trailing_content",
        25: "not_an_object",
        26: "markup",
        28: "trailing_content",
        29: "blank",
        30: "not_an_object",
        31: "cut_off_or_invalid",
        32: "non_standard_json",
        33: "cut_off_or_invalid",
        34: "trailing_content",
        36: "blank",
    }
    assert {i: got[i] for i in expected} == expected
    assert set(got) == {i for i, _, _, _, ok in EDGE_LINES if not ok}


def test_quarantine_reasons_add_up_per_file(spark, odd):
    from feedlang.plans import profiling

    reasons = profiling.quarantine_reasons(spark, odd).collect()
    assert {r["reason"] for r in reasons} <= set(records.MALFORMED_REASONS)
    per_file = Counter()
    for r in reasons:
        per_file[r["delivery_file"]] += r["n_lines"]
    quarantined = Counter(r["delivery_file"] for r in parsing.malformed_line_quarantine(spark, odd).collect())
    assert per_file == quarantined


def test_routing_feeds_quarantine_and_parse_from_one_pass(spark, odd):
    routed = parsing.route_and_write(spark, odd)
    parsed = parsing.routed_table(spark, routed, records.PARSED)
    cols = ["line_id", "delivery_file", "value", "tweet", "lang"]
    expected = Counter(tuple(r) for r in parsing.parse_tweets(spark, odd).select(*cols).collect())
    assert Counter(tuple(r) for r in parsed.select(*cols).collect()) == expected
    plan = records.route_lines(landed_lines(spark, odd))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_text_files_parse_with_their_file_names(spark, scratch):
    # Made-up delivery files: CRLF endings, a byte-order mark, a blank line and a notice.
    rows = [
        ("feed-a", '{"text":"hola","lang":"es"}\r'),
        ("feed-a", '\ufeff{"text":"bom","lang":"en"}'),
        ("feed-a", ""),
        ("feed-b", '{"delete":{"status":{"id":7}}}'),
        ("feed-b", '{"text":"hello","lang":"en"}'),
    ]
    landing = f"{scratch}/landing"
    spark.createDataFrame(rows, "delivery_file STRING, value STRING").repartition(1).write.partitionBy(
        "delivery_file"
    ).text(landing)
    out = parsing.parse_text_files(spark, landing).collect()
    assert sorted(tuple(r) for r in out) == [
        ("feed-a", '{"text":"hola","lang":"es"}', "hola", "es"),
        ("feed-b", '{"text":"hello","lang":"en"}', "hello", "en"),
    ]


def test_posts_are_deduplicated_by_id(spark, odd):
    lines = landed_lines(spark, odd).collect()
    posts = []
    for r in lines:
        obj = json_object(r["value"])
        t, l = string_field(obj, "text"), string_field(obj, "lang")
        if t is not None and l in ("en", "es"):
            posts.append((r["line_id"], string_field(obj, "id_str"), r["arrived_at"], l, t))
    by_id = {}
    for p in posts:
        if p[1] is not None:
            by_id.setdefault(p[1], []).append(p)
    expected = Counter((min(ps, key=lambda p: (p[2], p[0])), len(ps)) for ps in by_id.values())
    expected += Counter(((p, 1) for p in posts if p[1] is None))
    out = parsing.dedupe_posts_by_id(spark, odd).collect()
    got = Counter(((r["line_id"], r["id_str"], r["arrived_at"], r["lang"], r["tweet"]), r["n_copies"]) for r in out)
    assert got == expected
