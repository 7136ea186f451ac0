"""The classifier of all languages, completed labels, and scoring with saved or checked languages.

All posts written here are made up.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from feedlang.operators import training
from feedlang.plans import classification, indexing, languages, parsing
from feedlang.schemas import LANDED_LINES

WORDS = {"en": "the weather house with thing", "es": "el tiempo casa que cuando", "ja": "\u5929\u6c17 \u306e \u5bb6"}


@pytest.fixture()
def write_lines(spark, scratch):
    def write(records, checks=()):
        rows = [(number, "file", None, None, json.dumps(record)) for number, record in enumerate(records)]
        spark.createDataFrame(rows, LANDED_LINES).write.parquet(f"{scratch}/tweet_lines.parquet")
        checked = spark.createDataFrame(list(checks), "line_id long, checked_lang string")
        checked.write.parquet(f"{scratch}/language_checks.parquet")
        return scratch

    return write


def made_up_posts(count: int, langs=("en", "es", "ja")) -> list[dict]:
    return [{"text": f"{WORDS[langs[n % len(langs)]]} {n}", "lang": langs[n % len(langs)]} for n in range(count)]


def test_languages_are_told_apart(spark, write_lines):
    folder = write_lines([*made_up_posts(120), {"text": "x", "lang": None}, {"lang": "en"}])
    posts = parsing.parse_all_languages(spark, folder).where("lang is not null")
    expected = {r["lang"]: r["count"] for r in training.keyed_split(posts).where("split = 'test'").groupBy("lang").count().collect()}
    rows = languages.train_all_languages_classifier(spark, folder).collect()
    assert {r["lang"]: (r["n_test"], r["n_predicted"], r["n_right"]) for r in rows} == {k: (n, n, n) for k, n in expected.items()}


def test_held_out_languages_beat_the_commonest(spark, data_dir):
    rows = languages.train_all_languages_classifier(spark, f"{data_dir}/sf0.1").collect()
    total = sum(r["n_test"] for r in rows)
    assert all(r["n_right"] <= min(r["n_test"], r["n_predicted"]) for r in rows)
    assert sum(r["n_predicted"] for r in rows) <= total
    assert sum(r["n_right"] for r in rows) / total > max(r["n_test"] for r in rows) / total + 0.05


def test_missing_labels_are_predicted(spark, write_lines):
    odd = [{"text": WORDS["es"], "lang": lang} for lang in (None, " \t", "ES\n", "\u00c9S", "x y ")]
    folder = write_lines(made_up_posts(120) + odd)
    rows = {r["line_id"]: r for r in languages.complete_language_labels(spark, folder).collect()}
    assert [rows[n]["label"] for n in range(120, 125)] == [None, None, "es", "\u00c9s", "x y"]
    assert [rows[n]["language"] for n in range(120, 125)] == ["es", "es", "es", "\u00c9s", "x y"]
    assert len({rows[n]["predicted"] for n in range(120, 125)}) == 1 and len(rows) == 125


def test_feeds_without_labels(spark, write_lines):
    folder = write_lines([{"text": "a"}, {"text": "b", "lang": None}])
    assert languages.train_all_languages_classifier(spark, folder).count() == 0
    assert [tuple(r)[1:] for r in languages.complete_language_labels(spark, folder).collect()] == [(None, None, None)] * 2
    assert tuple(classification.train_language_classifier(spark, folder).first()) == (0, 0, 0, 0.0)
    assert tuple(classification.evaluate_on_checked_languages(spark, folder).first()) == (0, None, None, None)


def test_saved_model_scores_posts_without_labels(spark, sf01, write_lines, scratch):
    model = f"{scratch}/model"
    folder = write_lines([{"text": WORDS["es"]}, {"text": WORDS["es"], "lang": "fr"}, {"lang": "es"}, {"text": ""}])
    with pytest.raises(FileNotFoundError):
        classification.score_with_existing_model(spark, folder, model)
    classification.saved_language_model(spark, sf01, model)
    rows = {r["line_id"]: r for r in classification.score_with_existing_model(spark, folder, model).collect()}
    assert sorted(rows) == [0, 1, 3] and rows[0]["prob_es"] == rows[1]["prob_es"]
    assert all(r["prediction"] == float(r["prob_es"] > 0.5) for r in rows.values())


def test_checked_lines_are_measured_and_never_trained_on(spark, write_lines, monkeypatch):
    """The feed calls every checked Spanish post English; a model that learned from them would too."""
    posts = made_up_posts(200, ("en", "es"))
    wrong = [{"text": f"{WORDS['es']} {n}", "lang": "en"} for n in range(100)]
    checks = [(200 + n, "es") for n in range(100)] + [(0, "en"), (1, None), (2, "fr"), (999, "en")]
    trained = []
    fit = classification.fit_on
    monkeypatch.setattr(classification, "fit_on", lambda train: trained.append(train.count()) or fit(train))
    row = classification.evaluate_on_checked_languages(spark, write_lines(posts + wrong, checks)).first()
    assert tuple(row) == (101, pytest.approx(1 / 101), 1.0, 1.0) and trained == [197]


def test_accuracy_on_checked_posts(spark, data_dir):
    row = classification.evaluate_on_checked_languages(spark, f"{data_dir}/sf0.1").first()
    assert row["n_checked"] >= 500 and row["model_accuracy"] >= 0.85 and row["auc"] >= 0.8


def test_whole_text_of_long_posts(spark, write_lines):
    posts = [
        {"text": "cut", "lang": "en", "extended_tweet": {"full_text": "whole"}, "full_text": "other"},
        {"full_text": "", "text": "short", "lang": "es"},
        {"text": "short", "lang": "en", "extended_tweet": "none", "full_text": 5},
        {"text": 1, "lang": "en", "extended_tweet": {"full_text": None}},
        {"text": "short", "lang": "en", "retweeted_status": {"full_text": "inner"}},
        {"extended_tweet": {"full_text": "whole"}, "lang": "fr"},
    ]
    rows = parsing.parse_full_text(spark, write_lines(posts)).collect()
    assert {r["line_id"]: r["full_text"] for r in rows} == {0: "whole", 1: "", 2: "short", 4: "short"}


def test_author_index_needs_its_column(spark, scratch):
    lines = spark.range(1).select(F.col("id").alias("line_id"), F.lit("{}").alias("value"))
    lines.write.parquet(f"{scratch}/tweet_lines.parquet")
    with pytest.raises(ValueError, match="partition_key"):
        indexing.index_author_keys(spark, scratch)


def test_saved_index_is_used_again(spark, sf01, scratch):
    first = indexing.reapply_saved_language_index(spark, sf01, model_path=f"{scratch}/index").collect()
    again = indexing.reapply_saved_language_index(spark, sf01, model_path=f"{scratch}/index").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
