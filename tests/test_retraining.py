"""A newer model replaces the saved one only if it does better (all posts are made up)."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from feedlang.operators import saved_models
from feedlang.plans import classification, retraining
from feedlang.schemas import LANDED_LINES

WORDS = {"en": "the weather house with thing", "es": "el tiempo casa que cuando"}


def write_feed(spark, folder, days, right=lambda day: True):
    """Forty posts a day; where ``right`` says no, their labels are swapped."""
    rows = []
    for day in days:
        for n in range(40):
            lang, other = ("en", "es") if n % 2 else ("es", "en")
            value = json.dumps({"text": f"{WORDS[lang]} {n}", "lang": lang if right(day) else other})
            rows.append((day * 100 + n, "file", datetime(2026, 3, day, 12), None, value))
    spark.createDataFrame(rows, LANDED_LINES).write.parquet(f"{folder}/tweet_lines.parquet")
    return folder


def test_first_model_then_only_better_ones(spark, scratch):
    path = f"{scratch}/model"
    bad = write_feed(spark, f"{scratch}/bad", [10, 25], right=lambda day: day != 10)
    good = write_feed(spark, f"{scratch}/good", [10, 25])
    first = retraining.retrain_and_promote_model(spark, bad, path).first()
    assert (first["n_test"], first["current_auc"], first["promoted"]) == (40, None, True) and first["new_auc"] < 0.1
    better = retraining.retrain_and_promote_model(spark, good, path).first()
    assert better["current_auc"] == first["new_auc"] and better["new_auc"] > 0.9 and better["promoted"]
    equal = retraining.retrain_and_promote_model(spark, good, path).first()
    assert equal["current_auc"] == equal["new_auc"] == better["new_auc"] and not equal["promoted"]
    scored = classification.score_with_existing_model(spark, good, path)
    assert scored.where("prediction = 1").count() == 40


def test_nothing_is_promoted_without_rows_to_learn_from_or_to_score(spark, scratch):
    early = write_feed(spark, f"{scratch}/early", [3])
    late = write_feed(spark, f"{scratch}/late", [28])
    assert tuple(retraining.retrain_and_promote_model(spark, early, f"{scratch}/model").first()) == (0, None, None, False)
    assert tuple(retraining.retrain_and_promote_model(spark, late, f"{scratch}/model").first()) == (40, None, None, False)
    with pytest.raises(FileNotFoundError):
        classification.score_with_existing_model(spark, late, f"{scratch}/model")


def test_a_failed_promotion_leaves_the_model_in_use(spark, scratch, monkeypatch):
    feed, path = write_feed(spark, f"{scratch}/feed", [10, 25]), f"{scratch}/model"
    classification.saved_language_model(spark, feed, path)
    before = classification.score_with_existing_model(spark, feed, path).collect()
    new = retraining.model_of_earlier_posts(spark, feed, "2026-03-22T00:00:00Z")
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            saved_models.promote_model(spark, new, path)
    assert sorted(classification.score_with_existing_model(spark, feed, path).collect()) == sorted(before)
    saved_models.promote_model(spark, new, path)
    assert saved_models.load_model(spark, path).stages[-1].toDebugString.split("\n")[1:] == new.stages[-1].toDebugString.split("\n")[1:]
