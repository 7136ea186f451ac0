"""Splits, forest shape, predictions and the classifier jobs' laws."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlang.operators import training
from feedlang.plans import classification, parsing


def test_keyed_split_matches_md5_rule(spark, sf01):
    out = classification.keyed_train_test_split(spark, sf01).collect()
    for r in out:
        h = int(hashlib.md5(f"42:{r['line_id']}".encode()).hexdigest()[:8], 16)
        assert r["split"] == ("train" if h % 100 < 70 else "test")
    assert len(out) == parsing.build_labeled_examples(spark, sf01).count()


def test_keyed_split_survives_repartitioning(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "line_id")
    a = {r["line_id"]: r["split"] for r in training.keyed_split(df).collect()}
    b = {r["line_id"]: r["split"] for r in training.keyed_split(df.repartition(7)).collect()}
    assert a == b


def test_random_split_is_disjoint_and_complete(spark, sf01):
    out = classification.split_train_test(spark, sf01, seed=7).collect()
    examples = parsing.build_labeled_examples(spark, sf01).collect()
    assert Counter((r["line_id"], r["text"], r["label"]) for r in out) == Counter(tuple(r) for r in examples)
    assert {r["split"] for r in out} == {"train", "test"}


def test_random_split_share_on_many_rows(spark):
    df = spark.range(0, 20000)
    share = training.random_split(df, seed=3).filter(F.col("split") == "train").count() / 20000
    assert abs(share - 0.7) < 0.03


def test_keyed_folds(spark):
    df = spark.range(0, 9000).withColumnRenamed("id", "line_id")
    sizes = Counter(r["fold"] for r in training.keyed_folds(df).collect())
    assert set(sizes) == {0, 1, 2}
    assert all(0.30 <= n / 9000 <= 0.37 for n in sizes.values())


@pytest.fixture(scope="module")
def predictions(spark, data_dir):
    return classification.predict_language(spark, f"{data_dir}/sf0.01").collect()


def test_forest_shape(spark, sf01):
    trees = classification.fit_language_forest(spark, sf01).collect()
    assert sorted(r["tree_id"] for r in trees) == list(range(10))
    for r in trees:
        assert 0 <= r["depth"] <= 5
        assert r["num_nodes"] % 2 == 1
        assert 2 * r["depth"] + 1 <= r["num_nodes"] <= 2 ** (r["depth"] + 1) - 1
    importance = classification.forest_feature_importance(spark, sf01).collect()
    assert sorted(r["bucket"] for r in importance) == list(range(20))
    assert all(0.0 <= r["importance"] <= 1.0 for r in importance)
    assert sum(r["importance"] for r in importance) == pytest.approx(1.0)


def test_prediction_laws(spark, sf01, predictions):
    test_rows = classification.keyed_train_test_split(spark, sf01).filter(F.col("split") == "test").count()
    assert len(predictions) == test_rows
    for r in predictions:
        assert 0.0 <= r["prob_en"] <= 1.0 and 0.0 <= r["prob_es"] <= 1.0
        assert r["prob_en"] + r["prob_es"] == pytest.approx(1.0)
        assert r["prediction"] == (1.0 if r["prob_es"] > r["prob_en"] else 0.0)


def test_confusion_accuracy_and_errors_agree(spark, sf01, predictions):
    confusion = classification.confusion_matrix(spark, sf01).collect()
    assert sum(r["n_rows"] for r in confusion) == len(predictions)
    acc = classification.holdout_accuracy(spark, sf01).collect()[0]
    right = sum(1 for r in predictions if r["prediction"] == float(r["label"]))
    assert acc["n_test"] == len(predictions)
    assert acc["accuracy"] == pytest.approx(right / len(predictions))
    assert acc["error_rate"] == pytest.approx(1 - right / len(predictions))
    wrong = classification.misclassified_examples(spark, sf01).collect()
    assert len(wrong) == len(predictions) - right
    for r in wrong:
        assert (r["prob_es"] > 0.5) == (r["label"] == 0)


def test_training_job_reports_sizes_and_auc(spark, sf01):
    r = classification.train_language_classifier(spark, sf01).collect()[0]
    assert r["n_train"] + r["n_test"] == r["n_examples"] == parsing.build_labeled_examples(spark, sf01).count()
    assert 0.0 <= r["auc"] <= 1.0


def test_documents_classifier_counts_and_quality(spark, sf01):
    r = classification.classify_documents_language(spark, sf01).collect()[0]
    assert (r["n_train"], r["n_test"]) == (514, 212)
    assert r["auc"] >= 0.9


def test_saved_model_scores_like_the_fitted_one(spark, sf01, scratch):
    scored = classification.batch_score_with_saved_model(spark, sf01, model_path=f"{scratch}/model")
    assert scored.count() == parsing.parse_tweets(spark, sf01).count()
    from pyspark.ml import PipelineModel

    reloaded = PipelineModel.load(f"{scratch}/model")
    forest = training.forest_of(reloaded)
    assert forest.getNumTrees == 10
    assert reloaded.stages[1].getNumFeatures() == 20
    examples = parsing.build_labeled_examples(spark, sf01)
    again = training.class_probabilities(reloaded.transform(examples)).select("line_id", "prob_es").collect()
    by_line = {r["line_id"]: r["prob_es"] for r in scored.collect()}
    for r in again:
        assert by_line[r["line_id"]] == pytest.approx(r["prob_es"])


def test_cross_validation_and_time_split(spark, sf01):
    n = parsing.build_labeled_examples(spark, sf01).count()
    folds = classification.cross_validated_auc(spark, sf01).collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2]
    assert sum(r["n_test"] for r in folds) == n
    assert all(r["n_train"] + r["n_test"] == n for r in folds)
    later = classification.score_later_lines(spark, sf01).collect()[0]
    assert later["n_train"] + later["n_test"] == n


def test_tuning_reports_every_setting(spark, sf01):
    rows = classification.tune_buckets_and_trees(spark, sf01).collect()
    assert sorted((r["num_buckets"], r["num_trees"]) for r in rows) == [
        (20, 10), (20, 50), (200, 10), (200, 50), (2000, 10), (2000, 50)
    ]
    assert all(0.0 <= r["auc"] <= 1.0 for r in rows)


def test_examples_are_spread_by_the_memory_that_forests_need(spark, monkeypatch):
    rows = spark.range(1000).coalesce(1)
    assert training.spread_examples(rows, 2000, 50).rdd.getNumPartitions() == 1
    monkeypatch.setattr(training, "TASK_BYTES", 1 << 20)
    spread = training.spread_examples(rows, 2000, 50)
    sizes = [len(part) for part in spread.rdd.glom().collect()]
    assert sum(sizes) == 1000 and max(sizes) * 4 * 2050 < 1.1 * (1 << 20)
