"""Metrics: golden AUC cases, and the metric jobs against brute-force Python over length scores."""

from __future__ import annotations

from collections import Counter

import pytest
from feedlang.plans import evaluation as metric_jobs
from feedlang.plans import parsing


def _scored(spark, rows):
    return spark.createDataFrame(rows, "score DOUBLE, label DOUBLE")


def _python_curve(pairs):
    by_score = {}
    for s, y in pairs:
        p, n = by_score.get(s, (0, 0))
        by_score[s] = (p + (y == 1), n + (y == 0))
    P = sum(p for p, _ in by_score.values())
    N = sum(n for _, n in by_score.values())
    points, tp, fp = [], 0, 0
    for s in sorted(by_score, reverse=True):
        tp += by_score[s][0]
        fp += by_score[s][1]
        points.append((s, tp, fp))
    return points, P, N


@pytest.fixture(scope="module")
def length_pairs(spark, data_dir):
    examples = parsing.build_labeled_examples(spark, f"{data_dir}/sf0.01").collect()
    return [(float(len(r["text"])), r["label"]) for r in examples]


def test_exact_auc_matches_python(spark, sf01, length_pairs):
    points, P, N = _python_curve(length_pairs)
    counts = Counter(length_pairs)
    neg_below = 0
    total = 0.0
    for s in sorted({s for s, _ in length_pairs}):
        pos, neg = counts[(s, 1)], counts[(s, 0)]
        total += pos * (neg_below + neg / 2)
        neg_below += neg
    expected = total / (P * N)
    got = metric_jobs.roc_auc_score(spark, sf01).collect()[0]["auc"]
    assert got == pytest.approx(expected, abs=1e-12)
    binned = metric_jobs.binned_roc_auc(spark, sf01).collect()[0]["auc"]
    assert abs(binned - expected) <= 0.01


def test_roc_points_match_python(spark, sf01, length_pairs):
    points, P, N = _python_curve(length_pairs)
    expected = {s: (tp / P, fp / N) for s, tp, fp in points}
    got = {r["threshold"]: (r["tpr"], r["fpr"]) for r in metric_jobs.roc_curve_points(spark, sf01).collect()}
    assert set(got) == set(expected)
    for s in expected:
        assert got[s] == pytest.approx(expected[s], abs=1e-12)
    lowest = min(got)
    assert got[lowest] == (1.0, 1.0)


def test_pr_auc_matches_python(spark, sf01, length_pairs):
    points, P, _ = _python_curve(length_pairs)
    area = 0.0
    prev_r, prev_p = 0.0, points[0][1] / (points[0][1] + points[0][2])
    for _, tp, fp in points:
        r, p = tp / P, tp / (tp + fp)
        area += (r - prev_r) * (p + prev_p) / 2
        prev_r, prev_p = r, p
    got = metric_jobs.pr_auc_score(spark, sf01).collect()[0]["pr_auc"]
    assert got == pytest.approx(area, abs=1e-9)
