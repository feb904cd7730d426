"""Threshold metrics against a hand-worked case, Spark's evaluator and brute force."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from leadlens.operators import metrics
from leadlens.plans import evaluation

HAND = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4


def scored(spark, rows):
    return spark.createDataFrame(rows, "score double, label double")


def test_hand_worked_thresholds(spark):
    conf = metrics.confusion(scored(spark, HAND))
    rows = {r["threshold"]: r for r in metrics.threshold_metrics(conf).collect()}
    assert (rows[1.0]["tp"], rows[1.0]["fp"]) == (3, 1)
    assert rows[1.0]["precision"] == 0.75 and rows[1.0]["recall"] == 0.6
    assert rows[1.0]["f1"] == pytest.approx(0.666667, abs=1e-6)
    assert rows[1.0]["f2"] == pytest.approx(0.625)
    assert rows[0.0]["f2"] == pytest.approx(0.833333, abs=1e-6)


def test_hand_worked_curves_and_areas(spark):
    conf = metrics.confusion(scored(spark, HAND))
    roc = [(r["fpr"], r["tpr"]) for r in metrics.roc_curve(conf).orderBy("point").collect()]
    assert roc == [(0.0, 0.0), (0.2, 0.6), (1.0, 1.0), (1.0, 1.0)]
    assert metrics.area_under_roc(conf).first()["area"] == pytest.approx(0.7)
    assert metrics.area_under_pr(conf, "first").first()["area"] == pytest.approx(0.7)
    assert metrics.area_under_pr(conf, "one").first()["area"] == pytest.approx(0.775)
    pr = [(r["recall"], r["precision"]) for r in metrics.pr_curve(conf).orderBy("point").collect()]
    assert pr == [(0.0, 1.0), (0.6, 0.75), (1.0, 0.5)]


def brute(rows):
    thresholds = sorted({s for s, _ in rows}, reverse=True)
    out = {}
    for t in thresholds:
        out[t] = (sum(1 for s, y in rows if s >= t and y > 0.5), sum(1 for s, y in rows if s >= t and y <= 0.5))
    return out


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_running_counts_match_brute_force(spark, buckets):
    rng = random.Random(buckets)
    rows = [(round(rng.random(), 2), float(rng.random() < 0.4)) for _ in range(600)]
    conf = metrics.confusion(scored(spark, rows), buckets=buckets).collect()
    expected = brute(rows)
    assert {r["threshold"]: (r["tp"], r["fp"]) for r in conf} == expected
    points = sorted(r["point"] for r in conf)
    assert points == list(range(1, len(expected) + 1))


def test_weights_equal_repeated_rows(spark):
    rows = [(0.3, 1.0, 4), (0.3, 0.0, 1), (0.9, 0.0, 2), (0.1, 1.0, 1)]
    weighted = spark.createDataFrame(rows, "score double, label double, weight long")
    repeated = scored(spark, [(s, y) for s, y, w in rows for _ in range(w)])
    a = metrics.summary(metrics.confusion(weighted, weight="weight")).first()
    b = metrics.summary(metrics.confusion(repeated)).first()
    assert a == b


def test_areas_match_spark_evaluator(spark):
    rng = random.Random(7)
    rows = [(s, float(rng.random() < s)) for s in (rng.random() for _ in range(3000))]
    df = scored(spark, rows)
    conf = metrics.confusion(df)
    roc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(df)
    pr = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0,
                                       metricName="areaUnderPR").evaluate(df)
    assert metrics.area_under_roc(conf).first()["area"] == pytest.approx(roc, abs=1e-9)
    assert metrics.area_under_pr(conf, "first").first()["area"] == pytest.approx(pr, abs=1e-9)


def test_edge_cases_without_one_class(spark):
    conf = metrics.confusion(scored(spark, [(0.5, 0.0), (0.2, 0.0)]))
    r = metrics.threshold_metrics(conf).orderBy("threshold").first()
    assert r["recall"] == 0.0 and r["f1"] == 0.0
    conf = metrics.confusion(scored(spark, [(0.5, 1.0), (0.2, 1.0)]))
    assert metrics.area_under_roc(conf).first()["area"] == pytest.approx(1.0)


def test_approx_areas_within_bound(spark):
    rng = random.Random(11)
    rows = [(s, float(rng.random() < s)) for s in (rng.random() for _ in range(20000))]
    rows += [(0.5, 1.0)] * 300 + [(0.5, 0.0)] * 300
    df = scored(spark, rows)
    conf = metrics.confusion(df)
    for curve, exact in (("roc", metrics.area_under_roc(conf)), ("pr", metrics.area_under_pr(conf))):
        approx = metrics.approx_area(df, curve, bins=200).first()["area"]
        assert approx == pytest.approx(exact.first()["area"], abs=0.005)


def test_approximate_jobs_are_close_to_the_exact_ones(spark, small):
    for approximate, exact in (
        (evaluation.approx_area_under_roc, evaluation.area_under_roc), (evaluation.approx_area_under_pr, evaluation.area_under_pr)
    ):
        assert abs(approximate(spark, small).first()["area"] - exact(spark, small).first()["area"]) < 0.005
