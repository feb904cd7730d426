"""Fitted models checked by their laws on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from leadlens.functions.hashing import is_train
from leadlens.operators import clustering, metrics
from leadlens.operators.features import item
from leadlens.plans import inputs, propensity, segmentation
from leadlens.specs import SALES


def test_boosted_trees(spark, small):
    trees = propensity.gbt_train(spark, small).orderBy("tree_index").collect()
    assert len(trees) == 10 and all(t["depth"] <= 5 for t in trees)
    assert trees[0]["weight"] == 1.0 and all(t["weight"] == pytest.approx(0.1) for t in trees[1:])
    holdout = propensity.gbt_score_holdout(spark, small)
    assert {r["score"] for r in holdout.select("score").distinct().collect()} <= {0.0, 1.0}
    assert "_salt" not in holdout._jdf.queryExecution().optimizedPlan().toString()  # rows are scored before they are repeated
    labelled = inputs.labeled_features(spark, small).where(~is_train(F.col("customer_id"), inputs.SEED)).select("customer_id", "label")
    assert holdout.select("customer_id", "label").exceptAll(labelled).isEmpty() and holdout.count() == labelled.count()
    scores = propensity.new_lead_scores(spark, small)
    bad = scores.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0
    summary = propensity.propensity_job(spark, small).first()
    assert 0.0 <= summary["area_under_roc"] <= 1.0 and 0.0 <= summary["area_under_pr"] <= 1.0


def test_model_ranks_held_out_buyers_first(spark, small):
    curve = propensity.propensity_model_scores_evaluation(spark, small)
    points = curve.orderBy(F.desc("threshold")).select("fpr", "recall").collect()
    area, x, y = 0.0, 0.0, 0.0
    for fpr, recall in points:
        area += (fpr - x) * (recall + y) / 2
        x, y = fpr, recall
    assert (x, y) == (1.0, 1.0)
    assert area >= 0.6


def test_segmentation_laws(spark, small):
    report = segmentation.lead_segmentation_job(spark, small).collect()
    assert len(report) <= 7
    train = inputs.converted_features(spark, small).filter("is_train")
    total = train.agg(F.sum("weight")).first()[0]
    assert sum(r["size"] for r in report) == total
    centres = [r["center"] for r in report]
    cost = clustering.cost(train, centres, weight="weight").first()["cost"]
    assert report[0]["cost"] == pytest.approx(cost, rel=1e-9)
    rows = train.collect()
    dim = len(rows[0]["features"])
    mean = [sum(r["features"][i] * r["weight"] for r in rows) / total for i in range(dim)]
    assert cost < clustering.cost(train, [mean], weight="weight").first()["cost"]


def test_sales_segmentation_catalogue(spark, small):
    report = segmentation.sales_segmentation_job(spark, small).collect()
    assert len(report) <= 7
    split = inputs.sales_split(spark, small)
    assert sum(r["size"] for r in report) == split.filter("is_train").count()
    centres = [r["center"] for r in report]
    assert report[0]["cost"] == pytest.approx(clustering.cost(split.filter("is_train"), centres).first()["cost"], rel=1e-9)
    test = clustering.assign(split.filter("not is_train"), centres).select("cluster", item("features", SALES).alias("item"))
    assert sum(r["catalog_items"] for r in report) == test.distinct().count()
