"""Laws of drift reports, model tuning, model refresh and the recommendation backtest."""

import pytest
from pyspark.sql import functions as F

from leadlens import sources
from leadlens.functions.hashing import is_train
from leadlens.operators.drift import greatest_distance
from leadlens.plans import drift, inputs, propensity


def test_distance_by_hand(spark):
    rows = [("a", 1.0, 1, 0), ("a", 2.0, 1, 1), ("a", 3.0, 0, 1), ("b", 1.0, 5, 10), ("b", 9.0, 1, 2), ("c", 1.0, 4, 0), ("c", 2.0, 0, 3), ("d", 1.0, 0, 3)]
    found = dict(map(tuple, greatest_distance(spark.createDataFrame(rows, "feature string, value double, old long, new long")).collect()))
    assert found == {"a": 0.5, "b": pytest.approx(0), "c": 1.0, "d": None}


def test_drift_is_symmetric_and_ignores_repetition(spark, small, tmp_path):
    def distances(old, new):
        old.write.mode("overwrite").parquet(f"{tmp_path}/old_leads.parquet")
        new.write.mode("overwrite").parquet(f"{tmp_path}/new_leads.parquet")
        return {r["feature"]: pytest.approx(r["distance"]) for r in drift.lead_feature_drift(spark, str(tmp_path)).collect()}

    old, new = sources.old_leads(spark, small), sources.new_leads(spark, small)
    plain = distances(old, new)
    assert len(plain) == 18 and distances(new, old.union(old)) == plain
    assert distances(old, old) == dict.fromkeys(plain, 0.0)


def test_tuning_validates_every_training_row_once(spark, small):
    rows = propensity.propensity_tuning_job(spark, small).collect()
    total = inputs.labeled_weighted_features(spark, small).where("is_train").agg(F.sum("weight")).first()[0]
    mean = {}
    for depth in (3, 5, 7):
        own = [r for r in rows if r["max_depth"] == depth]
        assert [r["fold"] for r in own] == [0, 1, 2] and sum(r["validation_rows"] for r in own) == total
        assert all(r["train_rows"] + r["validation_rows"] == total for r in own)
        mean[depth] = sum(r["area_under_roc"] for r in own) / 3
    assert min(mean.values()) >= 0.6
    assert {r["max_depth"] for r in rows if r["chosen"]} == {max(mean, key=mean.get)}


def test_refresh_rates_both_models_on_the_same_customers(spark, small):
    current, refreshed = propensity.propensity_refresh_job(spark, small).orderBy("model").collect()
    assert (current["model"], refreshed["model"]) == ("current", "refreshed")
    same = ("test_rows", "positives", "negatives")
    assert [current[c] for c in same] == [refreshed[c] for c in same]
    assert current["train_rows"] < refreshed["train_rows"]
    assert min(current["area_under_roc"], refreshed["area_under_roc"]) >= 0.6
