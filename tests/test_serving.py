"""Laws of serving saved models, expected buyers, model drivers and the number of segments."""

import pytest
from pyspark.sql import functions as F

from leadlens import sources
from leadlens.operators import clustering
from leadlens.plans import inputs, labeling, propensity, segmentation, serving


def test_saved_models_serve_new_leads_alone(spark, small, tmp_path):
    models = str(tmp_path / "models")
    serving.save_models(spark, small, models)
    sources.new_leads(spark, small).write.parquet(f"{tmp_path}/new_leads.parquet")
    leads = sources.new_leads(spark, str(tmp_path))  # a folder without old leads and sales
    served = serving.serve(leads, models).collect()
    assert sorted(served, key=repr) == sorted(serving.serve(leads, models).collect(), key=repr) and len(served) == leads.count()
    scores = {(r["customer_id"], r["probability"], r["prediction"]) for r in served}
    assert scores == {tuple(r) for r in propensity.new_lead_scores(spark, small).collect()}
    assert len({(r["cluster"], tuple(r["center"])) for r in served}) == len({r["cluster"] for r in served}) <= 7
    with pytest.raises(Exception, match="exists"):
        serving.save_models(spark, small, models)


def test_responders_score_higher(spark, small):
    scores = propensity.new_lead_scores(spark, small).groupBy("customer_id").agg(F.avg("probability").alias("p"))
    answer = inputs.new_leads(spark, small).select("customer_id", "campaign_response").distinct()
    mean = dict(answer.join(scores, "customer_id").groupBy("campaign_response").agg(F.avg("p")).collect())
    assert mean["10"] > mean["01"]


def test_training_predictions_beat_the_majority(spark, small):
    train = inputs.labeled_weighted_features(spark, small).where("is_train")
    scored = propensity.propensity.score(propensity.fit_model(spark, small), train)
    total, right, buyers = scored.agg(
        F.sum("weight"), F.sum(F.when(F.col("prediction") == F.col("label"), F.col("weight"))), F.sum(F.col("label") * F.col("weight"))
    ).first()
    assert right / total >= max(buyers, total - buyers) / total + 0.05


def test_expected_buyers_cover_all_customers(spark, small):
    rows = propensity.expected_buyers_job(spark, small).orderBy("from_score").collect()
    rates = [r["rate"] for r in rows]
    assert rates == sorted(set(rates))
    tested = labeling.train_test_split(spark, small).where("not is_train and customer_id is not null")
    count, buyers = tested.agg(F.count_distinct("customer_id"), F.count_distinct(F.when(F.col("label") == 1, F.col("customer_id")))).first()
    assert (sum(r["customers"] for r in rows), sum(r["buyers"] for r in rows)) == (count, buyers)
    assert sum(r["new_customers"] for r in rows) == inputs.new_leads(spark, small).where("customer_id is not null").select("customer_id").distinct().count()


def test_drivers_of_the_model(spark, small):
    rows = propensity.propensity_drivers(spark, small).collect()
    assert len(rows) == 18 and len({r["base_area"] for r in rows}) == 1
    scored = propensity.propensity_model_scores_evaluation(spark, small).orderBy(F.desc("threshold")).collect()
    points = [(0.0, 0.0), *((r["fpr"], r["recall"]) for r in scored)]
    area = sum((x - w) * (y + v) / 2 for (w, v), (x, y) in zip(points, points[1:]))
    assert rows[0]["base_area"] == pytest.approx(area) and area >= 0.7
    assert all(r["loss"] == 0 for r in rows if r["splits"] == 0) and max(r["loss"] for r in rows) > 0
    trees = propensity.gbt_train(spark, small).collect()
    assert sum(r["splits"] for r in rows) == sum((t["nodes"] - 1) // 2 for t in trees)
    assert sorted(rows) == sorted(propensity.propensity_drivers(spark, small).collect())


def test_number_of_segments(spark, small):
    rows = segmentation.segment_count_job(spark, small).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(2, 13)) and all(len(r["centers"]) <= r["k"] for r in rows)
    assert [r["k"] for r in rows if r["chosen"]] == [max(rows, key=lambda r: (r["silhouette"], -r["k"]))["k"]]
    train = inputs.converted_features(spark, small).where("is_train")
    assert rows[3]["cost"] == pytest.approx(clustering.cost(train, rows[3]["centers"], weight="weight").first()["cost"])
    assert all(-1 <= r["silhouette"] <= 1 for r in rows) and rows[-1]["cost"] < rows[0]["cost"]
