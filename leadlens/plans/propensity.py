"""Propensity jobs: train boosted trees on labelled leads, score hold-out and new leads.

Training uses the weighted labelled set: identical (features, label) rows are
folded into one row whose weight counts them, so the fit sees every labelled
row without the per-sale fan-out.  The fitted model is saved under a new run
folder and kept for the session, so the reports share one fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import sources
from leadlens.functions.hashing import split_bucket
from leadlens.operators import calibration, importance, ingest, metrics, propensity
from leadlens.plans import evaluation, inputs
from leadlens.session import run_folder, saved
from leadlens.specs import LEADS, SALES


def fit_model(spark: SparkSession, folder: str):
    """Boosted trees fitted on the training customers; saved once per session and folder."""
    def build():
        train = inputs.labeled_weighted_features(spark, folder).filter("is_train")
        model = propensity.fit(train, seed=inputs.SEED, weight="weight")
        propensity.save(model, f"{run_folder(spark, 'propensity')}/model")
        return model
    return inputs.memo(spark, folder, "gbt", build)


def gbt_train(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tree of the fitted model: index, depth, nodes, weight."""
    return propensity.trees(spark, fit_model(spark, folder))


def gbt_score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id, label and predicted class of every hold-out labelled row."""
    rows = inputs.labeled_weighted_features(spark, folder).where("not is_train")
    scored = propensity.score(fit_model(spark, folder), rows).select("customer_id", "label", F.col("prediction").alias("score"), "weight")
    return importance.repeated(scored).drop("copy")


def new_lead_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of conversion and predicted class of every new lead row.

    The scores are written to a new run folder and read back.
    """
    scored = propensity.score(fit_model(spark, folder), inputs.new_lead_features(spark, folder))
    out = f"{run_folder(spark, 'new-lead-scores')}/scores"
    scored.select("customer_id", "probability", "prediction").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def propensity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, score the hold-out customers by predicted class and report quality.

    Also writes the per-threshold metrics and both curves next to the model.
    """
    model = fit_model(spark, folder)
    test = inputs.labeled_weighted_features(spark, folder).filter(~F.col("is_train"))
    scored = propensity.score(model, test).select(F.col("prediction").alias("score"), "label", "weight")
    conf = evaluation.confusion(scored)
    out = run_folder(spark, "propensity-report")
    metrics.threshold_metrics(conf).write.mode("overwrite").parquet(f"{out}/threshold_metrics")
    metrics.pr_curve(conf).write.mode("overwrite").parquet(f"{out}/pr_curve")
    metrics.roc_curve(conf).write.mode("overwrite").parquet(f"{out}/roc_curve")
    return metrics.summary(conf)


def propensity_model_scores_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold metrics of the model's probability on hold-out customers, at every distinct score."""
    test = inputs.labeled_weighted_features(spark, folder).filter(~F.col("is_train"))
    scored = propensity.score(fit_model(spark, folder), test)
    return metrics.threshold_metrics(evaluation.confusion(scored.select(F.col("probability").alias("score"), "label", "weight")))


DEPTHS = (3, 5, 7)
FOLDS = 3


def propensity_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the trees' depth by cross-validation on training customers; one row per depth and fold.

    Customers are dealt into folds by a hash of their id, so no customer is
    both learned from and validated on.  The depth with the greatest mean area
    under ROC (ties: the smaller) is ``chosen``; a model of that depth is fitted
    on all training rows and saved next to the areas.
    """
    fold = split_bucket(F.col("customer_id"), seed=2, buckets=FOLDS).cast("int").alias("fold")
    train = inputs.labeled_weighted_features(spark, folder).where("is_train")
    train = saved(train.select("features", "label", "weight", fold), "tuning-rows")
    rows = []
    for depth in DEPTHS:
        for n in range(FOLDS):
            others, own = train.where(F.col("fold") != n), train.where(F.col("fold") == n)
            model = propensity.fit(others, max_depth=depth, seed=inputs.SEED, weight="weight")
            scored = propensity.score(model, own).select(F.col("probability").alias("score"), "label", "weight")
            quality = evaluation.evaluate(scored).first()
            rows.append((depth, n, quality["test_rows"], quality["positives"], quality["area_under_roc"]))
    total = sum(r[2] for r in rows[:FOLDS])
    mean = {depth: sum(r[4] for r in rows if r[0] == depth) / FOLDS for depth in DEPTHS}
    best = min(DEPTHS, key=lambda depth: (-mean[depth], depth))
    out = run_folder(spark, "propensity-tuning")
    propensity.save(propensity.fit(train, max_depth=best, seed=inputs.SEED, weight="weight"), f"{out}/model")
    report = spark.createDataFrame(
        [(depth, n, total - size, size, positives, area, depth == best) for depth, n, size, positives, area in rows],
        "max_depth int, fold int, train_rows long, validation_rows long, positives long, area_under_roc double, chosen boolean",
    )
    report.write.parquet(f"{out}/areas")
    return report


def extended_tables(spark: SparkSession, folder: str, output: str) -> str:
    """A table folder with the stored leads and sales plus the good rows of all delivered files, each file once."""
    ingest.ingest(sources.csv_drops(spark, folder), f"{output}/ingested")
    for table, delivered, spec in (("old_leads", "new_leads", LEADS), ("car_sales", "car_sales", SALES)):
        stored = sources.read_table(spark, sources.table_path(folder, table), spec)
        added = ingest.ingested(spark, f"{output}/ingested", delivered).select(stored.columns)
        stored.union(added).write.parquet(sources.table_path(output, table))
    return output


def propensity_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain with the delivered files, and compare with the current model on the same hold-out customers.

    One row per model, ``current`` and ``refreshed``.  Both are rated on the hold-out
    customers of the stored and delivered rows together; customers keep their
    side of the split, so neither model has learned from any of them.  Both
    models, the ingested rows and the quarantined lines are saved.
    """
    extended = extended_tables(spark, folder, run_folder(spark, "refresh"))
    test = saved(inputs.labeled_weighted_features(spark, extended).where("not is_train"), "refresh-test")
    reports = []
    for name, tables in (("current", folder), ("refreshed", extended)):
        model = fit_model(spark, tables)
        rows = inputs.labeled_weighted_features(spark, tables).where("is_train").agg(F.sum("weight").alias("train_rows"))
        scored = propensity.score(model, test).select(F.col("probability").alias("score"), "label", "weight")
        reports.append(rows.select(F.lit(name).alias("model"), "train_rows").join(F.broadcast(evaluation.evaluate(scored))))  # one row each
    return reports[0].union(reports[1])


def _customer_scores(spark: SparkSession, folder: str, rows: DataFrame, *more) -> DataFrame:
    """``customer_id`` and ``score``, the greatest probability that the model gives any of a customer's rows."""
    scored = propensity.score(fit_model(spark, folder), rows.where("customer_id is not null"))
    return scored.groupBy("customer_id").agg(F.max("probability").alias("score"), *more)


def expected_buyers_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many new leads will buy: the model's scores turned into rates seen on hold-out customers, then added up."""
    test = inputs.labeled_weighted_features(spark, folder).where("not is_train")
    tested = saved(_customer_scores(spark, folder, test, F.max("label").alias("bought")), "tested-customers")
    return calibration.expected_buyers(tested, _customer_scores(spark, folder, inputs.new_lead_features(spark, folder)))


def propensity_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What drives the model: how much worse it ranks the hold-out rows when one feature is scrambled."""
    test = inputs.labeled_weighted_features(spark, folder).where("not is_train")
    return importance.scramble_losses(fit_model(spark, folder), test, LEADS.features, inputs.SEED)
