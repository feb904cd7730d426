"""Evaluation reports of a propensity score over the labelled leads.

The reports here rate the baseline score (time on site), which needs no
fitted model; the model's own evaluation is in :mod:`leadlens.plans.propensity`.
All exact reports use the weighted labelled set, so a customer with many
sales adds its weight to one row instead of repeating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import metrics
from leadlens.plans import inputs
from leadlens.plans.sqlparts import BASE_CTES, PR_AREA, ROC_AREA, confusion_sql
from leadlens.session import saved


def baseline_scored(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id, score, label, weight, is_train of the weighted labelled set."""
    rows = inputs.labeled_weighted_features(spark, folder)
    return rows.select("customer_id", inputs.baseline_score().alias("score"), "label", "weight", "is_train")


def confusion(scored: DataFrame, weight: str | None = "weight") -> DataFrame:
    """Cumulative counts per score; the counts of each score are computed once and saved."""
    counts = saved(metrics.score_counts(scored, weight=weight), "score-counts")
    return metrics.confusion_from_counts(counts)


def _confusion(spark: SparkSession, folder: str) -> DataFrame:
    return confusion(baseline_scored(spark, folder))


def threshold_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """threshold, tp, fp, fn, tn at every distinct score."""
    c = _confusion(spark, folder)
    return c.select("threshold", "tp", "fp", (F.col("P") - F.col("tp")).alias("fn"), (F.col("N") - F.col("fp")).alias("tn"))


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """threshold, tp, fp, precision, recall, fpr, f1, f2 at every distinct score."""
    return metrics.threshold_metrics(_confusion(spark, folder))


def precision_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return threshold_metrics(spark, folder).select("threshold", "precision")


def recall_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return threshold_metrics(spark, folder).select("threshold", "recall")


def f1_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return threshold_metrics(spark, folder).select("threshold", "f1")


def f2_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return threshold_metrics(spark, folder).select("threshold", "f2")


def score_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct scores."""
    return baseline_scored(spark, folder).select(F.col("score").cast("double").alias("threshold")).distinct()


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.pr_curve(_confusion(spark, folder), anchor="one")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_curve(_confusion(spark, folder))


def area_under_pr(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.area_under_pr(_confusion(spark, folder), anchor="one")


def area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.area_under_roc(_confusion(spark, folder))


def evaluate(scored: DataFrame, weight: str | None = "weight") -> DataFrame:
    """One row: test_rows, positives, negatives and both areas of a scored set."""
    return metrics.summary(confusion(scored, weight))


def holdout_evaluation_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """The baseline score evaluated on the hold-out customers only."""
    test = baseline_scored(spark, folder).filter(~F.col("is_train"))
    return evaluate(test)


def _explicit_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Score and label of every labelled row; saved, as the cuts and the counts each read them."""
    rows = inputs.labeled_features(spark, folder)
    return saved(rows.select(inputs.baseline_score().alias("score"), "label"), "scores")


def approx_area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under ROC from quantile-binned thresholds, within a stated error."""
    return metrics.approx_area(_explicit_scored(spark, folder), "roc")


def approx_area_under_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Area under PR from quantile-binned thresholds, within a stated error."""
    return metrics.approx_area(_explicit_scored(spark, folder), "pr")


# DuckDB SQL stating what each job returns.


def _metric_sql(select: str, source: str = "scored") -> str:
    return f"WITH {BASE_CTES.strip()},\n{confusion_sql(source).strip()}\n{select}"


_F1 = "CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2.0 * precision * recall / (precision + recall) END"
_F2 = "CASE WHEN 4.0 * precision + recall = 0 THEN 0.0 ELSE 5.0 * precision * recall / (4.0 * precision + recall) END"

THRESHOLD_CONFUSION_SQL = _metric_sql("SELECT threshold, tp, fp, P - tp AS fn, N - fp AS tn FROM m")
PRECISION_BY_THRESHOLD_SQL = _metric_sql("SELECT threshold, precision FROM m")
RECALL_BY_THRESHOLD_SQL = _metric_sql("SELECT threshold, recall FROM m")
F1_BY_THRESHOLD_SQL = _metric_sql(f"SELECT threshold, {_F1} AS f1 FROM m")
F2_BY_THRESHOLD_SQL = _metric_sql(f"SELECT threshold, {_F2} AS f2 FROM m")
SCORE_THRESHOLDS_SQL = _metric_sql("SELECT threshold FROM m")
THRESHOLD_METRICS_SQL = _metric_sql(
    f"SELECT threshold, tp, fp, precision, recall, fpr, {_F1} AS f1, {_F2} AS f2 FROM m"
)
PR_CURVE_SQL = _metric_sql(
    "SELECT 0 AS point, 0.0::DOUBLE AS recall, 1.0::DOUBLE AS precision "
    "UNION ALL SELECT point, recall, precision FROM m"
)
ROC_CURVE_SQL = _metric_sql(
    "SELECT 0 AS point, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr "
    "UNION ALL SELECT point, fpr, recall AS tpr FROM m "
    "UNION ALL SELECT (SELECT COUNT(*) FROM m) + 1 AS point, 1.0::DOUBLE, 1.0::DOUBLE"
)
AREA_UNDER_PR_SQL = _metric_sql(f"SELECT {PR_AREA} AS area FROM m")
AREA_UNDER_ROC_SQL = _metric_sql(f"SELECT {ROC_AREA} AS area FROM m")
HOLDOUT_EVALUATION_FIXED_SQL = _metric_sql(
    f"SELECT COALESCE(MAX(P + N), 0) AS test_rows, COALESCE(MAX(P), 0) AS positives, COALESCE(MAX(N), 0) AS negatives, "
    f"{ROC_AREA} AS area_under_roc, {PR_AREA} AS area_under_pr FROM m",
    source="(SELECT * FROM scored WHERE NOT is_train)",
)
