"""Shared inputs of the jobs: cleaned tables, feature tables and fixed centres.

Each function takes the folder holding the tables.  Small results that need
a Spark job to compute (the k seed centres, fitted models) are kept per
session and state of the folder, so several reports over the same tables compute them
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import sources
from leadlens.operators import clustering, labeling
from leadlens.operators.features import featurize
from leadlens.operators.sampling import split
from leadlens.specs import LEADS, SALES

K = 7
SEED = 1

_memo: dict[tuple, object] = {}


def memo(spark: SparkSession, folder: str, name: str, build):
    """The result of ``build``, kept for as long as no lead or sales file of the folder changes."""
    paths = [sources.table_path(folder, table) for table in ("old_leads", "car_sales")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.select("path", "length", F.col("modificationTime").cast("string")).groupBy().agg(
        F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")))
    key = (spark.sparkContext.applicationId, folder, name, tuple(state.first()))
    if key not in _memo:
        _memo[key] = build()
    return _memo[key]


def old_leads(spark: SparkSession, folder: str) -> DataFrame:
    return labeling.clean_leads(sources.old_leads(spark, folder))


def new_leads(spark: SparkSession, folder: str) -> DataFrame:
    return labeling.clean_leads(sources.new_leads(spark, folder))


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return labeling.clean_sales(sources.car_sales(spark, folder))


def sales_features(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id, sale_ref, features of every sale row."""
    return featurize(sales(spark, folder), SALES, keep=("customer_id", "sale_ref"))


def sales_split(spark: SparkSession, folder: str) -> DataFrame:
    """Sales features with ``is_train`` by a seeded hash of sale_ref."""
    return split(sales_features(spark, folder), "sale_ref", SEED)


def converted_lead_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Converted lead rows once each, with ``weight`` = matching sale rows."""
    return labeling.converted_weighted(old_leads(spark, folder), sales(spark, folder))


def converted_features(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id, features, weight, is_train of converted lead rows (no fan-out)."""
    rows = converted_lead_rows(spark, folder)
    feats = featurize(rows, LEADS, keep=("customer_id", "weight"))
    return split(feats, "customer_id", SEED)


def labeled_weighted_features(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id, features, label, weight, is_train of the labelled set (no fan-out)."""
    rows = labeling.labeled_weighted(old_leads(spark, folder), sales(spark, folder))
    return split(labeling.with_features(rows), "customer_id", SEED)


def labeled_features(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id, features, label: one row per labelled row, repeats kept."""
    return labeling.with_features(labeling.labeled(old_leads(spark, folder), sales(spark, folder)))


def lead_centres(spark: SparkSession, folder: str) -> list[list[float]]:
    """Fixed lead centres: first k distinct converted-lead vectors by first customer id."""
    return memo(spark, folder, "lead_centres",
                lambda: clustering.seed_centres(converted_features(spark, folder), "customer_id", K))


def sales_centres(spark: SparkSession, folder: str) -> list[list[float]]:
    """Fixed sales centres: first k distinct sale vectors by first sale reference."""
    return memo(spark, folder, "sales_centres",
                lambda: clustering.seed_centres(sales_features(spark, folder), "sale_ref", K))


def new_lead_features(spark: SparkSession, folder: str) -> DataFrame:
    return featurize(new_leads(spark, folder), LEADS, keep=("customer_id",))


def baseline_score(features: str = "features"):
    """A model-free propensity score: time on site in hundreds of minutes."""
    return F.get(F.col(features), LEADS.feature_index("time_on_site")) / F.lit(100.0)
