"""Labelling jobs: which old leads bought, the labelled set and the splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.cells import parse_numbers
from leadlens.operators import labeling, profiles
from leadlens.operators.features import decode_columns
from leadlens.operators.sampling import split
from leadlens.plans import inputs
from leadlens.plans.sqlparts import LEAD_COLUMNS, decode_sql, with_base
from leadlens.specs import LEADS


def lead_sales_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned old leads joined to cleaned sales on customer id, one row per pair."""
    return labeling.lead_sales_join(inputs.old_leads(spark, folder), inputs.sales(spark, folder))


def converted_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Old lead rows that bought, once per matching sale."""
    return labeling.converted(lead_sales_join(spark, folder))


def unconverted_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct old lead rows whose customer never bought."""
    return labeling.unconverted(inputs.old_leads(spark, folder), inputs.sales(spark, folder))


def labeled_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Converted rows with label 1.0 and distinct unconverted rows with label 0.0."""
    return labeling.labeled(inputs.old_leads(spark, folder), inputs.sales(spark, folder))


def conversion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: converted rows, unconverted rows and all old lead rows."""
    return labeling.conversion_counts(inputs.old_leads(spark, folder), inputs.sales(spark, folder))


def labeled_features(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id, features, label for every labelled row."""
    return inputs.labeled_features(spark, folder)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled feature rows with is_train by a seeded hash of customer_id."""
    return split(inputs.labeled_features(spark, folder), "customer_id", inputs.SEED)


def sales_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Sale feature rows with is_train by a seeded hash of sale_ref."""
    return inputs.sales_split(spark, folder)


def conversion_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, buyers and conversion rate for each combination of the five lead categories, with all subtotals."""
    codes = parse_numbers({c: F.col(c) if c in LEADS.categories else F.lit("0") for c in LEADS.features})
    labels = [c for c, name in zip(decode_columns(codes, LEADS), LEADS.features) if name in LEADS.categories]
    rows = inputs.old_leads(spark, folder).select("customer_id", *labels)
    return profiles.conversion_cube(rows, labeling.sales_per_customer(inputs.sales(spark, folder)), LEADS.categories)


# DuckDB SQL stating what each job returns.
LEAD_SALES_JOIN_SQL = with_base(
    "SELECT l.*, s.sale_ref, s.model, s.colour, s.trim_level, s.engine_litres, s.price_band, s.extras_count "
    "FROM cl l JOIN cs s ON l.customer_id = s.customer_id"
)
CONVERTED_LEADS_SQL = with_base("SELECT * FROM conv")
UNCONVERTED_LEADS_SQL = with_base("SELECT * FROM unconv")
LABELED_LEADS_SQL = with_base(f"SELECT {LEAD_COLUMNS}, label FROM labeled")
CONVERSION_COUNTS_SQL = with_base(
    "SELECT (SELECT COUNT(*) FROM conv) AS converted_rows, (SELECT COUNT(*) FROM unconv) AS unconverted_rows, "
    "(SELECT COUNT(*) FROM cl) AS old_lead_rows"
)
LABELED_FEATURES_SQL = with_base("SELECT customer_id, features, label FROM lf")
TRAIN_TEST_SPLIT_SQL = with_base(
    "SELECT customer_id, features, label, (CAST('0x' || substr(md5('1:' || COALESCE(customer_id, '')), 1, 8) AS BIGINT)"
    " % 100 < 80) AS is_train FROM lf"
)
SALES_TRAIN_TEST_SPLIT_SQL = with_base("SELECT customer_id, sale_ref, features, is_train FROM sf")
_LABELS = ", ".join(LEADS.categories)
CONVERSION_BY_PROFILE_SQL = with_base(
    "SELECT " + ", ".join(f"CASE WHEN GROUPING({c}) = 1 THEN 'all' ELSE {c} END AS {c}" for c in LEADS.categories)
    + ", COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT customer_id) FILTER (bought) AS buyers, "
    "COUNT(DISTINCT customer_id) FILTER (bought) / COUNT(DISTINCT customer_id) AS rate FROM (SELECT customer_id, "
    + ", ".join(decode_sql(f"CAST({c} AS DOUBLE)", LEADS.decoders[c]) + f" AS {c}" for c in LEADS.categories)
    + ", customer_id IN (SELECT customer_id FROM cs WHERE customer_id IS NOT NULL) AS bought FROM cl WHERE customer_id IS NOT NULL) "
    f"GROUP BY CUBE ({_LABELS})"
)
