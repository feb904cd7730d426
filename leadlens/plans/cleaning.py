"""Cleaning, encoding, featurising and data-quality jobs over the lead and sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens import sources
from leadlens.operators import cleaning
from leadlens.operators.features import decode, featurize, items
from leadlens.plans import inputs, sqlparts
from leadlens.specs import LEADS, SALES


def na_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Old leads with the exact mark 'NA' replaced by '0' outside category columns."""
    return cleaning.na_fill(sources.old_leads(spark, folder), LEADS)


def leads_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Old leads cleaned: 'NA' filled and category labels replaced by codes."""
    return inputs.old_leads(spark, folder)


def sales_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Sales cleaned: 'NA' filled and model and colour replaced by codes."""
    return inputs.sales(spark, folder)


def lead_features(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id and the 18-value feature vector of every old lead row."""
    return featurize(inputs.old_leads(spark, folder), LEADS, keep=("customer_id",))


def sales_features(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id, sale_ref and the 6-value feature vector of every sale row."""
    return inputs.sales_features(spark, folder)


def lead_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Lead feature vectors turned back into labels and numbers."""
    return decode(lead_features(spark, folder), LEADS, keep=("customer_id",))


def sales_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale as an item: decoded model and colour plus its four numbers."""
    return items(inputs.sales_features(spark, folder), SALES)


def leads_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of null, 'NA', padded, unknown and non-numeric lead cells per column."""
    return cleaning.validate(sources.old_leads(spark, folder), LEADS)


def sales_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of null, 'NA', padded, unknown and non-numeric sale cells per column."""
    return cleaning.validate(sources.car_sales(spark, folder), SALES)


# DuckDB SQL stating what each job returns.

_VALIDATE_SPECS = {"old_leads": LEADS, "car_sales": SALES}


def _validate_sql(table: str) -> str:
    spec = _VALIDATE_SPECS[table]
    labels = ", ".join(sqlparts._quote(k) for k in spec.dictionary)
    parts = []
    for c in spec.columns:
        usable = f"{c} IS NOT NULL AND {c} <> 'NA'"
        checks = {"null": f"{c} IS NULL", "na": f"{c} = 'NA'"}
        t = sqlparts.trim_sql(c)
        if c in spec.categories:
            checks["padded"] = f"{usable} AND {t} <> {c} AND {t} IN ({labels})"
            checks["unknown"] = f"{usable} AND {t} NOT IN ({labels})"
        elif c in spec.numeric:
            checks["not_number"] = f"{usable} AND TRY_CAST({t} AS DOUBLE) IS NULL"
        for kind, cond in checks.items():
            parts.append(f"SELECT '{c}' AS column_name, '{kind}' AS kind, COUNT(*) FILTER (WHERE {cond}) AS cells FROM {table}")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE cells > 0"


NA_FILL_SQL = "SELECT " + ", ".join(
    c if c in LEADS.categories else f"CASE WHEN {c} = 'NA' THEN '0' ELSE {c} END AS {c}" for c in LEADS.columns
) + " FROM old_leads"
LEADS_ENCODE_SQL = sqlparts.CLEAN_LEADS
SALES_ENCODE_SQL = sqlparts.CLEAN_SALES
LEAD_FEATURES_SQL = f"SELECT customer_id, {sqlparts.LEAD_FEATURES} AS features FROM ({sqlparts.CLEAN_LEADS})"
SALES_FEATURES_SQL = f"SELECT customer_id, sale_ref, {sqlparts.SALES_FEATURES} AS features FROM ({sqlparts.CLEAN_SALES})"
LEAD_DECODE_SQL = "SELECT customer_id, " + ", ".join(
    (sqlparts.decode_sql(f"features[{i + 1}]", LEADS.decoders[c]) if c in LEADS.categories else f"features[{i + 1}]")
    + f" AS {c}"
    for i, c in enumerate(LEADS.features)
) + f" FROM ({LEAD_FEATURES_SQL})"
SALES_DECODE_SQL = f"SELECT customer_id, sale_ref, {sqlparts.item_sql()} AS item FROM ({SALES_FEATURES_SQL})"
LEADS_VALIDATE_SQL = _validate_sql("old_leads")
SALES_VALIDATE_SQL = _validate_sql("car_sales")
