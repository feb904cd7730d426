"""Whether new leads still look like the old leads that the propensity model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import sources
from leadlens.functions.cells import NA, category_code, fill_na, parse_numbers
from leadlens.operators import drift
from leadlens.plans.sqlparts import CLEAN_LEADS, CLEAN_NEW_LEADS, LEAD_FEATURES
from leadlens.specs import LEADS


def _cells(leads: DataFrame) -> DataFrame:
    """The feature values of raw lead rows, and which of their cells are null or the missing mark."""
    def value(name: str) -> Column:
        cell = F.col(name)
        return category_code(cell, LEADS.dictionary) if name in LEADS.categories else fill_na(cell)

    missing = [F.col(c).isNull() | (F.col(c) == NA) for c in LEADS.features]
    return leads.select(parse_numbers({c: value(c) for c in LEADS.features}).alias("values"), F.array(*missing).alias("missing"))


def lead_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """feature, old_missing, new_missing, old_mean, new_mean and distance of the 18 lead features.

    ``distance`` is 0 where old and new leads have every value equally often in
    proportion, and 1 where all values of one lie below those of the other.
    """
    found = drift.feature_drift(_cells(sources.old_leads(spark, folder)), _cells(sources.new_leads(spark, folder)), LEADS.features)
    return found.select("feature", "old_missing", "new_missing", "old_mean", "new_mean", "distance")


# DuckDB SQL stating what the job returns.
_NAMES = "[" + ", ".join(f"'{c}'" for c in LEADS.features) + "]"
_GAPS = "[" + ", ".join(f"CASE WHEN {c} IS NULL OR {c} = 'NA' THEN 1 ELSE 0 END" for c in LEADS.features) + "]"
LEAD_FEATURE_DRIFT_SQL = f"""
WITH v AS (
  SELECT 1 AS old, 0 AS new, unnest({_NAMES}) AS feature, unnest({LEAD_FEATURES}) AS value FROM ({CLEAN_LEADS})
  UNION ALL SELECT 0, 1, unnest({_NAMES}), unnest({LEAD_FEATURES}) FROM ({CLEAN_NEW_LEADS})),
gaps AS (
  SELECT feature, AVG(gap) FILTER (WHERE old = 1) AS old_missing, AVG(gap) FILTER (WHERE old = 0) AS new_missing
  FROM (SELECT 1 AS old, unnest({_NAMES}) AS feature, unnest({_GAPS}) AS gap FROM old_leads
        UNION ALL SELECT 0, unnest({_NAMES}), unnest({_GAPS}) FROM new_leads) GROUP BY feature),
counts AS (SELECT feature, value, SUM(old) AS old, SUM(new) AS new FROM v GROUP BY feature, value),
shares AS (
  SELECT feature, SUM(old) OVER upto / SUM(old) OVER whole AS old, SUM(new) OVER upto / SUM(new) OVER whole AS new
  FROM counts WINDOW upto AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature))
SELECT feature, old_missing, new_missing, old_mean, new_mean, distance
FROM gaps
JOIN (SELECT feature, AVG(value) FILTER (WHERE old = 1) AS old_mean, AVG(value) FILTER (WHERE old = 0) AS new_mean FROM v GROUP BY feature) USING (feature)
JOIN (SELECT feature, MAX(ABS(old - new)) AS distance FROM shares GROUP BY feature) USING (feature)
"""
