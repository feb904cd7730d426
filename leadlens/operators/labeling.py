"""Which old leads bought: joins, anti-joins and labels.

A lead row converts when some sale has its exact (cleaned) customer id.  A
lead row with n matching sales counts n times on the positive side; the
negative side is distinct.  Two forms are offered:

* explicit rows (``lead_sales_join``, ``converted``, ``labeled``), one per
  matching pair.  They come from a salted join, so a fleet account with a
  large share of the sales is spread over many tasks;
* weighted rows (``converted_weighted``, ``labeled_weighted``), at most one per
  lead row, with its number of matching sales as ``weight``.  Counts, metrics and
  model fits over the labelled set use this form and never build the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators.cleaning import encode
from leadlens.operators.features import feature_vector
from leadlens.operators.skew import salted_join
from leadlens.specs import LEADS, SALES, TableSpec

SALE_COLUMNS = SALES.columns[1:]


def clean_leads(leads: DataFrame) -> DataFrame:
    return encode(leads, LEADS)


def clean_sales(sales: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    return encode(sales, spec)


def lead_sales_join(leads: DataFrame, sales: DataFrame, min_rows: int | None = None, rows_per_salt: int | None = None) -> DataFrame:
    """Cleaned lead columns then sale columns, one row per (lead row, sale row) with equal ids.

    Inputs are cleaned tables.  Ids compare as exact strings; null never
    matches.  Hot customer ids on the sales side are salted.
    """
    sale_cols = [c for c in sales.columns if c != "customer_id"]
    joined = salted_join(leads, sales, "customer_id", min_rows=min_rows, rows_per_salt=rows_per_salt)
    return joined.select(*LEADS.columns, *sale_cols)


def converted(joined: DataFrame) -> DataFrame:
    """The 21 lead columns of every joined pair, duplicates kept."""
    return joined.select(*LEADS.columns)


def sales_per_customer(sales: DataFrame) -> DataFrame:
    """``(customer_id, sales)`` for each non-null sales customer id.

    Pre-aggregated in every task, so a hot id costs one row per task.  Joins
    merge it at every size: customers grow with the sales, and a broadcast would
    send them all through Spark's driver.
    """
    return (
        sales.select("customer_id")
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("sales"))
        .hint("merge")
    )


def unconverted(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct cleaned lead rows whose id matches no sale id (null ids included).

    This equals "leads minus converted leads" as sets, because conversion
    depends only on the id.
    """
    known = leads.where("customer_id is not null").join(sales_per_customer(sales), "customer_id", "left_anti")
    # null ids never match; joined, they would all go to one task
    return known.select(*LEADS.columns).union(leads.where("customer_id is null").select(*LEADS.columns)).distinct()


def converted_weighted(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Each converted lead row once, with ``weight`` = its matching sale rows."""
    counts = sales_per_customer(sales)
    return leads.join(counts, "customer_id", "inner").select(*LEADS.columns, F.col("sales").alias("weight"))


def labeled(leads: DataFrame, sales: DataFrame, **join_options) -> DataFrame:
    """Converted rows labelled 1.0 (once per sale) and distinct unconverted rows 0.0."""
    pos = converted(lead_sales_join(leads, sales, **join_options)).withColumn("label", F.lit(1.0))
    neg = unconverted(leads, sales).withColumn("label", F.lit(0.0))
    return pos.unionByName(neg)


def labeled_weighted(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """The labelled set as (lead columns, label, weight) with no fan-out.

    One join finds both labels, so leads are cleaned and shuffled for it once.
    Equal rows come as one, whose ``weight`` counts them; a distinct unconverted row has 1.
    """
    known = leads.where("customer_id is not null").join(sales_per_customer(sales), "customer_id", "left")
    # null ids never match; joined, they would all go to one task
    rows = known.select(*LEADS.columns, "sales").union(
        leads.where("customer_id is null").select(*LEADS.columns, F.lit(None).cast("long"))
    )
    folded = rows.groupBy(*LEADS.columns, "sales").agg(F.count(F.lit(1)).alias("copies"))
    return folded.select(
        *LEADS.columns,
        F.when(F.col("sales").isNull(), F.lit(0.0)).otherwise(F.lit(1.0)).alias("label"),
        F.coalesce(F.col("sales") * F.col("copies"), F.lit(1).cast("long")).alias("weight"),
    )


def with_features(labeled_rows: DataFrame) -> DataFrame:
    """``customer_id, features, label`` (plus ``weight`` when present)."""
    extra = ["weight"] if "weight" in labeled_rows.columns else []
    return labeled_rows.select("customer_id", feature_vector(LEADS).alias("features"), "label", *extra)


def conversion_counts(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """One row: converted rows (with repeats), unconverted distinct rows, all lead rows."""
    conv = converted_weighted(leads, sales).agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("n"))
    unconv = unconverted(leads, sales).agg(F.count(F.lit(1)).alias("n"))
    total = leads.agg(F.count(F.lit(1)).alias("n"))
    # Three one-row aggregates, tagged, folded into one row by one aggregate.
    tagged = (
        conv.select(F.lit("converted_rows").alias("_t"), "n")
        .unionByName(unconv.select(F.lit("unconverted_rows").alias("_t"), "n"))
        .unionByName(total.select(F.lit("old_lead_rows").alias("_t"), "n"))
    )
    names = ("converted_rows", "unconverted_rows", "old_lead_rows")
    return tagged.agg(
        *[F.coalesce(F.sum(F.when(F.col("_t") == F.lit(t), F.col("n"))), F.lit(0)).cast("long").alias(t) for t in names]
    )
