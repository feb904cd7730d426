"""Following each delivered lead to their first purchase, while files arrive in any order.

The stream reads accepted rows (:mod:`leadlens.streaming.accepted`) and keeps, for
each customer, the first lead, the number of sales and the first sale.  A sale
counts whether it comes before or after its lead.  A batch that is replayed after
a failure overwrites what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens.streaming.accepted import accepted_rows, customer_id, run, upserts


def start(spark: SparkSession, rows: str, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep one row per customer up to date with the good rows in ``rows``; read them with :func:`conversions`."""
    lead, sale = F.col("feed") == "new_leads", F.col("feed") == "sales"
    customers = accepted_rows(spark, rows).select("feed", "arrived_at", customer_id()).where("customer_id is not null").groupBy("customer_id").agg(
        F.min(F.when(lead, F.col("arrived_at"))).alias("first_lead_at"),
        F.count_if(sale).alias("sales"),
        F.min(F.when(sale, F.col("arrived_at"))).alias("first_sale_at"),
    )

    return run(upserts(customers, output), checkpoint, available_now)


def conversions(spark: SparkSession, output: str) -> DataFrame:
    """customer_id, first_lead_at, sales and first_sale_at of every customer with a lead so far."""
    columns = ("first_lead_at", "sales", "first_sale_at")
    rows = spark.read.parquet(output).groupBy("customer_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("now"))
    return rows.select("customer_id", "now.*").where("first_lead_at is not null")
