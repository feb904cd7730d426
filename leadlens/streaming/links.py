"""Links between buyer and sales clusters, kept current as lead and sale files arrive.

Customers in both clusters make a link.  What decides a customer's clusters, the
greatest cluster of their leads and the latest of their sales, can be merged from
parts.  So it is worked out once for the stored tables, and the stream keeps it
for the customers of delivered rows; no sale is read again.  A sale may come before its
lead, and a later sale can move a customer to another link.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens.functions.vectors import nearest_centre
from leadlens.operators.cleaning import encode
from leadlens.operators.features import feature_vector
from leadlens.operators.recommend import sale_rank
from leadlens.sources.csv_lines import cells_to_columns
from leadlens.specs import LEADS, SALES, TableSpec
from leadlens.streaming.accepted import accepted_rows, run, upserts

Centres = Sequence[Sequence[float]]


def customer_clusters(leads: DataFrame, sales: DataFrame, lead_centres: Centres, sales_centres: Centres) -> DataFrame:
    """``customer_id``, ``lead`` and ``sale`` from raw lead and sale rows; each is null without such rows.

    ``lead`` is the greatest cluster; ``sale`` ranks the latest sale and holds its cluster as ``c``.
    """

    def cluster(centres: Centres) -> Column:
        return nearest_centre(F.col("features"), centres).getField("cluster").alias("cluster")

    def rows(raw: DataFrame, spec: TableSpec, centres: Centres, *more: str) -> DataFrame:
        cleaned = encode(raw, spec).where("customer_id is not null")
        return cleaned.select("customer_id", *more, feature_vector(spec).alias("features")).select("customer_id", *more, cluster(centres))

    bought = rows(sales, SALES, sales_centres, "sale_ref").select("customer_id", sale_rank("sale_ref").alias("sale"))
    asked = rows(leads, LEADS, lead_centres).select("customer_id", F.col("cluster").alias("lead"))
    return merged(asked.unionByName(bought, allowMissingColumns=True))


def merged(parts: DataFrame) -> DataFrame:
    """One row per customer from any number of partial ones."""
    return parts.groupBy("customer_id").agg(F.max("lead").alias("lead"), F.max("sale").alias("sale"))


def start(spark: SparkSession, rows: str, output: str, checkpoint: str, lead_centres: Centres, sales_centres: Centres,
          available_now: bool = True) -> StreamingQuery:
    """Keep the clusters of the customers of accepted rows (:mod:`leadlens.streaming.accepted`) under ``output``."""

    def of_feed(feed: str, spec: TableSpec) -> DataFrame:
        return accepted_rows(spark, rows).where(F.col("feed") == feed).select(*cells_to_columns(F.col("cells"), spec))

    clusters = customer_clusters(of_feed("new_leads", LEADS), of_feed("sales", SALES), lead_centres, sales_centres)
    return run(upserts(clusters, output), checkpoint, available_now)


def cluster_links(stored: DataFrame, output: str) -> DataFrame:
    """lead_cluster, sales_cluster and their shared customers, in the ``stored`` tables alone and with all deliveries.

    ``stored`` comes from :func:`customer_clusters`, and is best saved before the stream starts.
    """
    log = stored.sparkSession.read.parquet(output).groupBy("customer_id").agg(F.max_by(F.struct("lead", "sale"), "batch_id").alias("now"))
    now = merged(stored.unionByName(log.select("customer_id", "now.*")))
    both = stored.select("*", F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(now.select("*", F.lit(0).alias("before"), F.lit(1).alias("after")))
    return both.where("lead is not null and sale is not null").groupBy(F.col("lead").alias("lead_cluster"), F.col("sale.c").alias("sales_cluster")).agg(
        F.sum("before").alias("customers_before"), F.sum("after").alias("customers")
    )
