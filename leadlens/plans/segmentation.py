"""Segmentation jobs: k-means of buyers and of sales, with fixed or fitted centres.

Fixed centres (the first k distinct vectors by first id) make every report
reproducible; the MLlib jobs fit k-means (k 7, seed 1) and save the model.
Converted leads enter with ``weight`` = their matching sales, so a buyer with
n sales counts n times without being repeated n times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import clustering, labeling, recommend
from leadlens.functions.hashing import is_train
from leadlens.operators.features import decode_columns, feature_vector, item
from leadlens.plans import inputs
from leadlens.plans.sqlparts import LEAD_FEATURES, decode_sql, distance_sql, with_base
from leadlens.session import run_folder
from leadlens.specs import LEADS, SALES


def cluster_wssse(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of the training sales against the fixed sales centres."""
    train = inputs.sales_split(spark, folder).filter("is_train")
    return clustering.cost(train, inputs.sales_centres(spark, folder))


def lead_cluster_assign(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id and nearest fixed lead centre of every new lead row."""
    assigned = clustering.assign(inputs.new_lead_features(spark, folder), inputs.lead_centres(spark, folder))
    return assigned.select("customer_id", "cluster")


def sales_cluster_assign(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id, sale_ref and nearest fixed sales centre of every sale row."""
    assigned = clustering.assign(inputs.sales_features(spark, folder), inputs.sales_centres(spark, folder))
    return assigned.select("customer_id", "sale_ref", "cluster")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per fixed cluster, for buyers ('lead') and for sales."""
    leads = inputs.converted_features(spark, folder).filter("is_train")
    lead_sizes = clustering.sizes(leads, inputs.lead_centres(spark, folder), weight="weight")
    sales = inputs.sales_split(spark, folder).filter("is_train")
    sale_sizes = clustering.sizes(sales, inputs.sales_centres(spark, folder))
    return lead_sizes.select(F.lit("lead").alias("side"), "cluster", "rows").unionByName(
        sale_sizes.select(F.lit("sales").alias("side"), "cluster", "rows")
    )


def heldout_buyer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out converted lead rows (once per sale) with their cluster and decoded profile."""
    joined = labeling.lead_sales_join(inputs.old_leads(spark, folder), inputs.sales(spark, folder))
    rows = labeling.converted(joined).select("customer_id", feature_vector(LEADS).alias("features"))
    test = rows.filter(~is_train(F.col("customer_id"), inputs.SEED))
    assigned = clustering.assign(test, inputs.lead_centres(spark, folder))
    decoded = decode_columns(F.col("features"), LEADS)
    profile = [c for c, name in zip(decoded, LEADS.features) if name in LEADS.categories]
    return assigned.select("customer_id", "cluster", *profile)


def _fixed_start(df: DataFrame, centres, weight: str | None, spark: SparkSession) -> DataFrame:
    final, counts, _ = clustering.lloyd(df, centres, weight=weight)
    rows = [(i, [float(v) for v in c], int(n)) for i, (c, n) in enumerate(zip(final, counts))]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint")


def lead_kmeans_fixed_start(spark: SparkSession, folder: str) -> DataFrame:
    """Lloyd iterations on training converted leads from the fixed lead centres."""
    train = inputs.converted_features(spark, folder).filter("is_train")
    return _fixed_start(train, inputs.lead_centres(spark, folder), "weight", spark)


def sales_kmeans_fixed_start(spark: SparkSession, folder: str) -> DataFrame:
    """Lloyd iterations on training sales from the fixed sales centres."""
    train = inputs.sales_split(spark, folder).filter("is_train")
    return _fixed_start(train, inputs.sales_centres(spark, folder), None, spark)


def _folded(spark: SparkSession, train: DataFrame, weight: str | None, name: str) -> DataFrame:
    """Distinct training vectors and how many rows each stands for, saved so that fit and report share them."""
    out = f"{run_folder(spark, name)}/vectors"
    clustering.fold_vectors(train, weight=weight).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _fit(spark: SparkSession, vectors: DataFrame, name: str):
    """The fitted model, saved under a new run folder, and the vectors that it was fitted on."""
    model = clustering.fit_kmeans(vectors, k=inputs.K, seed=inputs.SEED, weight="weight")
    model.write().overwrite().save(f"{run_folder(spark, name)}/model")
    return model, vectors


def fit_lead_model(spark: SparkSession, folder: str):
    """MLlib k-means of training converted leads, and their distinct vectors."""
    def build():
        train = inputs.converted_features(spark, folder).filter("is_train")
        return _fit(spark, _folded(spark, train, "weight", "lead-vectors"), "lead-kmeans")
    return inputs.memo(spark, folder, "lead_kmeans", build)


def fit_sales_model(spark: SparkSession, folder: str):
    """MLlib k-means of training sales, and their distinct vectors."""
    def build():
        train = inputs.sales_split(spark, folder).filter("is_train")
        return _fit(spark, _folded(spark, train, None, "sales-vectors"), "sales-kmeans")
    return inputs.memo(spark, folder, "sales_kmeans", build)


def lead_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Centres of the fitted buyer k-means."""
    return clustering.centres_table(spark, clustering.model_centres(fit_lead_model(spark, folder)[0]))


def sales_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Centres of the fitted sales k-means."""
    return clustering.centres_table(spark, clustering.model_centres(fit_sales_model(spark, folder)[0]))


def _segment_report(vectors: DataFrame, centres, spark: SparkSession) -> DataFrame:
    """cluster, center, size, cost for the given centres, from one pass over the training vectors."""
    assigned = clustering.assign(vectors, centres, with_distance=True)
    found = assigned.groupBy("cluster").agg(
        F.sum("weight").alias("size"), F.sum(F.col("distance") * F.col("weight")).alias("cost")
    ).collect()  # one row a cluster
    size = {r["cluster"]: r["size"] for r in found}
    cost = float(sum(r["cost"] for r in found))
    rows = [(i, [float(v) for v in c], size.get(i, 0), cost) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint, cost double")


def lead_segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit buyer k-means and report centres, sizes and cost."""
    model, vectors = fit_lead_model(spark, folder)
    return _segment_report(vectors, clustering.model_centres(model), spark)


def sales_segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit sales k-means; report centres, sizes, cost and the held-out catalogue size."""
    model, vectors = fit_sales_model(spark, folder)
    centres = clustering.model_centres(model)
    report = _segment_report(vectors, centres, spark)
    held_out = inputs.sales_split(spark, folder).filter(~F.col("is_train"))
    test = clustering.assign(held_out, centres).withColumn(
        "item", item(F.col("features"), SALES)
    )
    cat = recommend.catalog(test)
    out = run_folder(spark, "sales-catalog")
    cat.write.mode("overwrite").parquet(f"{out}/catalog")
    per_cluster = spark.read.parquet(f"{out}/catalog").groupBy(F.col("sales_cluster").alias("cluster")).agg(
        F.count(F.lit(1)).alias("catalog_items")
    )
    return report.join(per_cluster, "cluster", "left").select(
        "cluster", "center", "size", "cost", F.coalesce("catalog_items", F.lit(0).cast("long")).alias("catalog_items")
    )


SEGMENT_COUNTS = tuple(range(2, 13))
SEGMENT_COUNT_SCHEMA = "k int, centers array<array<double>>, cost double, silhouette double, chosen boolean"


def segment_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the number of buyer segments: k, centers, cost, silhouette and chosen for each k from 2 to 12.

    The silhouette is that of held-out buyers; the greatest one is chosen (ties:
    the smaller k), and its model is saved.
    """
    rows = inputs.converted_features(spark, folder)
    train = _folded(spark, rows.where("is_train"), "weight", "lead-vectors")
    test = _folded(spark, rows.where("not is_train"), "weight", "tested-lead-vectors")
    if train.isEmpty():
        return spark.createDataFrame([], SEGMENT_COUNT_SCHEMA)
    models, found = {}, []
    for k in SEGMENT_COUNTS:
        models[k] = clustering.fit_kmeans(train, k=k, seed=inputs.SEED, weight="weight")
        centres = clustering.model_centres(models[k])
        cost = clustering.cost(train, centres, weight="weight").first()["cost"]
        found.append((k, centres, cost, clustering.silhouette(test, centres)))
    best = max(found, key=lambda row: (row[3], -row[0]))[0]
    models[best].write().save(f"{run_folder(spark, 'segment-count')}/model")
    return spark.createDataFrame([(*row, row[0] == best) for row in found], SEGMENT_COUNT_SCHEMA)


# DuckDB SQL stating what the fixed-centre jobs return.
CLUSTER_WSSSE_SQL = with_base(
    "SELECT COALESCE(SUM(d), 0.0) AS cost FROM (SELECT f.sale_ref, "
    f"MIN({distance_sql('f.features', 'c.center', len(SALES.features))}) AS d "
    "FROM (SELECT row_number() OVER () AS rid, * FROM sf WHERE is_train) f, sales_centres c GROUP BY f.rid, f.sale_ref)"
)
LEAD_CLUSTER_ASSIGN_SQL = with_base(
    f"SELECT n.customer_id, v.cluster FROM (SELECT customer_id, {LEAD_FEATURES} AS features FROM cn) n "
    "JOIN lead_vec_cluster v ON n.features = v.features"
)
SALES_CLUSTER_ASSIGN_SQL = with_base(
    "SELECT f.customer_id, f.sale_ref, v.cluster FROM sf f JOIN sales_vec_cluster v ON f.features = v.features"
)
CLUSTER_SIZES_SQL = with_base(
    "SELECT 'lead' AS side, v.cluster, COUNT(*) AS rows FROM cvf f JOIN lead_vec_cluster v ON f.features = v.features "
    "WHERE f.is_train GROUP BY v.cluster "
    "UNION ALL SELECT 'sales' AS side, v.cluster, COUNT(*) AS rows FROM sf f "
    "JOIN sales_vec_cluster v ON f.features = v.features WHERE f.is_train GROUP BY v.cluster"
)
HELDOUT_BUYER_CLUSTERS_SQL = with_base(
    "SELECT f.customer_id, v.cluster, "
    + ", ".join(
        decode_sql(f"f.features[{LEADS.feature_index(c) + 1}]", LEADS.decoders[c]) + f" AS {c}"
        for c in LEADS.categories
    )
    + " FROM cvf f JOIN lead_vec_cluster v ON f.features = v.features WHERE NOT f.is_train"
)
