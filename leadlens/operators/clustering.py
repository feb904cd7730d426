"""k-means segmentation: seeding, assignment, cost, Lloyd iterations and MLlib fits.

Centres are few (k rows), so they travel as literals inside the plan; every
row-scale step is a projection or a pre-aggregated ``groupBy``.  Inputs may
carry a ``weight`` column: a row standing for ``weight`` identical rows.  The
fits first fold identical vectors into one weighted row, so a hot customer
whose lead is repeated once per sale costs one row, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.cells import to_bigint
from leadlens.functions.vectors import nearest_centre, squared_distance

Centres = list[list[float]]

CENTRES_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType(), False), T.StructField("center", T.ArrayType(T.DoubleType()), False)]
)


def seed_centres(df: DataFrame, id_col: str, k: int = 7, features: str = "features") -> Centres:
    """Deterministic start centres: the first ``k`` distinct vectors by first id.

    Each distinct vector is ranked by the smallest id among its rows, read as
    a 64-bit integer (unreadable or null ids last), then by the vector
    itself.  One pre-aggregated ``groupBy`` and a top-k; only k rows return.
    """
    ranked = df.groupBy(features).agg(F.min(to_bigint(F.col(id_col))).alias("first_id"))
    rows = ranked.orderBy(F.col("first_id").asc_nulls_last(), F.col(features).asc()).limit(k).collect()
    return [list(map(float, r[features])) for r in rows]


def centres_table(spark: SparkSession, centres: Sequence[Sequence[float]]) -> DataFrame:
    return spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centres)], CENTRES_SCHEMA)


def assign(df: DataFrame, centres: Sequence[Sequence[float]], features: str = "features",
           with_distance: bool = False) -> DataFrame:
    """Add ``cluster``: the nearest centre by squared Euclidean distance, ties to the lower id."""
    nearest = nearest_centre(F.col(features), centres)
    out = df.withColumn("_nearest", nearest).withColumn("cluster", F.col("_nearest.cluster"))
    if with_distance:
        out = out.withColumn("distance", F.col("_nearest.distance"))
    return out.drop("_nearest")


def _weight(weight: str | None):
    return F.col(weight).cast("long") if weight else F.lit(1).cast("long")


def cost(df: DataFrame, centres: Sequence[Sequence[float]], features: str = "features",
         weight: str | None = None) -> DataFrame:
    """One row, ``cost``: sum of squared distances to the nearest centre."""
    d = nearest_centre(F.col(features), centres).getField("distance")
    return df.agg(F.coalesce(F.sum(d * _weight(weight)), F.lit(0.0)).alias("cost"))


def sizes(df: DataFrame, centres: Sequence[Sequence[float]], features: str = "features",
          weight: str | None = None) -> DataFrame:
    """``(cluster, rows)`` for clusters with rows, repeats counted."""
    return (
        assign(df, centres, features)
        .groupBy("cluster")
        .agg(F.sum(_weight(weight)).cast("long").alias("rows"))
    )


def fold_vectors(df: DataFrame, features: str = "features", weight: str | None = None) -> DataFrame:
    """``(features, weight)``: one row per distinct vector, weights summed."""
    return df.groupBy(features).agg(F.sum(_weight(weight)).cast("long").alias("weight"))


def lloyd(df: DataFrame, centres: Sequence[Sequence[float]], max_iter: int = 20, tol: float = 1e-4,
          features: str = "features", weight: str | None = None) -> tuple[Centres, list[int], int]:
    """Lloyd iterations from given centres, until no centre moves more than ``tol``.

    Each iteration assigns every vector to its nearest centre (ties to the
    lower id) and moves each centre to the mean of its vectors; a centre
    with none stays.  Only k rows of sums come back per iteration.  Returns
    (centres, sizes of the last assignment, iterations run).
    """
    folded = fold_vectors(df, features, weight).persist()
    try:
        current: Centres = [list(map(float, c)) for c in centres]
        dim = len(current[0]) if current else 0
        counts = [0] * len(current)
        iterations = 0
        for iterations in range(1, max_iter + 1):
            assigned = assign(folded, current, features)
            w = F.col("weight").cast("double")
            sums = assigned.groupBy("cluster").agg(
                F.sum("weight").alias("n"), *[F.sum(F.get(F.col(features), i) * w).alias(f"s{i}") for i in range(dim)]
            ).collect()
            updated = [list(c) for c in current]
            counts = [0] * len(current)
            for row in sums:
                c, n = row["cluster"], row["n"]
                counts[c] = int(n)
                if n:
                    updated[c] = [row[f"s{i}"] / n for i in range(dim)]
            moved = max(
                (sum((a - b) ** 2 for a, b in zip(u, c)) ** 0.5 for u, c in zip(updated, current)), default=0.0
            )
            current = updated
            if moved <= tol:
                break
        return current, counts, iterations
    finally:
        folded.unpersist()


def fit_kmeans(df: DataFrame, k: int = 7, seed: int = 1, max_iter: int = 20, tol: float = 1e-4,
               features: str = "features", weight: str | None = None, init_steps: int = 2) -> KMeansModel:
    """MLlib k-means (k-means|| start, Euclidean) on identical vectors folded into weights."""
    folded = fold_vectors(df, features, weight).select(
        array_to_vector(F.col(features)).alias("vector"), F.col("weight").cast("double").alias("weight")
    )
    folded = folded.persist()
    try:
        km = KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="vector", weightCol="weight",
            initMode="k-means||", initSteps=init_steps, distanceMeasure="euclidean",
        )
        return km.fit(folded)
    finally:
        folded.unpersist()


def silhouette(df: DataFrame, centres: Sequence[Sequence[float]], features: str = "features") -> float:
    """Mean over all rows of (b - a) / max(a, b), for squared distances and rows assigned to their nearest centre.

    ``a`` is the mean distance to the other rows of the same centre, ``b`` the least mean
    distance to the rows of another one.  A row counts as 0 where one of them
    does not exist or both are 0, and a table without rows gives 0.  ``df`` has a
    ``weight``: the rows that a row stands for.

    The mean distance to a cluster's rows follows from its mean and its spread
    around it, so no pairs of rows are formed.  Sums are taken relative to the
    centres, which keeps them small.
    """
    dim = len(centres[0]) if centres else 0
    assigned = assign(df, centres, features, with_distance=True)
    w = F.col("weight")
    literal = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    moved = F.zip_with(features, F.get(literal, F.col("cluster")), lambda x, c: x - c)
    found = assigned.withColumn("moved", moved).groupBy("cluster").agg(
        F.sum(w).alias("n"), F.sum(F.col("distance") * w).alias("far"), *[F.sum(F.get("moved", F.lit(i)) * w).alias(f"s{i}") for i in range(dim)]
    ).collect()  # one row a cluster
    if len(found) < 2:
        return 0.0
    means, spread, size = [], [], {}
    for r in found:
        shift = [r[f"s{i}"] / r["n"] for i in range(dim)]
        means.append([c + s for c, s in zip(centres[r["cluster"]], shift, strict=True)])
        spread.append(max(0.0, r["far"] / r["n"] - sum(s * s for s in shift)))
        size[r["cluster"]] = r["n"]
    clusters = F.array(*[
        F.struct(F.lit(r["cluster"]).alias("c"), F.array(*map(F.lit, m)).alias("mean"), F.lit(s).alias("spread"))
        for r, m, s in zip(found, means, spread, strict=True)
    ])

    def apart(c):
        squares = F.zip_with(features, c["mean"], lambda x, y: (x - y) * (x - y))
        return F.struct((c["c"] == F.col("cluster")).alias("own"), (F.aggregate(squares, F.lit(0.0), lambda t, x: t + x) + c["spread"]).alias("mean"))

    n = F.get(F.array(*[F.lit(size.get(i, 0)) for i in range(len(centres))]), F.col("cluster"))
    rows = assigned.select("weight", n.alias("n"), F.transform(clusters, apart).alias("apart"))
    rows = rows.select(
        "weight",
        # the mean over all rows of its cluster includes the row itself, at distance 0
        F.expr("filter(apart, x -> x.own)[0].mean * n / nullif(n - 1, 0)").alias("a"),
        F.expr("array_min(transform(filter(apart, x -> not x.own), x -> x.mean))").alias("b"),
    )
    value = F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.when(F.col("a").isNotNull(), F.greatest("a", "b"))), F.lit(0.0))
    return rows.agg(F.sum(value * w) / F.sum(w)).first()[0]


def model_centres(model: KMeansModel) -> Centres:
    return [list(map(float, c)) for c in model.clusterCenters()]


def distance_to(features: str, centre: Sequence[float]):
    return squared_distance(F.col(features), centre)
