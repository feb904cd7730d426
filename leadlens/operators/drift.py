"""Comparing the distributions of two tables, value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.session import saved


def greatest_distance(counts: DataFrame) -> DataFrame:
    """``(feature, distance)``: the Kolmogorov-Smirnov distance of two distributions for each feature.

    ``counts`` has one row per feature and value with the rows of the ``old``
    and the ``new`` table that have it.  The distance is the greatest difference
    of their shares of rows up to a value, and null if either has no rows.

    Values are dealt out in ranges and summed up within each; only the ranges'
    totals, one row each, are added up in order.  So a feature may have any
    number of distinct values.
    """
    ranged = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())
    ranged = saved(ranged, "value-ranges")
    totals = ranged.groupBy("feature", "part").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    before = totals.select(
        "feature", "part",
        *[F.expr(f"sum({c}) over (partition by feature order by part) - {c}").alias(f"{c}_before") for c in ("old", "new")],
        *[F.expr(f"sum({c}) over (partition by feature)").alias(f"{c}_all") for c in ("old", "new")],
    )
    inside = [
        F.expr(f"sum({c}) over (partition by feature, part order by value rows unbounded preceding)").alias(f"{c}_inside")
        for c in ("old", "new")
    ]
    share = {c: F.try_divide(F.col(f"{c}_before") + F.col(f"{c}_inside"), F.col(f"{c}_all")) for c in ("old", "new")}
    running = ranged.select("feature", "part", *inside).join(before, ["feature", "part"])
    return running.groupBy("feature").agg(F.max(F.abs(share["old"] - share["new"])).alias("distance"))


def feature_drift(old: DataFrame, new: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """One row per feature: missing shares and means of both tables, and their greatest distance.

    ``old`` and ``new`` hold, for each row, ``values`` (a number per feature) and
    ``missing`` (whether the raw cell was missing), both in the order of ``features``.
    """
    cells = None
    for side, rows in (("old", old), ("new", new)):
        every = F.explode(F.arrays_zip(F.array(*[F.lit(f) for f in features]).alias("feature"), F.col("values"), F.col("missing")))
        one = rows.select(every.alias("cell")).select(
            F.col("cell.feature").alias("feature"), F.col("cell.values").alias("value"), F.col("cell.missing").cast("int").alias("missing"),
            F.lit(int(side == "old")).alias("old"), F.lit(int(side == "new")).alias("new"),
        )
        cells = one if cells is None else cells.union(one)
    counts = cells.groupBy("feature", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"),
        F.sum(F.col("old") * F.col("missing")).alias("old_gaps"), F.sum(F.col("new") * F.col("missing")).alias("new_gaps"),
    )
    counts = saved(counts, "value-counts")
    sums = counts.groupBy("feature").agg(
        *[F.try_divide(F.sum(f"{side}_gaps"), F.sum(side)).alias(f"{side}_missing") for side in ("old", "new")],
        *[F.try_divide(F.sum(F.col(side) * F.col("value")), F.sum(side)).alias(f"{side}_mean") for side in ("old", "new")],
    )
    return sums.join(greatest_distance(counts.select("feature", "value", "old", "new")), "feature")
