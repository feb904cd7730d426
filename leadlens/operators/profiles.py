"""Conversion rates by profile, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "all"


def conversion_cube(profiles: DataFrame, buyers: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """``labels``, customers, buyers and rate for every combination of labels, any of which may be summed over ('all').

    ``profiles`` has a ``customer_id`` and the labels in each row, ``buyers`` one
    row per ``customer_id``.  Customers are distinct in every row of the result,
    even if their own rows differ.  Null ids take no part, and null labels are
    values of their own.

    Customers are first counted by the set of profiles that they have.  There are
    few such sets, so only these counts, not the customers, are copied for the
    subtotals.
    """
    own = profiles.where("customer_id is not null").groupBy("customer_id").agg(F.collect_set(F.struct(*labels)).alias("own"))
    bought = own.join(buyers.select("customer_id", F.lit(1).alias("bought")), "customer_id", "left")
    counts = bought.groupBy(F.array_sort("own").alias("own")).agg(F.count("*").alias("customers"), F.count("bought").alias("buyers"))

    def subtotals(profile):
        return F.array(*[
            F.struct(*[(F.lit(ALL) if mask >> i & 1 else profile[c]).alias(c) for i, c in enumerate(labels)])
            for mask in range(1 << len(labels))
        ])

    cells = counts.select(F.explode(F.array_distinct(F.flatten(F.transform("own", subtotals)))).alias("cell"), "customers", "buyers")
    found = cells.groupBy("cell").agg(F.sum("customers").alias("customers"), F.sum("buyers").alias("buyers"))
    return found.select("cell.*", "customers", "buyers", (F.col("buyers") / F.col("customers")).alias("rate"))
