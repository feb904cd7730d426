"""Running totals and neighbours in a global order, without sorting everything in one task.

Rows are dealt out in ranges of the order and saved, so that the ranges stay as
they are.  Each range is then worked on alone; only one row a range (and group)
is put in order across them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import saved


def in_ranges(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``part``, the number of the range of ``order`` that a row lies in."""
    return saved(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")


def running_totals(rows: DataFrame, group: str, order: list, columns: list[str]) -> DataFrame:
    """Add, for each of ``columns``, ``<column>_upto`` and ``<column>_all``.

    They are the sums over the rows of the same ``group`` up to this one in the
    given order, and over all of them.  ``group`` holds no nulls, and the order
    has no ties within a group.
    """
    placed = in_ranges(rows, group, *order)
    totals = placed.groupBy(group, "part").agg(*[F.sum(c).alias(c) for c in columns])
    everything = Window.partitionBy(group)
    before = totals.select(
        group, "part",
        *[(F.sum(c).over(everything.orderBy("part")) - F.col(c)).alias(f"{c}_before") for c in columns],
        *[F.sum(c).over(everything).alias(f"{c}_all") for c in columns],
    )
    inside = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.select("*", *[F.sum(c).over(inside).alias(f"{c}_inside") for c in columns])
    return running.join(before, [group, "part"]).select(
        *rows.columns,
        *[(F.col(f"{c}_before") + F.col(f"{c}_inside")).alias(f"{c}_upto") for c in columns],
        *[f"{c}_all" for c in columns],
    )


def with_next(rows: DataFrame, around: bool = False) -> DataFrame:
    """Add ``next``: the following row, as a struct, when rows are ordered by their columns from left to right.

    Nulls come first.  The last row has none, or the first row if ``around``.
    """
    placed = in_ranges(rows, *rows.columns)
    row = F.struct(*rows.columns)
    edges = placed.groupBy("part").agg(F.min(row).alias("first"))  # one row a range
    following = F.lead("first").over(Window.orderBy("part"))
    if around:
        following = F.coalesce(following, F.min("first").over(Window.partitionBy()))
    edges = edges.select("part", following.alias("beyond"))
    inside = placed.withColumn("inside", F.lead(row).over(Window.partitionBy("part").orderBy(*rows.columns)))
    return inside.join(F.broadcast(edges), "part").select(*rows.columns, F.coalesce("inside", "beyond").alias("next"))
