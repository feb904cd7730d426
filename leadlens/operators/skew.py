"""Skew-safe joins.

Sales are skewed: one fleet account can hold a large share of all rows.  A
plain shuffle join sends every row of a key to one task, so that task would
hold the whole hot key.  :func:`salted_join` splits each hot key of the many
side into several salts and copies the few matching rows of the other side
once per salt.  Only keys above a share of all rows are salted, so there are
few of them at any size of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more than this share of the many side's rows is split into parts
# of that share, so at most 1 / HOT_SHARE keys are hot.
HOT_SHARE = 0.001


def hot_keys(many: DataFrame, key: str, min_rows: int, rows_per_salt: int) -> DataFrame:
    """``(key, _salts)`` for each non-null key with more than ``min_rows`` rows.

    Counting is pre-aggregated in every task, so the shuffle carries one row
    per key and task.  The result has at most ``rows / min_rows`` rows.
    """
    counts = many.select(key).filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.filter(F.col("_rows") > min_rows).select(
        key, F.ceil(F.col("_rows") / F.lit(rows_per_salt)).cast("int").alias("_salts")
    )


def salted_join(few: DataFrame, many: DataFrame, key: str,
                min_rows: int | None = None, rows_per_salt: int | None = None,
                salt_by: list[Column] | None = None) -> DataFrame:
    """Equi-join ``few`` and ``many`` on ``key`` without a hot-key task.

    Rows of a hot key on the many side are spread over ``_salts`` salts by a
    hash of their content, so the split is the same on every re-run; the
    few side's rows of that key are copied once per salt.  Results equal a
    plain inner join on ``key``; null keys never match.
    """
    if min_rows is None:
        min_rows = max(1, int(many.select(key).count() * HOT_SHARE))
    rows_per_salt = rows_per_salt or min_rows
    hot = F.broadcast(hot_keys(many, key, min_rows, rows_per_salt))
    salt_cols = salt_by if salt_by is not None else [F.col(c) for c in many.columns]
    many_salted = many.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*salt_cols), F.col("_salts")).cast("int")
        ),
    ).drop("_salts")
    few_salted = few.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_salts") - F.lit(1))
            )
        ),
    ).drop("_salts")
    return few_salted.join(many_salted, [key, "_salt"], "inner").drop("_salt")
