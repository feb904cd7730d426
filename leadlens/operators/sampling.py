"""Seeded train/test splits by a hash of a key column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.hashing import is_train


def split(df: DataFrame, key: str, seed: int = 1, train_percent: int = 80) -> DataFrame:
    """Add ``is_train``: true for about ``train_percent`` percent of keys.

    All rows of one key fall on one side, and the split does not depend on
    partitioning, row order or re-execution.  It is a projection: no shuffle.
    """
    return df.withColumn("is_train", is_train(F.col(key), seed, train_percent))


def random_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 1):
    """Row-level random split, for callers who want Spark's ``randomSplit``.

    Rows of one key may land on both sides, and the result depends on the
    input partitioning; :func:`split` is the stable choice.
    """
    return df.randomSplit(list(weights), seed)
