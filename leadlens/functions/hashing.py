"""Seeded, partition-independent hash buckets for train/test splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(key: Column, seed: int = 1, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of a key: first 8 hex digits of md5('<seed>:<key>').

    The value depends only on the key text, so a split made with it is the
    same under any partitioning, row order or re-execution.  A null key
    hashes as the empty string.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(key, F.lit(""))))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def is_train(key: Column, seed: int = 1, train_percent: int = 80) -> Column:
    """True for about ``train_percent`` percent of keys."""
    return split_bucket(key, seed) < F.lit(train_percent)
