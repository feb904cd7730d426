"""Reading the text tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.session import run_folder


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Columns of one table; without names, all of them."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back.

    Later steps then read the files, so a lost executor costs no recomputation.
    Tables that hold whole payloads are smaller with ``zstd``.
    """
    path = run_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, few: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with ``few``, which has one row per key, without a task for a very frequent key.

    ``few`` has to hold every frequent key, even one whose rows are not wanted
    afterwards: rows of keys that it lacks are shuffled.  It also has ``many``,
    the number of rows with its key, out of ``total``.  Keys with more than a
    thousandth of all rows are at most a thousand: they are broadcast, so their
    rows stay where they are.  All others are shuffled.
    """
    hot = F.broadcast(few.where(F.col("many") * 1000 > total).drop("many"))
    others = few.where(F.col("many") * 1000 <= total).drop("many")
    return rows.join(hot, keys).unionByName(rows.join(hot.select(*keys), keys, "left_anti").join(others, keys))


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Within this block, Spark hands texts to Python this many rows at a time.

    Spark's default of 10,000 rows can be a gigabyte of long texts, held twice.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
