"""Reading lead and sales tables: Parquet exports and header-checked CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.specs import LEADS, SALES, TableSpec


class HeaderMismatch(ValueError):
    """A file's header does not equal the expected header exactly."""


def string_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in spec.columns])


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read an all-string table stored as Parquet, keeping only the spec's columns.

    Selecting the columns by name lets Spark prune the scan to them.
    """
    df = spark.read.parquet(path)
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return spread(df.select(*[F.col(c).cast("string").alias(c) for c in spec.columns]))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A single large row group is read by one task, which would then do all
    the cleaning alone.  Large inputs made of many files already split into
    many tasks, and are left as they are.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def old_leads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "old_leads"), LEADS)


def new_leads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "new_leads"), LEADS)


def car_sales(spark: SparkSession, folder: str, spec: TableSpec = SALES) -> DataFrame:
    return read_table(spark, table_path(folder, "car_sales"), spec)


def csv_drops(spark: SparkSession, folder: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(folder, "csv_drops")))


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read CSV files with a header into an all-string table named by the spec.

    Nothing is inferred: every cell is a nullable string.  The header must
    equal the spec's headers exactly (case and inner spaces included);
    otherwise :class:`HeaderMismatch` is raised before any data is read.
    Cells are not trimmed, and doubled quotes inside quoted cells unescape.
    """
    reader = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "false")
    )
    header = tuple(reader.csv(path).columns)
    if header != spec.headers:
        raise HeaderMismatch(f"{path}: header {list(header)} is not {list(spec.headers)}")
    raw = reader.schema(T.StructType([T.StructField(h, T.StringType(), True) for h in spec.headers])).csv(path)
    return raw.toDF(*spec.columns)
