"""Cleaning, encoding and data-quality reports for all-string tables.

All three are single ``select`` projections (or one aggregate) over the scan,
so Spark prunes columns, fuses the work into one code-generated stage and
needs no shuffle except the tiny final one of the quality report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.cells import is_decimal, NA, category_code, fill_na, strip_controls
from leadlens.specs import TableSpec


def na_fill(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace the exact cell ``'NA'`` with ``'0'`` in every non-category column.

    Ids and names are filled too, so two ``'NA'`` ids later join to each
    other.  Category columns pass through unchanged.
    """
    return df.select(
        *[(fill_na(F.col(c)) if c not in spec.categories else F.col(c)).alias(c) for c in spec.columns]
    )


def encode(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill ``'NA'`` in plain cells and replace category labels by their codes.

    Category cells are trimmed of characters up to U+0020 and looked up
    case-sensitively in the spec's one shared dictionary; a miss, ``'NA'`` or
    null gives ``'0'``.  Codes stay strings, so ``'00000'`` and ``'0'`` differ
    until the cells are read as numbers.
    """
    return df.select(
        *[
            (category_code(F.col(c), spec.dictionary) if c in spec.categories else fill_na(F.col(c))).alias(c)
            for c in spec.columns
        ]
    )


VALIDATION_KINDS = ("null", "na", "padded", "unknown", "not_number")


def validate(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count data-quality issues per column and kind, before encoding.

    Kinds: ``null``; ``na`` (exactly ``'NA'``); for categories ``padded``
    (trimming changes it and the trimmed text is a label) and ``unknown``
    (the trimmed text is not a label); for numeric feature columns
    ``not_number``.  One row per (column_name, kind) with cells above 0.

    All counters are computed in one pass as one aggregate row, which Spark
    pre-aggregates in every task before the single-row shuffle.
    """
    labels = F.array(*[F.lit(k) for k in spec.dictionary])
    exprs = []
    for c in spec.columns:
        col = F.col(c)
        checks = {"null": col.isNull(), "na": col == F.lit(NA)}
        usable = col.isNotNull() & (col != F.lit(NA))
        trimmed = strip_controls(col)
        if c in spec.categories:
            known = F.array_contains(labels, trimmed)
            checks["padded"] = usable & (trimmed != col) & known
            checks["unknown"] = usable & ~known
        elif c in spec.numeric:
            checks["not_number"] = usable & ~is_decimal(col)
        for kind, cond in checks.items():
            exprs.append(F.count_if(cond).alias(f"{c}\u0001{kind}"))
    counts = df.agg(*exprs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name.split("\u0001")[0]).alias("column_name"),
                    F.lit(name.split("\u0001")[1]).alias("kind"),
                    F.col(f"`{name}`").alias("cells"),
                )
                for name in counts.columns
            ]
        )
    )
    return counts.select(stacked.alias("r")).select("r.*").filter(F.col("cells") > 0)
