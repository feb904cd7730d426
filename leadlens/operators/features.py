"""Feature vectors from cleaned tables, and decoding vectors back into labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.cells import decode_value, parse_numbers
from leadlens.specs import TableSpec


def feature_vector(spec: TableSpec) -> Column:
    """array<double> of the spec's feature columns of a cleaned row.

    Codes are read as one decimal number (``'010'`` is 10.0); a null cell is
    0.0 in its own slot; text that is not a number fails the job.
    """
    return parse_numbers({c: F.col(c) for c in spec.features})


def featurize(cleaned: DataFrame, spec: TableSpec, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Key columns plus ``features`` for every cleaned row, repeats kept."""
    keep = keep if keep is not None else (spec.columns[0],)
    return cleaned.select(*keep, feature_vector(spec).alias("features"))


def decode_columns(features: Column, spec: TableSpec) -> list[Column]:
    """Per feature: the decoded label for categories, the number otherwise."""
    out = []
    for i, c in enumerate(spec.features):
        value = F.get(features, i)
        out.append((decode_value(value, spec.decoders[c]) if c in spec.categories else value).alias(c))
    return out


def decode(featurized: DataFrame, spec: TableSpec, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Turn feature vectors back into one column per feature.

    Category features get their label from the column's own reverse
    dictionary (a value with no label gives null); numbers pass through.
    """
    keep = keep if keep is not None else (spec.columns[0],)
    return featurized.select(*keep, *decode_columns(F.col("features"), spec))


def item(features: Column, spec: TableSpec) -> Column:
    """The product a sale describes: decoded categories plus its numbers, as a struct."""
    return F.struct(*decode_columns(features, spec))


def items(featurized: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ("customer_id", "sale_ref")) -> DataFrame:
    return featurized.select(*keep, item(F.col("features"), spec).alias("item"))
