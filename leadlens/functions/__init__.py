"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation with no Python in
the row path.
"""

from leadlens.functions.cells import (
    NA,
    category_code,
    decode_value,
    fill_na,
    is_decimal,
    parse_number,
    parse_numbers,
    strip_controls,
    to_bigint,
)
from leadlens.functions.hashing import split_bucket, is_train
from leadlens.functions.vectors import nearest_centre, squared_distance

__all__ = [
    "NA",
    "category_code",
    "decode_value",
    "fill_na",
    "is_decimal",
    "parse_number",
    "parse_numbers",
    "strip_controls",
    "to_bigint",
    "split_bucket",
    "is_train",
    "nearest_centre",
    "squared_distance",
]
