"""Cell-level cleaning: the missing mark, trimming, dictionary codes, numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exports' own missing-value mark; only this exact, untrimmed text counts.
NA = "NA"

# Leading and trailing characters up to U+0020 (spaces, tabs, other control
# characters).  Spark's trim() only removes spaces, so btrim is given the
# whole set.
_EDGE_CONTROLS = "".join(chr(c) for c in range(0x21))


def strip_controls(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.btrim(col, F.lit(_EDGE_CONTROLS))


def fill_na(col: Column) -> Column:
    """Exactly ``'NA'`` becomes ``'0'``; everything else, null included, stays."""
    return F.when(col == F.lit(NA), F.lit("0")).otherwise(col)


def _literal_map(pairs: Mapping) -> Column:
    items = []
    for k, v in pairs.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def category_code(col: Column, dictionary: Mapping[str, str]) -> Column:
    """Trim, then look up case-sensitively; a miss, ``'NA'`` or null gives ``'0'``.

    Most cells are labels as they stand, and only the others are trimmed.
    """
    codes = _literal_map(dictionary)
    return F.coalesce(F.try_element_at(codes, col), F.try_element_at(codes, strip_controls(col)), F.lit("0"))


def decode_value(value: Column, decoder: Mapping[float, str]) -> Column:
    """Turn a feature value back into its label; a value with no label gives null."""
    return F.try_element_at(_literal_map(decoder), value)


# Java's number parser also takes "NaN", "Infinity", "5d" and hexadecimal text; cells must be decimal.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_decimal(col: Column) -> Column:
    """True when the trimmed cell is a decimal number; null for null."""
    return strip_controls(col).rlike(_DECIMAL)


# The same for a cell with its edges, which saves trimming it first.
_NUMBER = r"^[\x00-\x20]*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+[\x00-\x20]*+\z"


def parse_numbers(cells: Mapping[str, Column]) -> Column:
    """array<double> of cleaned cells, read as decimal numbers after trimming; null gives 0.0.

    A non-null cell that is not a number stops the job with an error naming
    the column and the text, instead of silently becoming 0.  One function is
    applied to all cells: code generated for each of them would make a method
    too long for the JVM to compile, and rows would be interpreted.
    """
    names = F.array(*map(F.lit, cells))

    def number(text: Column, i: Column) -> Column:
        wrong = F.raise_error(F.concat(F.lit("not a number in "), F.get(names, i), F.lit(": "), text)).cast("double")
        return F.coalesce(F.when(text.isNull() | text.rlike(_NUMBER), text.try_cast("double")).otherwise(wrong), F.lit(0.0))

    return F.transform(F.array(*cells.values()), number)


def parse_number(col: Column, column_name: str) -> Column:
    """One cell read as :func:`parse_numbers` does."""
    return F.get(parse_numbers({column_name: col}), 0)


def to_bigint(col: Column) -> Column:
    """Read text as a 64-bit integer; unreadable text gives null."""
    return col.try_cast("bigint")
