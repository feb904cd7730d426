"""Sources: Parquet exports, header-checked CSV files, and CSV files delivered as lines."""

from leadlens.sources.tables import (
    HeaderMismatch,
    car_sales,
    csv_drops,
    new_leads,
    old_leads,
    read_csv,
    read_table,
    string_schema,
    table_path,
)

__all__ = [
    "HeaderMismatch",
    "car_sales",
    "csv_drops",
    "new_leads",
    "old_leads",
    "read_csv",
    "read_table",
    "string_schema",
    "table_path",
]
