"""Table schemas, readers and writers."""

from churnwise.sources.tables import (
    RAW_SCHEMAS,
    RAW_TABLES,
    read_raw_csv,
    read_table,
    normalize_columns,
    table_path,
    write_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "normalize_columns",
    "read_raw_csv",
    "read_table",
    "table_path",
    "write_table",
]
