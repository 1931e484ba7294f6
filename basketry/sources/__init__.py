"""Sources (raw exports) and sinks (tables, JSON records)."""

from basketry.sources.raw import (
    DEFAULT_TABLE_NAMES,
    REQUIRED_COLUMNS,
    SEQ,
    TABLES,
    MissingInputError,
    RawSource,
    load_raw_tables,
    raw_row_counts,
    read_raw_table,
)
from basketry.sources.sinks import (
    export_json_records,
    read_json_records,
    read_table,
    write_json_records,
    write_table,
)

__all__ = [
    "DEFAULT_TABLE_NAMES",
    "REQUIRED_COLUMNS",
    "SEQ",
    "TABLES",
    "MissingInputError",
    "RawSource",
    "load_raw_tables",
    "raw_row_counts",
    "read_raw_table",
    "export_json_records",
    "read_json_records",
    "read_table",
    "write_json_records",
    "write_table",
]
