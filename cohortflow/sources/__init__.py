"""Table sources with declared schemas, and versioned table outputs."""

from .registers import (
    COMMUNES_SCHEMA,
    CORRECTIONS_SCHEMA,
    PRIMARY_SCHEMA,
    SCHEMAS,
    SECONDARY_SCHEMA,
    Registers,
    read_catalog_table,
    read_stream,
    read_table,
    source_path,
    table_path,
)

__all__ = [
    "COMMUNES_SCHEMA",
    "CORRECTIONS_SCHEMA",
    "PRIMARY_SCHEMA",
    "SCHEMAS",
    "SECONDARY_SCHEMA",
    "Registers",
    "read_catalog_table",
    "read_stream",
    "read_table",
    "source_path",
    "table_path",
]
