"""Readers for the raw inputs: parquet tables, behaviour CSV lines, text files."""

from clicktide.sources.tables import (
    behaviors,
    clicks,
    read_table,
    table_path,
)

__all__ = ["behaviors", "clicks", "read_table", "table_path"]
