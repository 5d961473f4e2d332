"""Readers for the telemetry tables: Parquet files, SQL stores and named-parameter SQL."""

from telemark.sources.tables import (
    SchemaDriftError,
    check_schema,
    read_table,
)

__all__ = ["SchemaDriftError", "check_schema", "read_table"]
