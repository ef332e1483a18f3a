"""Readers for the all-text staging extracts and writers for modelled tables."""

from martkit.sources.staging import (
    STAGING_SCHEMAS,
    Staging,
    all_text_schema,
    load_staging,
    read_staging,
    read_staging_csv,
)
from martkit.sources.tables import read_table, write_table

__all__ = ["STAGING_SCHEMAS", "Staging", "all_text_schema", "load_staging", "read_staging",
           "read_staging_csv", "read_table", "write_table"]
