"""Readers and writers: Parquet source tables, CSV folders, catalog tables and JDBC."""

from starmart.sources.tables import (
    Sources,
    csv_scan,
    csv_sink,
    load_sources,
    publish_table,
    read_source,
    table_scan,
)
from starmart.sources.workspace import work_dir

__all__ = [
    "Sources",
    "csv_scan",
    "csv_sink",
    "load_sources",
    "publish_table",
    "read_source",
    "table_scan",
    "work_dir",
]
