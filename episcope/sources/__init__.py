"""Schemas, readers and writers of the report, census and score tables."""

from episcope.sources.reports import parse_failures, read_processed, type_reports, write_processed
from episcope.sources.storage import dataset_dir, latest_version, publish, shared_dir
from episcope.sources.tables import read_raw_reports, read_table, table_path

__all__ = [
    "dataset_dir",
    "latest_version",
    "parse_failures",
    "publish",
    "read_processed",
    "read_raw_reports",
    "read_table",
    "shared_dir",
    "table_path",
    "type_reports",
    "write_processed",
]
