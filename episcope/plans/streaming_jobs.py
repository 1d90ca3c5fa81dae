"""Streaming jobs over a data folder's raw report table, resumable from their checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episcope.plans.cleaning import TYPED_REPORTS_SQL
from episcope.sources.schemas import TYPED_REPORTS
from episcope.sources.storage import dataset_dir
from episcope.sources.tables import table_path
from episcope.streaming.reports import (
    read_first_reports,
    read_totals,
    run_first_reports_stream,
    run_ingest_stream,
    run_monthly_totals_stream,
)


def _report_source(data_dir: str) -> str:
    """The raw report table as a pattern: a stream takes a plain path only if it is a folder."""
    path = table_path(data_dir, "outbreak_reports")
    return f"{path[:-1]}[{path[-1]}]"


def ingest_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest report files not yet seen into the streamed typed table; return the whole table."""
    root = dataset_dir(spark, data_dir, "streams", "typed_reports")
    run_ingest_stream(spark, _report_source(data_dir), f"{root}/table", f"{root}/checkpoint")
    return spark.read.schema(TYPED_REPORTS).parquet(f"{root}/table")


def stream_series_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold report files not yet seen into the running monthly totals; return the totals."""
    root = dataset_dir(spark, data_dir, "streams", "monthly_totals")
    run_monthly_totals_stream(spark, _report_source(data_dir), f"{root}/table", f"{root}/checkpoint")
    return read_totals(spark, f"{root}/table")


def drop_resent_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in report files not yet seen without their re-sent copies; return all reports kept.

    Copies go to a table of their own, with the report they repeat.
    """
    folder = dataset_dir(spark, data_dir, "streams", "first_reports")
    run_first_reports_stream(spark, _report_source(data_dir), folder)
    return read_first_reports(spark, folder)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_SERIES_MONTHLY_TOTALS_SQL = (
    "WITH "
    + TYPED_REPORTS_SQL
    + " SELECT district, disease, year, mon, coalesce(sum(cases), 0.0) AS total_cases, "
    "count(*)::BIGINT AS reports FROM typed WHERE regexp_matches(state, '(?i)tamil') AND date IS NOT NULL "
    "AND district IS NOT NULL AND disease IS NOT NULL GROUP BY district, disease, year, mon"
)

DROP_RESENT_REPORTS_SQL = (
    "WITH "
    + TYPED_REPORTS_SQL
    + """ SELECT typed.* FROM typed JOIN (SELECT record_id, row_number() OVER (
    PARTITION BY week_of_outbreak, state_ut, district, "Disease", "Cases", "Deaths", day, mon, year, "Latitude", "Longitude", preci, "LAI", "Temp"
    ORDER BY received_at, record_id) AS copy FROM outbreak_reports) USING (record_id) WHERE copy = 1"""
)
