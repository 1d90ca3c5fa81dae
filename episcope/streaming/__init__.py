"""Structured Streaming jobs: typed ingest, running monthly case totals, removal of re-sent copies."""

from episcope.streaming.reports import (
    monthly_totals_stream,
    read_first_reports,
    read_removed_copies,
    read_totals,
    run_first_reports_stream,
    run_ingest_stream,
    run_monthly_totals_stream,
    typed_report_stream,
)

__all__ = [
    "monthly_totals_stream",
    "read_first_reports",
    "read_removed_copies",
    "read_totals",
    "run_first_reports_stream",
    "run_ingest_stream",
    "run_monthly_totals_stream",
    "typed_report_stream",
]
