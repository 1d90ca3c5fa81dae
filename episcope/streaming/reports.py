"""Streaming ingest of raw reports and running monthly totals per series.

Both jobs read report files as they land, keep their progress in a checkpoint folder, and can be
stopped and restarted at any point:

- The typed ingest appends to a Parquet file sink, whose commit log makes each batch visible
  exactly once; readers of the folder see only committed files.
- The monthly totals keep one running (total, count) per (district, disease, year, month) in the
  state store. No watermark is set, so a report updates its month however late it arrives. Each
  batch's updated keys carry their full current totals and replace those keys in the output
  table, where only the months they belong to are written anew; replaying a batch after a failure
  writes the same values, so nothing is counted twice.
- The removal of re-sent copies compares a batch with the reports kept so far from the same months:
  copies have equal dates. So the kept table itself is the memory, however long it reaches back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.operators.checks import mark_copies
from episcope.operators.clean import filter_state
from episcope.sources.reports import type_reports
from episcope.sources.schemas import RAW_REPORTS
from episcope.sources.storage import stored
from episcope.streaming import parts

TOTAL_KEYS = ["district", "disease", "year", "mon"]


def raw_report_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Raw report files landing in folder ``source`` as a stream.

    ``file_glob`` restricts the stream to matching file names. No watermark is set, so no row is
    dropped for lateness.
    """
    reader = spark.readStream.schema(RAW_REPORTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def typed_report_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """``raw_report_stream`` with typed rows."""
    return type_reports(raw_report_stream(spark, source, max_files_per_trigger, file_glob))


def run_ingest_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Append every report file not yet ingested to the typed table, then stop."""
    query = (
        typed_report_stream(spark, source, max_files_per_trigger, file_glob)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(table_dir)
    )
    query.awaitTermination()


def monthly_totals_stream(typed: DataFrame, state_pattern: str = "Tamil") -> DataFrame:
    """Running case totals and report counts per series month of one state's dated reports."""
    valid = (
        F.col("date").isNotNull() & F.col("district").isNotNull() & F.col("disease").isNotNull()
    )
    return (
        filter_state(typed, state_pattern)
        .where(valid)
        .groupBy(*TOTAL_KEYS)
        .agg(
            F.coalesce(F.sum("cases"), F.lit(0.0)).alias("total_cases"),
            F.count(F.lit(1)).cast("bigint").alias("reports"),
        )
    )


TOTALS_SCHEMA = "district string, disease string, year int, mon int, total_cases double, reports bigint"


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The totals table as the last finished batch left it (empty if none yet)."""
    newest = parts.newest(parts.log(spark, table_dir), by="part")
    return parts.read_parts(spark, table_dir, "totals", TOTALS_SCHEMA, newest).drop("part")


def _merge_totals(spark: SparkSession, table_dir: str):
    def merge(updates: DataFrame, batch_id: int) -> None:
        fresh, months = parts.arrived(spark, updates.select(*TOTAL_KEYS, "total_cases", "reports"))
        touched = [e for e in parts.newest(parts.log(spark, table_dir), by="part") if e.part in set(months)]
        current = parts.read_parts(spark, table_dir, "totals", TOTALS_SCHEMA, touched)
        kept = current.join(fresh.select(*TOTAL_KEYS), TOTAL_KEYS, "left_anti")
        parts.write_parts(spark, table_dir, batch_id, months, {"totals": kept.unionByName(fresh)})

    return merge


def run_monthly_totals_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    state_pattern: str = "Tamil",
    file_glob: str | None = None,
) -> None:
    """Fold every report file not yet seen into the running totals table, then stop."""
    typed = typed_report_stream(spark, source, max_files_per_trigger, file_glob)
    totals = monthly_totals_stream(typed, state_pattern)
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_merge_totals(spark, table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


RAW_SCHEMA = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_REPORTS.fields)


def keep_first_reports(spark: SparkSession, folder: str):
    """Batch handler that adds a batch's first reports and its re-sent copies to tables in ``folder``."""

    def split(batch: DataFrame, batch_id: int) -> None:
        rows, months = parts.arrived(spark, batch)
        earlier = parts.newest([e for e in parts.log(spark, folder) if e.batch < batch_id], by="batch")
        seen = parts.read_parts(spark, folder, "kept", RAW_SCHEMA, [e for e in earlier if e.part in set(months)])
        marked = stored(mark_copies(rows, seen.select(*rows.columns)), "marked")
        first, copies = marked.where("repeats is null").drop("repeats"), marked.where("repeats is not null")
        parts.write_parts(spark, folder, batch_id, months, {"kept": first, "removed": copies})

    return split


def read_first_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All reports kept so far, typed."""
    entries = parts.newest(parts.log(spark, folder), by="batch")
    return type_reports(parts.read_parts(spark, folder, "kept", RAW_SCHEMA, entries))


def read_removed_copies(spark: SparkSession, folder: str) -> DataFrame:
    """All raw rows removed so far, with ``repeats``, the ``record_id`` of the report they repeat."""
    entries = parts.newest(parts.log(spark, folder), by="batch")
    return parts.read_parts(spark, folder, "removed", f"{RAW_SCHEMA}, repeats bigint", entries).drop("part")


def run_first_reports_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Split every report file not yet seen into first reports and re-sent copies, then stop.

    Files are expected in order of arrival; within a batch the order of rows doesn't matter. ``folder``
    holds the tables and the stream's progress, which belong together.
    """
    query = (
        raw_report_stream(spark, source, max_files_per_trigger, file_glob)
        .writeStream.foreachBatch(keep_first_reports(spark, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
