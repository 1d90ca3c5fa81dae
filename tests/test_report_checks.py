"""Faults and copies of raw reports, humidity aligned with reports, and streams that drop copies."""

import datetime

import pytest
from conftest import data_root
from oracle import assert_same
from pyspark.sql import Window
from pyspark.sql import functions as F

from episcope.operators.climate import align_humidity
from episcope.plans import cleaning, streaming_jobs
from episcope.sources.reports import type_reports
from episcope.sources.storage import dataset_dir, latest_version
from episcope.sources.tables import read_table
from episcope.streaming import reports as streams


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (cleaning.quarantine_reports, cleaning.QUARANTINE_REPORTS_SQL),
        (cleaning.align_climate, cleaning.ALIGN_CLIMATE_SQL),
        (streaming_jobs.drop_resent_reports_stream, streaming_jobs.DROP_RESENT_REPORTS_SQL),
    ],
    ids=["quarantine", "climate", "copies"],
)
def test_jobs_match_reference_sql(spark, folder, job, sql):
    data_dir = f"{data_root()}/{folder}"
    assert_same(job(spark, data_dir), sql, data_dir, key=["record_id"])


def test_cleaning_parses_raw_reports_once(spark, monkeypatch):
    read = []
    write = cleaning.write_processed
    monkeypatch.setattr(cleaning, "write_processed", lambda df, *a, **k: read.extend(df.inputFiles()) or write(df, *a, **k))
    cleaning.clean_reports(spark, f"{data_root()}/sf0.001")
    assert read and not any("outbreak_reports.parquet" in f for f in read)


def test_each_report_is_in_one_of_the_two_tables(spark):
    data_dir = f"{data_root()}/odd"
    result = cleaning.quarantine_reports(spark, data_dir)
    read = lambda name: spark.read.parquet(latest_version(spark, dataset_dir(spark, data_dir, name)))
    accepted, quarantined = read("accepted_reports"), read("quarantined_reports")
    assert "cases" in accepted.columns and {"Cases", "faults"} <= set(quarantined.columns)
    assert sorted(r.record_id for r in accepted.collect()) == sorted(r.record_id for r in result.where("accepted").collect())
    assert accepted.count() + quarantined.count() == result.count() == read_table(spark, data_dir, "outbreak_reports").count()


def test_humidity_is_the_last_one_measured_before_a_report(spark):
    day = lambda d, hour=0: datetime.datetime(2020, 3, d, hour, tzinfo=datetime.timezone.utc)
    readings = [(1, " Salem", day(1), 40.0), (2, "SALEM\t", day(3, 23), 50.0), (3, "salem", day(3, 23), 60.0)]
    readings += [(4, "salem", day(4), float("nan")), (5, "salem", day(4), 101.0), (6, "salem", day(5), None), (7, None, day(3), 9.0)]
    readings = spark.createDataFrame(readings, "reading_id long, district string, measured_at timestamp, humidity_pct double")
    date = lambda month, d: datetime.date(2020, month, d)
    reports = [(1, "Salem", date(2, 28)), (2, "Salem", date(3, 2)), (3, "Salem", date(3, 3)), (4, "salem ", date(3, 30))]
    reports += [(5, "Salem", date(3, 31)), (6, None, date(3, 3)), (7, "Salem", None), (8, "Erode", date(3, 3))]
    reports = spark.createDataFrame(reports, "record_id long, district string, date date")
    got = {r.record_id: r.reading_id for r in align_humidity(reports, readings).collect()}
    assert got == {1: None, 2: 1, 3: 3, 4: 3, 5: None, 6: None, 7: None, 8: None}
    assert align_humidity(reports, readings.limit(0)).where("reading_id is null").count() == 8


def _arrivals(spark, n):
    raw = read_table(spark, f"{data_root()}/odd", "outbreak_reports")
    place = F.ntile(n).over(Window.orderBy("received_at", "record_id"))
    parts = raw.withColumn("_part", place).persist()
    return raw, [parts.where(F.col("_part") == i + 1).drop("_part") for i in range(n)]


def test_copies_are_dropped_whatever_the_batches(spark, fresh_dir):
    raw, batches = _arrivals(spark, 3)
    landing, folder = f"{fresh_dir}/arrivals", f"{fresh_dir}/first"
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.parquet(f"{landing}/part{i}")
        for _ in range(2):  # the second run finds nothing new
            streams.run_first_reports_stream(spark, f"{landing}/*", folder)
    content = [c for c in raw.columns if c not in ("record_id", "received_at")]
    place = F.row_number().over(Window.partitionBy(*content).orderBy("received_at", "record_id"))
    first = F.first("record_id").over(Window.partitionBy(*content).orderBy("received_at", "record_id"))
    want = raw.withColumns({"place": place, "first": first})
    kept = streams.read_first_reports(spark, folder)
    assert kept.count() == want.where("place = 1").count() < raw.count()
    assert kept.exceptAll(type_reports(want.where("place = 1"))).count() == 0
    removed = {r.record_id: r.repeats for r in streams.read_removed_copies(spark, folder).collect()}
    assert removed == {r.record_id: r["first"] for r in want.where("place > 1").collect()}


def test_a_batch_repeated_after_a_failure_counts_once(spark, fresh_dir):
    raw, batches = _arrivals(spark, 2)
    folder = f"{fresh_dir}/repeated"
    handle = streams.keep_first_reports(spark, folder)
    for i in (0, 0, 1, 1):
        handle(batches[i], i)
    kept, removed = streams.read_first_reports(spark, folder), streams.read_removed_copies(spark, folder)
    ids = [r.record_id for r in kept.select("record_id").union(removed.select("record_id")).collect()]
    assert sorted(ids) == sorted(r.record_id for r in raw.select("record_id").collect())


def test_a_batch_writes_only_the_months_it_touches(spark, fresh_dir):
    folder = f"{fresh_dir}/months"
    merge = streams._merge_totals(spark, folder)
    schema = streams.TOTALS_SCHEMA
    merge(spark.createDataFrame([("a", "x", 2020, 1, 5.0, 1), ("b", "x", 2020, 1, 1.0, 1), ("a", "x", 2020, 2, 7.0, 2)], schema), 0)
    before = set(streams.read_totals(spark, folder).where("mon = 2").inputFiles())
    merge(spark.createDataFrame([("a", "x", 2020, 1, 9.0, 2)], schema), 1)
    totals = streams.read_totals(spark, folder)
    assert sorted((r.district, r.mon, r.total_cases) for r in totals.collect()) == [("a", 1, 9.0), ("a", 2, 7.0), ("b", 1, 1.0)]
    february = {r.f for r in totals.where("mon = 2").select(F.input_file_name().alias("f")).collect()}
    assert len(february) == 1 and february <= before
