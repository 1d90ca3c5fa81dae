"""Feature layout, forests, stored versions, folder tables and empty curves, on small rows."""

import os

import pytest

from conftest import data_root
from episcope.plans import modelling, streaming_jobs
from episcope.plans.reports import table_shape
from episcope.sources.reports import type_reports
from episcope.sources.storage import input_stamp, publish
from episcope.sources.tables import read_table

ROWS = [
    (1, 30.0, 5.0, 1.0, 6, 9.0, "A", "Flu", 1),
    (2, 20.0, 1.0, 2.0, 7, 2.0, "B", "Flu", 0),
    (3, 21.0, 2.0, 2.0, 8, 1.0, None, "Pox", 0),
    (4, 31.0, 6.0, 1.0, 9, 8.0, "A", None, 1),
]
SCHEMA = (
    "record_id long, temp_celsius double, rainfall_mm double, leaf_area_index double, mon int, cases double, "
    "district string, disease string, surge int"
)


def test_streams_read_a_table_stored_as_a_file_or_a_folder(spark, fresh_dir):
    raw = read_table(spark, f"{data_root()}/sf0.001", "outbreak_reports")
    folder = os.path.join(fresh_dir, "folder-table")
    raw.repartition(3).write.parquet(f"{folder}/outbreak_reports.parquet")
    expected = type_reports(raw)
    totals = [streaming_jobs.stream_series_monthly_totals(spark, d) for d in (f"{data_root()}/sf0.001", folder)]
    assert totals[0].count() > 0 and totals[0].exceptAll(totals[1]).count() == 0 == totals[1].exceptAll(totals[0]).count()
    for copies in (1, 2):
        streamed = streaming_jobs.ingest_reports_stream(spark, folder)
        assert streamed.count() == copies * expected.count()
        raw.repartition(2).write.mode("append").parquet(f"{folder}/outbreak_reports.parquet")
    assert table_shape(spark, folder).count() == len(raw.columns)


def test_a_changed_input_has_another_stamp(spark, fresh_dir):
    path = publish(spark.range(3), os.path.join(fresh_dir, "stamped"))
    before = input_stamp(spark, path)
    assert before == input_stamp(spark, path)
    spark.range(1).write.mode("append").parquet(path)
    assert before != input_stamp(spark, path)


def test_both_parts_of_the_split_have_the_same_balance(spark):
    got = modelling.split_class_balance(spark, f"{data_root()}/sf0.01").collect()
    assert sorted((r.split, r.label) for r in got) == [("test", 0), ("test", 1), ("train", 0), ("train", 1)]
    shares = {(r.split, r.label): r.share for r in got}
    assert shares["test", 1] == pytest.approx(shares["train", 1], abs=0.01)
