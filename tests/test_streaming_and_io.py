"""Streaming restarts and the processed-table round trip."""

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, Window
from pyspark.sql import functions as F

from conftest import data_root
from episcope.plans.cleaning import processed_frame
from episcope.sources.reports import read_processed, type_reports, write_processed
from episcope.sources.tables import read_field_files, read_table
from episcope.streaming.reports import read_totals, run_ingest_stream, run_monthly_totals_stream


def _land(df, folder, part):
    df.coalesce(1).write.parquet(os.path.join(folder, f"part{part}"))


def test_streams_survive_restarts_without_loss_or_repeats(spark, fresh_dir):
    raw = read_table(spark, f"{data_root()}/odd", "outbreak_reports")
    landing = os.path.join(fresh_dir, "landing")
    typed_dir, totals_dir = os.path.join(fresh_dir, "typed"), os.path.join(fresh_dir, "totals")
    # Files land in arrival order, late reports included; each run is a restart from the checkpoint.
    ordered = raw.withColumn("_part", F.ntile(3).over(Window.orderBy("received_at")))
    for part in (1, 2, 3):
        _land(ordered.where(F.col("_part") == part).drop("_part"), landing, part)
        for _ in range(2):
            run_ingest_stream(spark, f"{landing}/*", typed_dir, os.path.join(fresh_dir, "ck_typed"))
            run_monthly_totals_stream(spark, f"{landing}/*", totals_dir, os.path.join(fresh_dir, "ck_totals"))
    streamed = spark.read.parquet(typed_dir)
    batch = type_reports(raw)
    assert streamed.count() == batch.count() == streamed.select("record_id").distinct().count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    totals = read_totals(spark, totals_dir)
    typed = batch.where(F.col("state").rlike("(?iu)Tamil") & F.col("date").isNotNull())
    want = (
        typed.where(F.col("district").isNotNull() & F.col("disease").isNotNull())
        .groupBy("district", "disease", "year", "mon")
        .agg(F.coalesce(F.sum("cases"), F.lit(0.0)).alias("total_cases"), F.count(F.lit(1)).alias("reports"))
    )
    assert totals.count() == want.count()
    assert totals.exceptAll(want.select(*totals.columns)).count() == 0


def test_processed_table_round_trips_through_csv(spark, fresh_dir):
    processed = processed_frame(spark, f"{data_root()}/odd")
    path = write_processed(processed, os.path.join(fresh_dir, "processed_csv"), fmt="csv")
    back = read_processed(spark, path, fmt="csv")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in processed.schema]
    assert back.count() == processed.count()
    assert back.exceptAll(processed).count() == 0


@pytest.mark.parametrize(
    ("text", "error"),
    [("record_id,State\n1,Goa\n", "no header"), ("record_id,Cases,a,b\n1,2,3,4\n", "more than 3 columns")],
)
def test_field_files_that_cannot_be_read_whole_are_named(spark, text, error):
    folder = Path(tempfile.mkdtemp(prefix="episcope-field-"))
    (folder / "good.csv").write_text("Cases,record_id\n5,7\n")
    assert [(r.record_id, r.Cases) for r in read_field_files(spark, str(folder), most_columns=3).collect()] == [(7, "5")]
    (folder / "bad.csv").write_text(text)
    with pytest.raises(Exception, match=f"{error}.*bad.csv"):
        read_field_files(spark, str(folder), most_columns=3).collect()


def test_rows_of_field_files_are_not_taken_for_faulty_ones(spark, fresh_dir, monkeypatch):
    folder = os.path.join(fresh_dir, "short_rows")
    os.makedirs(folder)
    Path(folder, "a.csv").write_text('record_id,Cases,district\n1,5,"a\n""b"", c"\n2\n3,7,d,more\n')
    options = {}
    given = DataFrameReader.options
    monkeypatch.setattr(DataFrameReader, "options", lambda self, **o: options.update(o) or given(self, **o))
    rows = read_field_files(spark, folder).orderBy("record_id").select("record_id", "Cases", "district").collect()
    assert [tuple(r) for r in rows] == [(1, "5", 'a\n"b", c'), (2, None, None), (3, "7", "d")]
    # Every row is shorter than the widest one allowed; in this mode, that is no fault.
    monkeypatch.undo()
    strict = spark.read.schema(", ".join(f"c{i} string" for i in range(102))).options(**options, mode="FAILFAST").csv(folder)
    assert len(strict.select(*[f"c{i}" for i in range(101)]).collect()) == 4
