"""The corpus pipeline end to end, on a small folder with planted cases."""

import sys
import tempfile
from pathlib import Path

from conftest import data_root
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))


def test_each_stage_acts_on_what_came_before(spark):
    import corpus_pipeline

    folder = f"{data_root()}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder).cache()
        assert kept.columns == columns
        assert 0.5 * before.count() < kept.count() <= before.count(), name
        assert kept.join(before, "doc_id", "left_anti").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_odd_rows_pass_through(spark):
    import corpus_pipeline

    folder = tempfile.mkdtemp(prefix="episcope-odd-")
    rows = [(1, None, None, None, None), (None, "", "en", "a", 0), (2, "one two " * 3000, "en", None, 24000), (2, "one two " * 3000, "en", None, 24000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.agg(F.sum("length")).first()[0] >= 2
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
