"""The model jobs as users run them: which rows come out, their threshold, and what the model keeps."""

import pytest
from conftest import data_root
from episcope.operators.joins import bounded_broadcast
from episcope.plans import modelling


@pytest.fixture(scope="module")
def data_dir():
    return f"{data_root()}/sf0.001"


def _levels(spark, rows, column):
    return sorted({r[0] for r in rows.select(column).collect() if r[0] is not None})


def test_balanced_rows_lie_between_two_surge_reports(spark, data_dir):
    rows = modelling.smote_oversample(spark, data_dir).collect()
    real = {r.record_id: r for r in rows if not r.synthetic}
    split = modelling.stratified_split(spark, data_dir).where("split = 'train'")
    assert set(real) == {r.record_id for r in split.collect()}
    labels = [r.label for r in rows]
    assert labels.count(0) == labels.count(1)
    encoded = {r.record_id: r.features for r in modelling.encode_features(spark, data_dir).collect()}
    assert all(encoded[i] == r.features for i, r in real.items())
    for r in (r for r in rows if r.synthetic):
        a, b = real[r.origin_id], real[r.neighbour_id]
        assert a.label == b.label == r.label and a.record_id != b.record_id
        steps = [((x - p) / (q - p)) for x, p, q in zip(r.features, a.features, b.features) if p != q]
        assert all(0 <= u < 1 + 1e-9 and u == pytest.approx(steps[0], abs=1e-6) for u in steps)


def test_only_small_tables_are_broadcast(spark):
    names = spark.createDataFrame([("a" * 60,), (None,), ("b" * 60,)], "name string")
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(bounded_broadcast(names)) and hinted(bounded_broadcast(names.limit(0)))
    assert not hinted(bounded_broadcast(names, max_rows=2)) and not hinted(bounded_broadcast(names, max_text=100))
