"""Edge cases of individual operators, on small rows built in each test."""

import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from episcope.operators import stats as ST
from episcope.operators.clean import rolling_case_mean
from episcope.operators.graph import _star
from episcope.operators.risk import minmax_scale


def test_p_value_of_known_correlations(spark):
    df = spark.createDataFrame([(0.5, 10), (0.8, 5), (0.3, 2)], "r double, n bigint")
    got = [round(x[0], 4) for x in df.select(ST.t_test_p_value(F.col("r"), F.col("n"))).collect()]
    assert got == [0.1411, 0.1041, 1.0]


def test_constant_column_gives_null_correlation(spark):
    rows = [(float(i), 7.0, 1.0, 2.0, 3.0) for i in range(10)]
    df = spark.createDataFrame(rows, "cases double, temp_celsius double, rainfall_mm double, leaf_area_index double, density_per_sqkm double")
    got = {r["variable"]: r for r in ST.climate_correlation(df).collect()}
    assert got["temp_celsius"]["correlation"] is None
    assert got["temp_celsius"]["p_value"] is None
    assert got["temp_celsius"]["significant"] is False


def test_rolling_mean_counts_rows_and_skips_nulls(spark):
    cases = [None, 10.0, None, 20.0, 30.0, 60.0]
    rows = [(i, "A", "D", 2020, 1, i + 1, c) for i, c in enumerate(cases)]
    df = spark.createDataFrame(rows, "record_id long, district string, disease string, year int, mon int, day int, cases double")
    got = [r["cases_4wk_avg"] for r in rolling_case_mean(df).orderBy("record_id").collect()]
    assert got == [None, 10.0, 10.0, 15.0, 20.0, 36.67]


def test_minmax_constant_column_is_zero(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 3.0), ("c", None)], "k string, x double")
    got = {r["k"]: r["x"] for r in minmax_scale(df, ["x"]).collect()}
    assert got == {"a": 0.0, "b": 0.0, "c": None}


def _points(spark, n, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        feats = [float(round(v, 1)) for v in rng.normal(size=3) * [5, 1, 0.2]]
        d = int(rng.integers(-1, 3))
        rows.append((i + 1, feats + [1.0 if d == j else 0.0 for j in range(3)], d, int(rng.integers(0, 2)), 1))
    return spark.createDataFrame(rows, "record_id long, features array<double>, district_code int, disease_code int, label int"), rows


def test_rolling_mean_reaches_back_over_sparse_months(spark):
    # Made-up reports: months with one report, missing counts, dates and keys.
    rng = random.Random(4)
    pick = lambda *values: rng.choice(values)
    rows = [(i, pick("a", "b", None), pick("x", "x", None), pick(2020, 2021, None), pick(1, 2, 5, 13, None), pick(1, 9, None), pick(1.0, 2.5, 40.0, None)) for i in range(300)]
    table = spark.createDataFrame(rows, "record_id long, district string, disease string, year int, mon int, day int, cases double")
    got = {r.record_id: r.cases_4wk_avg for r in rolling_case_mean(table).collect()}
    last = lambda x: (x is None, x or 0)
    want = {}
    for key in {(r[1], r[2]) for r in rows}:
        own = sorted((r for r in rows if (r[1], r[2]) == key), key=lambda r: (*map(last, r[3:6]), r[0]))
        for i, r in enumerate(own):
            known = [x[6] for x in own[max(0, i - 3) : i + 1] if x[6] is not None]
            want[r[0]] = None if None in key or not known else round(sum(known) / len(known) * 100) / 100
    assert got == pytest.approx(want)


@pytest.mark.parametrize("larger", [True, False])
def test_links_are_never_broadcast(spark, capsys, larger):
    edges = spark.createDataFrame([(3, 1), (4, 3), (9, 4)], "a long, b long")
    _star(edges, larger).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
