"""Clusters, risk history, time split, forecasts and field files, on small invented rows."""

import datetime
import math
import random

import pytest
from conftest import data_root
from oracle import assert_same
from pyspark.sql import functions as F

from episcope.operators.labels import first_test_month, time_split
from episcope.operators.outbreaks import space_time_clusters
from episcope.operators.ranges import exact_quantiles
from episcope.operators.risk import outbreak_risk_score, risk_history
from episcope.plans import modelling, reports
from episcope.sources.tables import read_field_files


def _distance(a, b):
    north = [math.radians(p[3]) for p in (a, b)]
    east = math.radians(a[4] - b[4])
    half = math.sin((north[0] - north[1]) / 2) ** 2 + math.cos(north[0]) * math.cos(north[1]) * math.sin(east / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


@pytest.mark.parametrize(("spread", "days"), [(3.0, 400), (0.5, 90), (12.0, 60)])
def test_clusters_equal_brute_force(spark, spread, days):
    rng = random.Random(days)
    centres = [(11.0, 78.0), (-60.0, 179.9), (89.5, 0.0)]
    rows = []
    for i in range(400):
        north, east = rng.choice(centres)
        north, east = north + rng.uniform(-spread, spread), east + rng.uniform(-spread, spread)
        when = datetime.date(2012, 1, 1) + datetime.timedelta(rng.randrange(days))
        rows.append((i, rng.choice("ab"), when, max(-90.0, min(90.0, north)), (east + 180) % 360 - 180))
    cluster = list(range(len(rows)))
    changed = True
    links = [
        (a[0], b[0])
        for a in rows
        for b in rows
        if a[0] < b[0] and a[1] == b[1] and abs((a[2] - b[2]).days) <= 28 and _distance(a, b) <= 100
    ]
    while changed:
        changed = False
        for a, b in links:
            if cluster[a] != cluster[b]:
                cluster[a] = cluster[b] = min(cluster[a], cluster[b])
                changed = True
    table = spark.createDataFrame(rows, "record_id long, disease string, date date, latitude double, longitude double")
    got = {r.record_id: r.cluster_id for r in space_time_clusters(table).collect()}
    assert got == dict(enumerate(cluster))


def test_each_year_is_ranked_by_itself(spark):
    rows = [(y, d, float(y % 7 + i * i), 3.0 * i, 20.0 + i, None if i == 2 else 5.0 * i) for y in (2010, 2011, 2013) for i, d in enumerate("abcd")]
    table = spark.createDataFrame(
        [*rows, (None, "a", 1.0, 1.0, 1.0, 1.0), (2010, None, 1.0, 1.0, 1.0, 1.0)],
        "year int, district string, cases double, rainfall_mm double, temp_celsius double, density_per_sqkm double",
    )
    got = risk_history(table).collect()
    scores = {(r.year, r.district): r.ORS for r in got}
    for year in (2010, 2011, 2013):
        ranked = outbreak_risk_score(table.where(F.col("year") == year)).collect()
        own = [r for r in got if r.year == year]
        assert [(r.district, r.ORS, r.risk_level) for r in own] == [(r.district, r.ORS, r.risk_level) for r in ranked]
        assert [r.position for r in own] == [1, 2, 3, 4]
    for r in got:
        before = scores.get((r.year - 1, r.district))
        assert r.ors_change == (None if before is None or r.ORS is None else r.ORS - before)


def test_time_split_keeps_test_months_out_of_training(spark):
    days = [datetime.date(2020, m, 15) for m in range(1, 11)]
    table = spark.createDataFrame([(d,) for d in days], "date date").withColumn("future_date", F.add_months("date", 1))
    bounds = first_test_month(table)
    assert bounds.first()["test_start"] == datetime.date(2020, 9, 1)
    splits = [r.split for r in time_split(table, bounds).orderBy("date").collect()]
    assert splits == ["train"] * 7 + [None, "test", None]
    assert first_test_month(table.limit(0)).first()["test_start"] is None


def test_quantiles_equal_spark_percentiles(spark):
    rng = random.Random(1)
    rows = [(float(rng.randrange(9)), rng.random() if rng.random() < 0.7 else None, None) for _ in range(501)]
    table = spark.createDataFrame(rows, "a double, b double, c double")
    got = {r.variable: r.quantiles for r in exact_quantiles(table, ["a", "b", "c"], [0.0, 0.3, 0.5, 1.0]).collect()}
    for c in "abc":
        want = table.agg(*[F.percentile(c, p) for p in (0.0, 0.3, 0.5, 1.0)]).first()
        assert got[c] == pytest.approx(list(want)) if want[0] is not None else got[c] == [None] * 4


def test_field_files_bind_columns_by_their_own_header(spark, fresh_dir):
    # Made-up field files: two column orders, an extra column, a missing one, awkward text.
    from pathlib import Path

    folder = Path(fresh_dir) / "field"
    folder.mkdir()
    (folder / "a.csv").write_text('record_id,district,Cases,day\n1," A, ""b""\n c\\",12,3\n2,,x,\n', newline="")
    (folder / "b.csv").write_text("Cases,note,record_id,district\n7,n,3,\tä \n", newline="")
    rows = read_field_files(spark, str(folder)).orderBy("record_id").select("record_id", "district", "Cases", "day", "year").collect()
    assert [tuple(r) for r in rows] == [(1, ' A, "b"\n c\\', "12", 3, None), (2, None, "x", None, None), (3, "\tä ", "7", None, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["weekly_case_series", "forecast_horizon_labels"])
def test_series_jobs_match_reference_sql(spark, folder, name):
    data_dir = f"{data_root()}/{folder}"
    assert_same(getattr(reports, name)(spark, data_dir), getattr(reports, f"{name.upper()}_SQL"), data_dir)


def test_models_are_compared_on_the_same_later_reports(spark, monkeypatch):
    data_dir = f"{data_root()}/sf0.001"
    balance, balanced = modelling.S.smote, []
    monkeypatch.setattr(modelling.S, "smote", lambda *a, **o: balanced.append(balance(*a, **o)) or balanced[-1])
    scored = modelling.compare_surge_models(spark, data_dir).toPandas()
    assert len(balanced) == 1  # both models learn from the same balanced rows
    forest, boosted = (set(scored[scored["model"] == m]["record_id"]) for m in ("forest", "boosted"))
    assert forest == boosted and len(scored) == 2 * len(forest) > 0
    assert scored["score"].between(0, 1).all() and (scored["prediction"] == (scored["score"] >= 0.2)).all()


def test_forecast_covers_every_open_series_once(spark):
    data_dir = f"{data_root()}/sf0.001"
    labelled = reports.forecast_horizon_labels(spark, data_dir).toPandas()
    numeric = ["temp_celsius", "rainfall_mm", "leaf_area_index", "mon", "cases"]
    still_open = labelled[labelled["horizon_end"] > labelled["date"].max()].dropna(subset=["district", "disease", *numeric])
    latest = still_open.sort_values(["date", "record_id"]).groupby(["district", "disease"])["record_id"].last()
    got = modelling.forecast_surges(spark, data_dir).toPandas()
    assert sorted(got["record_id"]) == sorted(latest) and got["score"].between(0, 1).all()
