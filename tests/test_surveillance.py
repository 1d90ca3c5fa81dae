"""Early warnings, reproduction numbers, lagged weather, name suggestions and the scan statistic."""

import datetime
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from episcope.operators import delays, forecast, scan, weekly

MONDAY = datetime.date(2015, 1, 5)


def _series(spark, rows):
    dated = [(d, s, MONDAY + datetime.timedelta(7 * i), float(n)) for d, s, cases in rows for i, n in enumerate(cases)]
    return spark.createDataFrame(dated, "district string, disease string, week_start date, total_cases double").repartition(5)


def test_drift_raises_the_alarm_before_a_single_week_stands_out(spark):
    calm, drift = [10, 12, 8, 11, 9, 10, 12, 8, 11, 9], [12, 13, 13, 14, 14, 14]
    table = _series(spark, [("a", "x", calm + drift), ("b", "x", [0, 0, 0, 0, 0, 0, 0, 0, 5, 4, 0]), ("c", "x", [900])])
    got = {k: g.reset_index(drop=True) for k, g in weekly.alarms(table).toPandas().sort_values("week_start").groupby("district")}
    a = got["a"]
    assert a["alarm"].sum() >= 1 and not a["alarm"][:10].any()
    assert ((a["total_cases"] - a["expected"])[a["alarm"]] < 8).all()
    # Made-up small counts: the deviation is raised to 1, and the sum starts again after an alarm.
    b = got["b"]
    later = max(0.0, (4 - 5 / 9) / (5 / 3) - 0.5)
    assert b["cusum"].tolist() == pytest.approx([0.0] * 8 + [4.5, later, max(0.0, later - 0.9 / np.std([0] * 8 + [5, 4], ddof=1) - 0.5)])
    assert b["alarm"].tolist() == [False] * 8 + [True, False, False]
    assert math.isnan(got["c"]["expected"][0]) and got["c"]["cusum"][0] == 0
    shorter = weekly.alarms(table.where(F.col("week_start") < F.lit(MONDAY + datetime.timedelta(70)))).toPandas()
    both = shorter.merge(pd.concat(got.values()), on=["district", "week_start"], suffixes=("", "_all"))
    assert len(both) == len(shorter) and (both["cusum"] == both["cusum_all"]).all()


def test_steady_cases_give_one(spark):
    numbers = weekly.reproduction_numbers(_series(spark, [("a", "x", [7] * 12), ("b", "x", [2**i for i in range(12)]), ("c", "x", [0] * 12)]))
    got = {d: [r.reproduction_number for r in numbers.where(F.col("district") == d).orderBy("week_start").collect()] for d in "abc"}
    assert got["a"][:7] == [None] * 7 and got["a"][7:] == pytest.approx([1.0] * 5)
    assert got["b"][7:] == pytest.approx([1 / (0.4 / 2 + 0.3 / 4 + 0.2 / 8 + 0.1 / 16)] * 5)
    assert got["c"] == [None] * 12


def test_planted_lag_is_found(spark):
    rng = random.Random(2)
    rain = [rng.uniform(0, 50) for _ in range(120)]
    day = lambda i, hours=30: datetime.datetime(2015, 1, 5, tzinfo=datetime.UTC) + datetime.timedelta(7 * i, hours * 3600)
    readings = [(i, " A\t", day(i), None, r, float("nan")) for i, r in enumerate(rain)] + [(900, None, day(1), 1.0, 1.0, 1.0)]
    cases = [(d, "x", MONDAY + datetime.timedelta(7 * i), 3 * rain[i - 5] + rng.random()) for i in range(5, 120) for d in ("a", "no readings")]
    table = spark.createDataFrame(cases, "district string, disease string, week_start date, cases_per_100k double")
    weather = spark.createDataFrame(readings, "reading_id long, district string, measured_at timestamp, temp_kelvin double, rainfall_mm double, humidity_pct double")
    got = weekly.lagged_effects(table, weekly.weekly_weather(weather)).collect()
    assert len(got) == 36
    assert [(r.variable, r.lag_weeks, r.n) for r in got if r.strongest] == [("rainfall_mm", 5, 115)]
    assert all(r.n == 0 and r.correlation is None and not r.significant for r in got if r.variable != "rainfall_mm")


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _brute_scan(table, spots, months, km):
    """Best candidate by its definition: score, months, districts, cases, expected cases."""
    total, best = table.sum(), None
    for c in range(len(spots)):
        apart = [_km(spots[c], s) for s in spots]
        for radius in {a for a in apart if a <= km}:
            inside = [i for i, a in enumerate(apart) if a <= radius]
            for w in (1, 2, 3):
                for first in range(min(months), max(months) + 1):
                    span = [i for i, m in enumerate(months) if first <= m < first + w]
                    cases, expected = table[np.ix_(inside, span)].sum(), table[inside].sum() * table[:, span].sum() / total
                    if cases > expected + 1e-9:
                        rest = (total - cases) * math.log((total - cases) / (total - expected)) if total > cases else 0
                        found = (-round(cases * math.log(cases / expected) + rest, 9), w, first, inside, cases, expected)
                        best = min(best or found, found)
    return best


def _km(a, b):
    (n, e), (m, f) = (map(math.radians, p) for p in (a, b))
    half = math.sin((n - m) / 2) ** 2 + math.cos(n) * math.cos(m) * math.sin((e - f) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


def test_scan_equals_brute_force_and_finds_the_planted_cluster(spark):
    rng = random.Random(7)
    spots = [(rng.uniform(8, 13), rng.uniform(76, 80)) for _ in range(12)]
    spots[3] = spots[2]
    rows = []
    for disease in ("planted", "random", "one place"):
        for _ in range(600 if disease != "one place" else 5):
            d = rng.randrange(12) if disease != "one place" else 0
            rows.append((disease, f"d{d:02}", *spots[d], datetime.date(2020, rng.choice([1, 2, 3, 4, 6, 7, 9]), 5), float(rng.choice([1, 1, 2.5, 9]))))
    rows += [("planted", "d02", *spots[2], datetime.date(2020, 4, 9), 9.0)] * 90  # one large group of reports alike
    schema = "disease string, district_key string, latitude double, longitude double, date date, cases double"
    got = {r.disease: r for r in scan.space_time_scan(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {"planted", "random"}
    assert got["planted"].p_value == 0.01 and "d02" in got["planted"].districts and got["random"].p_value > 0.05
    for disease, r in got.items():
        own = [x for x in rows if x[0] == disease]
        months = sorted({x[4].month for x in own})
        table = np.zeros((12, len(months)))
        for x in own:
            table[int(x[1][1:]), months.index(x[4].month)] += x[5]
        score, width, first, inside, cases, expected = _brute_scan(table, spots, months, 200)
        assert (r.score, r.cases, r.expected) == pytest.approx((-score, cases, expected))
        assert (r.first_month, r.last_month) == (datetime.date(2020, first, 1), datetime.date(2020, first + width - 1, 1))
        assert r.districts == [f"d{i:02}" for i in inside]


def test_reshuffles_keep_reports_and_months():
    random_numbers = np.random.default_rng(1)
    district, cases, n = np.array([0, 0, 1, 2]), np.array([1.0, 3.0, 2.0, 5.0]), np.array([500, 7, 90, 3])
    per_month = np.array([100, 400, 100])
    tables = [scan.reshuffled(random_numbers, district, cases, n, per_month, 3) for _ in range(400)]
    for table in tables:
        assert table.sum(axis=1).tolist() == [521.0, 180.0, 15.0]
    expected = np.outer([521.0, 180.0, 15.0], per_month / 600)
    assert np.mean(tables, axis=0) == pytest.approx(expected, rel=0.1)
    assert len({t.tobytes() for t in tables}) > 300


def test_forecasts_beat_last_year_on_yearly_cases(spark):
    rng = np.random.default_rng(6)
    series = []
    for i, years in enumerate((3, 4, 6)):
        week = np.arange(52 * years)
        pattern = 40 + 30 * np.sin(week * 2 * np.pi / 52) + 20 * (week % 52 == 30)
        series.append((f"d{i}", "x", np.maximum(0, pattern + rng.normal(0, 8, len(week))).round().tolist()))
    table = _series(spark, [*series, ("short", "x", [3, 4]), ("one", "x", [5] * 60)])
    found = forecast.weekly_forecasts(table).toPandas()
    assert not found.duplicated(["district", "origin", "weeks_ahead"]).any() and (found["forecast"] >= 0).all()
    assert found["origin"].max() == MONDAY + datetime.timedelta(7 * (52 * 6 - 1)) and (found.groupby("district").size() == 56).all()
    assert (found["actual"].isna() == (found["week_start"] > found["origin"].max())).all()
    errors = forecast.forecast_errors(forecast.weekly_forecasts(table.where("district = 'd2'"))).collect()
    assert [r.weeks_ahead for r in errors] == [1, 2, 3, 4]
    assert sum(r.forecast_error for r in errors) < sum(r.last_year_error for r in errors)
    for _, _, cases in series:  # each series by itself, from origins in its last year
        at = {len(cases) - 5 - 4 * i for i in range(13)}
        got = forecast.smoothed(np.array(cases), at)
        miss = [(abs(v - cases[o + h]), abs(cases[o + h - 52] - cases[o + h])) for o, values in got.items() for h, v in enumerate(values, 1)]
        assert np.mean([m[0] for m in miss]) < np.mean([m[1] for m in miss])
        cut = len(cases) - 21
        assert (forecast.smoothed(np.array(cases[: cut + 1]), {cut})[cut] == got[cut]).all()  # later weeks have no influence


def test_planted_delays_are_recovered(spark):
    # Every month has 100 cases: 50 arrive in the same month, 30 in the next, 20 in the one after.
    day = lambda m, d: datetime.date(2020 + (m - 1) // 12, (m - 1) % 12 + 1, d)
    rows = [(day(m, 9), datetime.datetime(*day(m + late, 20).timetuple()[:3], tzinfo=datetime.UTC), cases) for m in range(1, 13) for late, cases in enumerate((50.0, 30.0, 20.0))]
    table = spark.createDataFrame(rows, "date date, received_at timestamp, cases double")
    got = delays.completed_months(table).collect()
    assert [r.year_month.month for r in got] == list(range(1, 12))
    assert [r.reported_cases for r in got[-3:]] == [100.0, 80.0, 50.0]
    assert [r.estimated_cases for r in got] == pytest.approx([100.0] * 11) and {r.final_cases for r in got} == {100.0}
    assert delays.completed_months(table.limit(0)).count() == 0
