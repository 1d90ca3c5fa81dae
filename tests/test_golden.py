"""The cleaning, labelling and risk chain on a small hand-made table with known answers."""

import pytest

from episcope.operators.enrich import DuplicateKeyError, census_density
from episcope.operators.labels import surge_labels
from episcope.operators.risk import outbreak_risk_score
from episcope.plans.cleaning import clean_frame
from episcope.sources.reports import type_reports
from golden import golden_census, golden_reports

EXPECTED_CLEAN = {
    # record_id: cases, rainfall_mm, temp_celsius, density_per_sqkm, cases_per_100k, cases_4wk_avg
    1: (10, 1, 27, 2000, 1, 10),
    2: (20, 2, 28, 2000, 2, 15),
    3: (25, 2.5, 29, 2000, 2.5, 18.33),
    4: (60, 4, 26.5, 2000, 6, 28.75),
    5: (30, 5, 31, 2000, 3, 33.75),
    6: (8, 0, 22, 500, 4, 8),
    7: (40, 1, 24, 500, 20, 24),
    8: (5, 9, 26, 1000, 1, 5),
    9: (None, 3, 26, 1000, None, None),
}

EXPECTED_LABELS = {
    # record_id: actual_future_cases, surge_threshold (4 dp), surge
    1: (85, 39.6233, 1),
    2: (85, 39.6233, 1),
    3: (0, 39.6233, 0),
    4: (0, 39.6233, 0),
    6: (40, 35.3137, 1),
    7: (0, 35.3137, 0),
    8: (0, 5.0, 0),
    9: (0, None, 0),
}


@pytest.fixture(scope="module")
def processed(spark):
    typed = type_reports(golden_reports(spark))
    return clean_frame(typed, census_density(golden_census(spark))).cache()


def test_clean_values(processed):
    rows = {r["record_id"]: r for r in processed.collect()}
    assert sorted(rows) == sorted(EXPECTED_CLEAN)
    cols = ("cases", "rainfall_mm", "temp_celsius", "density_per_sqkm", "cases_per_100k", "cases_4wk_avg")
    for rid, want in EXPECTED_CLEAN.items():
        got = tuple(rows[rid][c] for c in cols)
        assert got == pytest.approx(want) if None not in want else got == want, (rid, got)


def test_labels(processed):
    rows = {r["record_id"]: r for r in surge_labels(processed, k=0.5).collect()}
    assert 5 not in rows  # 30 February has no date and no label
    for rid, (future, threshold, surge) in EXPECTED_LABELS.items():
        r = rows[rid]
        assert r["actual_future_cases"] == future
        assert (r["surge_threshold"] is None) if threshold is None else round(r["surge_threshold"], 4) == threshold
        assert r["surge"] == surge


def test_risk_ranking(processed):
    got = [(r["district"], r["ORS"], r["risk_level"]) for r in outbreak_risk_score(processed).collect()]
    assert got == [("Alpha", 0.8591, "High"), ("Gamma", 0.4132, "Medium"), ("Beta", 0.3167, "Low")]


def test_duplicate_census_key_is_rejected(spark):
    census = spark.createDataFrame([("Alpha", 1, 1), (" alpha\t", 2, 2)], "district string, population bigint, area_sq_km bigint")
    with pytest.raises(DuplicateKeyError):
        census_density(census)
