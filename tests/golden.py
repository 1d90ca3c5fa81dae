"""A small hand-made report table (invented names and numbers) with known cleaning results."""

from episcope.sources.schemas import CENSUS, RAW_REPORTS

# record_id, state_ut, district, Disease, Cases, day, mon, year, preci, Temp
GOLDEN_ROWS = [
    (1, "Tamil Nadu", "Alpha", "Dengue", "10", 5, 1, 2020, "1", "300.15"),
    (2, "Tamil Nadu", "Alpha", "Dengue", "20", 31, 1, 2020, "2", "301.15"),
    (3, "TAMIL NADU", "Alpha", "Dengue", "unknown", 10, 2, 2020, None, "302.15"),
    (4, "Tamil Nadu", "Alpha", "Dengue", "60", 20, 2, 2020, "4", None),
    (5, "Tamil Nadu", "Alpha", "Dengue", "30", 30, 2, 2020, "5", "304.15"),
    (6, "Tamil Nadu", "Beta", "Cholera", "8", 15, 12, 2020, "0", "295.15"),
    (7, "Tamil Nadu", "Beta", "Cholera", "40", 3, 1, 2021, "1", "297.15"),
    (8, "Tamil Nadu", "Gamma", "Malaria", "5", 1, 7, 2020, "9", "299.15"),
    (9, "Tamil Nadu", "Gamma", "Dengue", None, 1, 10, 2020, "3", "299.15"),
    (10, "Kerala", "Delta", "Dengue", "99", 1, 6, 2020, "8", "300.15"),
    (11, None, "Alpha", "Dengue", "77", 1, 3, 2020, "1", "300.15"),
]

GOLDEN_CENSUS = [(" ALPHA ", 1000000, 500), ("Beta", 200000, 400), ("Omega", 500000, 500)]


def golden_reports(spark):
    import datetime

    rows = []
    for rid, state, district, disease, cases, day, mon, year, preci, temp in GOLDEN_ROWS:
        rows.append(
            (
                rid, f"week {rid}", state, district, disease, cases, None, day, mon, year,
                10.0, 78.0, preci, "1", temp, datetime.datetime(2021, 3, 1),
            )
        )
    return spark.createDataFrame(rows, RAW_REPORTS)


def golden_census(spark):
    return spark.createDataFrame(GOLDEN_CENSUS, CENSUS)
