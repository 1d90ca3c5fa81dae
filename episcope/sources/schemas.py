"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw weekly reports as received; measures arrive as text.
RAW_REPORTS = _struct(
    ("record_id", L),
    ("week_of_outbreak", S),
    ("state_ut", S),
    ("district", S),
    ("Disease", S),
    ("Cases", S),
    ("Deaths", S),
    ("day", I),
    ("mon", I),
    ("year", I),
    ("Latitude", D),
    ("Longitude", D),
    ("preci", S),
    ("LAI", S),
    ("Temp", S),
    ("received_at", T.TimestampType()),
)

# Raw text measure -> typed column name.
MEASURE_COLUMNS = {
    "Cases": "cases",
    "Deaths": "deaths",
    "preci": "rainfall_mm",
    "LAI": "leaf_area_index",
    "Temp": "temp_kelvin",
}

# Typed reports: one row per raw row, measures parsed, date assembled.
TYPED_REPORTS = _struct(
    ("record_id", L),
    ("week_label", S),
    ("state", S),
    ("district", S),
    ("disease", S),
    ("cases", D),
    ("deaths", D),
    ("day", I),
    ("mon", I),
    ("year", I),
    ("latitude", D),
    ("longitude", D),
    ("rainfall_mm", D),
    ("leaf_area_index", D),
    ("temp_kelvin", D),
    ("date", T.DateType()),
    ("received_at", T.TimestampType()),
)

# Processed reports written by the main cleaning job.
PROCESSED_REPORTS = _struct(
    ("record_id", L),
    ("week_label", S),
    ("state", S),
    ("district", S),
    ("disease", S),
    ("cases", D),
    ("deaths", D),
    ("day", I),
    ("mon", I),
    ("year", I),
    ("latitude", D),
    ("longitude", D),
    ("rainfall_mm", D),
    ("leaf_area_index", D),
    ("temp_celsius", D),
    ("date", T.DateType()),
    ("population", D),
    ("density_per_sqkm", D),
    ("cases_per_100k", D),
    ("season", S),
    ("quarter", I),
    ("cases_4wk_avg", D),
)

# The curated recipe keeps kelvin and the census area as well.
CURATED_REPORTS = T.StructType(
    PROCESSED_REPORTS.fields + [T.StructField("temp_kelvin", D), T.StructField("area_sq_km", D)]
)

LABEL_FIELDS = [
    T.StructField("future_date", T.DateType()),
    T.StructField("future_year", I),
    T.StructField("future_mon", I),
    T.StructField("actual_future_cases", D),
    T.StructField("case_mean", D),
    T.StructField("case_std", D),
    T.StructField("surge_threshold", D),
    T.StructField("surge", I),
]

CENSUS = _struct(("district", S), ("population", L), ("area_sq_km", L))
DISTRICT_ALIASES = _struct(("alias", S), ("district", S))
ALLOWED_DISTRICTS = _struct(("district", S))
SURGE_SCORES = _struct(("record_id", L), ("label", I), ("score", D))
CLIMATE_READINGS = _struct(
    ("reading_id", L),
    ("district", S),
    ("measured_at", T.TimestampType()),
    ("temp_kelvin", D),
    ("rainfall_mm", D),
    ("humidity_pct", D),
)

TABLES = {
    "outbreak_reports": RAW_REPORTS,
    "census_districts": CENSUS,
    "district_aliases": DISTRICT_ALIASES,
    "allowed_districts": ALLOWED_DISTRICTS,
    "surge_scores": SURGE_SCORES,
    "climate_readings": CLIMATE_READINGS,
}
