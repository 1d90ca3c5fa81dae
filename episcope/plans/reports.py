"""Report jobs over a data folder: profiling, summaries, risk ranking, statistics and labels.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs over the processed table
clean only the columns that the report needs. What a job reads several times, such as medians or
the cleaned rows that both baselines and labels come from, is written once first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.operators import labels as L
from episcope.operators import outbreaks as O
from episcope.operators import profile as P
from episcope.operators import risk as R
from episcope.operators import stats as S
from episcope.operators import summaries as M
from episcope.operators.clean import filter_state
from episcope.operators.joins import broadcast_summary, by_shuffle
from episcope.operators.places import valid_place
from episcope.plans.cleaning import (
    CENSUS_DENSITY_SQL,
    CURATED_REPORTS_SQL,
    PROCESSED_REPORTS_SQL,
    TARGET_STATE,
    TYPED_REPORTS_SQL,
    _missing_sql,
    _number_sql,
    _rnd_sql,
    census_density,
    clean_frame,
    curated_frame,
    processed_frame,
    typed_reports,
)
from episcope.sources.storage import dataset_dir, publish, stored
from episcope.sources.tables import read_table, table_path

# ---------------------------------------------------------------- raw and typed reports


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns as stored, so an added, moved or retyped column shows."""
    return P.table_shape(spark, spark.read.parquet(table_path(data_dir, "outbreak_reports")))


def null_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_counts(read_table(spark, data_dir, "outbreak_reports"), text_tokens=True)


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.unparseable_values(read_table(spark, data_dir, "outbreak_reports"))


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_reports(read_table(spark, data_dir, "outbreak_reports"))


def preview_reports(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return P.preview(read_table(spark, data_dir, "outbreak_reports"), n)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_measures(typed_reports(spark, data_dir))


def measure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_quartiles(typed_reports(spark, data_dir), P.TYPED_MEASURES)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_overview(typed_reports(spark, data_dir))


def disease_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(typed_reports(spark, data_dir), "disease")


def climate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.climate_ranges(typed_reports(spark, data_dir))


def distinct_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_values(typed_reports(spark, data_dir), "disease")


def state_profile(spark: SparkSession, data_dir: str, pattern: str = TARGET_STATE) -> DataFrame:
    return P.state_profile(typed_reports(spark, data_dir), pattern)


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.yearly_totals(typed_reports(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return M.top_by_total_cases(typed_reports(spark, data_dir), "state", n)


def top_diseases(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    return M.top_by_reports(typed_reports(spark, data_dir), "disease", n)


def temperature_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return S.histogram(typed_reports(spark, data_dir), F.col("temp_kelvin") - F.lit(273.15), bins)


def unmatched_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = filter_state(typed_reports(spark, data_dir), TARGET_STATE)
    return P.unmatched_districts(kept, census_density(spark, data_dir))


# ---------------------------------------------------------------- processed reports


def null_counts_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_counts(processed_frame(spark, data_dir))


def district_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: districts ranked by the weighted outbreak risk score, with risk bands."""
    return R.outbreak_risk_score(processed_frame(spark, data_dir, rolling=False))


def top_risk_districts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    ranking = R.outbreak_risk_score(processed_frame(spark, data_dir, rolling=False))
    return R.top_ranked(ranking, n, R.ranking_order(), ["district", "ORS", "risk_level"])


def district_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_factors(processed_frame(spark, data_dir, rolling=False))


def detect_surges(spark: SparkSession, data_dir: str, multiplier: float = 2.0) -> DataFrame:
    """Reports above their district's mean plus ``multiplier`` sample deviations (diseases pooled).

    District statistics are a small grouped aggregate, broadcast back after a size check, so the
    report rows of a very large district are never gathered into one task.
    """
    processed = processed_frame(spark, data_dir, rolling=False).where(F.col("district").isNotNull())
    processed = stored(processed.select("record_id", "district", "disease", "date", "cases"), "reports")
    stats = processed.groupBy("district").agg(
        F.avg("cases").alias("_mean"), F.stddev_samp("cases").alias("_std")
    )
    joined = processed.join(broadcast_summary(stats), "district", "left")
    hit = F.col("cases") > F.col("_mean") + F.lit(multiplier) * F.col("_std")
    return (
        joined.where(hit)
        .select("record_id", "district", "disease", "date", "cases", F.lit(True).alias("surge"))
        .orderBy(F.desc("cases"), F.asc("record_id"))
    )


def top_districts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return M.top_by_total_cases(processed_frame(spark, data_dir, rolling=False), "district", n)


def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.district_summary(processed_frame(spark, data_dir, rolling=False))


def disease_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.disease_breakdown(processed_frame(spark, data_dir, rolling=False))


def seasonal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.seasonal_summary(processed_frame(spark, data_dir, rolling=False))


def season_disease_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.season_disease_totals(processed_frame(spark, data_dir, rolling=False))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_trend(processed_frame(spark, data_dir, rolling=False))


def series_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.series_monthly_totals(processed_frame(spark, data_dir, rolling=False))


def series_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.series_baselines(processed_frame(spark, data_dir, rolling=False))


def next_month_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["record_id", "district", "disease", "date", "year", "mon", "cases"]
    out = L.next_month_cases(stored(processed_frame(spark, data_dir, rolling=False).select(*columns), "reports"))
    return out.select("record_id", "future_date", "future_year", "future_mon", "actual_future_cases")


def climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.climate_correlation(processed_frame(spark, data_dir, rolling=False))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.correlation_matrix(processed_frame(spark, data_dir))


def linear_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.linear_trends(processed_frame(spark, data_dir, rolling=False))


def trend_lines(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    return S.trend_lines(processed_frame(spark, data_dir, rolling=False), points=points)


def label_surges(spark: SparkSession, data_dir: str, k: float = 0.5) -> DataFrame:
    """Label every processed report, publish the labelled table and return it as written."""
    labelled = L.surge_labels(stored(processed_frame(spark, data_dir), "processed"), k=k, fill_std=True)
    path = publish(labelled, dataset_dir(spark, data_dir, "labelled_reports"))
    return spark.read.schema(labelled.schema).parquet(path)


def surge_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.class_balance(label_surges(spark, data_dir))


def weekly_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless weekly series per district and disease, with rates and climate."""
    return M.weekly_series(processed_frame(spark, data_dir, rolling=False))


def risk_ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district risk ranking of every year, with each score's change to the year before."""
    return R.risk_history(processed_frame(spark, data_dir, rolling=False))


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge reports of one disease joined into outbreaks that cross district borders.

    Reports within 100 km and 28 days of each other are linked, and links chain.
    """
    places = filter_state(typed_reports(spark, data_dir), TARGET_STATE).select("record_id", "latitude", "longitude")
    surges = detect_surges(spark, data_dir).where("disease is not null and date is not null").drop("surge")
    clustered = O.space_time_clusters(surges.join(by_shuffle(places.where(valid_place())), "record_id"))
    return (
        clustered.groupBy("cluster_id")
        .agg(
            F.first("disease").alias("disease"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("district").alias("districts"),
            F.sum("cases").alias("total_cases"),
        )
        .orderBy(F.desc("total_cases"), "cluster_id")
    )


def forecast_horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label reports whose series surges two to four weeks later."""
    return L.horizon_labels(stored(processed_frame(spark, data_dir), "processed"))


def label_surges_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge labels with a split by date, in which nothing about train rows comes from test months."""
    typed = typed_reports(spark, data_dir)
    bounds = stored(L.first_test_month(filter_state(typed, TARGET_STATE)), "bounds")
    known = F.col("date") < F.lit(bounds.first()["test_start"]).cast("date")
    processed = stored(clean_frame(typed, census_density(spark, data_dir), known=known), "processed")
    return L.time_split(L.surge_labels(processed, known=known), bounds)


# ---------------------------------------------------------------- curated reports


def distinct_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        curated_frame(spark, data_dir, rolling=False)
        .where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.count(F.lit(1)).cast("bigint").alias("reports"))
        .orderBy("district")
    )


def curated_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.outbreak_risk_score(curated_frame(spark, data_dir, rolling=False), band=R.alert_band)


def label_surges_curated(spark: SparkSession, data_dir: str, k: float = 0.3) -> DataFrame:
    return L.surge_labels(stored(curated_frame(spark, data_dir), "processed"), k=k, fill_std=False)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after the allow-list, districts kept, and reports without a census match.

    All four counts are one-row aggregates, each a single pass with map-side combine.
    """
    before = filter_state(typed_reports(spark, data_dir), TARGET_STATE)
    census_keys = census_density(spark, data_dir).select(F.col("district_key").alias("_key"))
    from episcope.functions import normalise_key
    from episcope.operators.joins import bounded_broadcast

    matched = before.join(
        bounded_broadcast(census_keys), normalise_key(F.col("district")) == F.col("_key"), "left"
    )
    counts_before = matched.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_before"),
        F.count_if(F.col("_key").isNull()).cast("bigint").alias("rows_without_census"),
    )
    after = curated_frame(spark, data_dir, rolling=False).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
        F.count_distinct("district").cast("bigint").alias("districts_kept"),
    )
    return counts_before.crossJoin(after).select(
        "rows_before", "rows_after", "districts_kept", "rows_without_census"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the reports over views named after the input tables; tests compare
# the Spark jobs with them. ``typed``, ``census_dim`` and ``processed`` are the shared CTEs of
# the cleaning module.


_TYPED = "WITH " + TYPED_REPORTS_SQL + " "
_RAW_TEXT = ["week_of_outbreak", "state_ut", "district", "Disease", "Cases", "Deaths", "preci", "LAI", "Temp"]
_RAW_OTHER = ["record_id", "day", "mon", "year", "Latitude", "Longitude", "received_at"]
_RAW_ORDER = [
    "record_id", "week_of_outbreak", "state_ut", "district", "Disease", "Cases", "Deaths", "day",
    "mon", "year", "Latitude", "Longitude", "preci", "LAI", "Temp", "received_at",
]


def _q(c: str) -> str:
    return f'"{c}"'


NULL_COUNTS_RAW_SQL = (
    "WITH c AS (SELECT "
    + ", ".join(
        [
            f"count_if({_missing_sql(_q(c))})::BIGINT AS {_q(c)}"
            if c in _RAW_TEXT
            else f"count_if({_q(c)} IS NULL)::BIGINT AS {_q(c)}"
            for c in _RAW_ORDER
        ]
    )
    + " FROM outbreak_reports), l AS (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE missing) "
    "SELECT column_name, missing::BIGINT AS missing FROM l WHERE missing > 0 "
    "UNION ALL SELECT '*', sum(missing)::BIGINT FROM l"
)

UNPARSEABLE_VALUES_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count_if({_missing_sql(_q(c))})::BIGINT AS missing, "
        f"count_if(NOT {_missing_sql(_q(c))} AND ({_number_sql(_q(c))}) IS NULL)::BIGINT AS unparseable, "
        "count(*)::BIGINT AS total FROM outbreak_reports"
        for c in ["Cases", "Deaths", "preci", "LAI", "Temp"]
    )
    + " UNION ALL SELECT 'date', count_if(day IS NULL OR mon IS NULL OR year IS NULL)::BIGINT, "
    "count_if(day IS NOT NULL AND mon IS NOT NULL AND year IS NOT NULL AND NOT (year BETWEEN 1 AND 9999 "
    "AND mon BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31 AND day <= day(last_day(make_date(year, "
    "CASE WHEN mon BETWEEN 1 AND 12 THEN mon ELSE 1 END, 1)))))::BIGINT, count(*)::BIGINT FROM outbreak_reports)"
)

DUPLICATE_REPORTS_SQL = (
    "SELECT min(record_id) AS first_record_id, count(*)::BIGINT AS copies, "
    "min(received_at) AS first_received_at, max(received_at) AS last_received_at "
    "FROM outbreak_reports GROUP BY "
    + ", ".join(_q(c) for c in _RAW_ORDER if c not in ("record_id", "received_at"))
    + " HAVING count(*) >= 2"
)

PREVIEW_REPORTS_SQL = "SELECT * FROM outbreak_reports ORDER BY record_id LIMIT 10"

_MEASURES = ["cases", "deaths", "temp_kelvin", "rainfall_mm", "leaf_area_index"]

DESCRIBE_MEASURES_SQL = _TYPED + " UNION ALL ".join(
    f"SELECT '{c}' AS variable, count({c})::BIGINT AS n, {_rnd_sql(f'avg({c})', 3)} AS mean, "
    f"{_rnd_sql(f'stddev_samp({c})', 3)} AS std, {_rnd_sql(f'min({c})', 3)} AS min, "
    f"{_rnd_sql(f'quantile_cont({c}, 0.25)', 3)} AS q25, {_rnd_sql(f'quantile_cont({c}, 0.5)', 3)} AS median, "
    f"{_rnd_sql(f'quantile_cont({c}, 0.75)', 3)} AS q75, {_rnd_sql(f'max({c})', 3)} AS max FROM typed"
    for c in _MEASURES
)

DATASET_OVERVIEW_SQL = _TYPED + (
    "SELECT count(*)::BIGINT AS records, count(DISTINCT state)::BIGINT AS states, "
    "count(DISTINCT district)::BIGINT AS districts, min(year) AS min_year, max(year) AS max_year, "
    "coalesce(sum(cases), 0.0) AS total_cases, coalesce(sum(deaths), 0.0) AS total_deaths FROM typed"
)

DISEASE_VALUE_COUNTS_SQL = _TYPED + (
    "SELECT disease, count(*)::BIGINT AS reports FROM typed WHERE disease IS NOT NULL "
    "GROUP BY disease ORDER BY reports DESC, disease"
)

CLIMATE_RANGES_SQL = _TYPED + (
    f"SELECT {_rnd_sql('min(temp_kelvin)', 2)} AS min_temp_k, {_rnd_sql('max(temp_kelvin)', 2)} AS max_temp_k, "
    f"{_rnd_sql('min(temp_kelvin) - 273.15::DOUBLE', 2)} AS min_temp_c, "
    f"{_rnd_sql('max(temp_kelvin) - 273.15::DOUBLE', 2)} AS max_temp_c, "
    f"{_rnd_sql('min(rainfall_mm)', 4)} AS min_rainfall, {_rnd_sql('max(rainfall_mm)', 4)} AS max_rainfall FROM typed"
)

DISTINCT_DISEASES_SQL = _TYPED + (
    "SELECT DISTINCT disease FROM typed WHERE disease IS NOT NULL ORDER BY disease"
)

STATE_PROFILE_SQL = _TYPED + (
    "SELECT count(*)::BIGINT AS records, count(DISTINCT district)::BIGINT AS districts, "
    "list_sort(list(DISTINCT disease) FILTER (WHERE disease IS NOT NULL)) AS diseases "
    "FROM typed WHERE regexp_matches(state, '(?i)tamil')"
)

YEARLY_TOTALS_SQL = _TYPED + (
    "SELECT year, coalesce(sum(cases), 0.0) AS total_cases FROM typed WHERE year IS NOT NULL "
    "GROUP BY year ORDER BY year"
)

TOP_STATES_SQL = _TYPED + (
    "SELECT (row_number() OVER (ORDER BY total_cases DESC, state))::INTEGER AS rank, state, total_cases "
    "FROM (SELECT state, coalesce(sum(cases), 0.0) AS total_cases FROM typed WHERE state IS NOT NULL "
    "GROUP BY state) ORDER BY rank LIMIT 10"
)

TOP_DISEASES_SQL = _TYPED + (
    "SELECT (row_number() OVER (ORDER BY reports DESC, disease))::INTEGER AS rank, disease, reports "
    "FROM (SELECT disease, count(*)::BIGINT AS reports FROM typed WHERE disease IS NOT NULL "
    "GROUP BY disease) ORDER BY rank LIMIT 8"
)

TEMPERATURE_HISTOGRAM_SQL = _TYPED + """,
v AS (SELECT temp_kelvin - 273.15::DOUBLE AS x FROM typed WHERE temp_kelvin IS NOT NULL),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
e AS (SELECT i AS bin, lo + (i - 1) * ((hi - lo) / 30.0) AS lower, lo + i * ((hi - lo) / 30.0) AS upper
      FROM b, range(1, 31) t(i))
SELECT e.bin::INTEGER AS bin, e.lower, e.upper,
  (SELECT count(*) FROM v WHERE v.x >= e.lower AND (v.x < e.upper OR e.bin = 30))::BIGINT
    AS count
FROM e ORDER BY bin"""

UNMATCHED_DISTRICTS_SQL = (
    "WITH " + TYPED_REPORTS_SQL + ", " + CENSUS_DENSITY_SQL
    + """,
k AS (SELECT lower(regexp_replace(district, '^\\s+|\\s+$', '', 'g')) AS district_key, district
      FROM typed WHERE regexp_matches(state, '(?i)tamil') AND district IS NOT NULL)
SELECT district_key, count(*)::BIGINT AS reports, count(DISTINCT district)::BIGINT AS spellings
FROM k WHERE district_key NOT IN (SELECT district_key FROM census_dim)
GROUP BY district_key ORDER BY reports DESC, district_key"""
)

_P = PROCESSED_REPORTS_SQL + " "

NULL_COUNTS_CLEANED_SQL = _P + (
    "SELECT column_name, missing FROM (SELECT column_name, missing::BIGINT AS missing FROM "
    "(UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM processed) ON COLUMNS(*) "
    "INTO NAME column_name VALUE missing) WHERE missing > 0 "
    "UNION ALL SELECT '*', sum(missing)::BIGINT FROM "
    "(UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM processed) ON COLUMNS(*) "
    "INTO NAME column_name VALUE missing))"
)


def _ranking_sql(base: str, band: str) -> str:
    return base + f""",
f AS (SELECT district, avg(cases) AS c, avg(rainfall_mm) AS r, avg(temp_celsius) AS t,
             avg(density_per_sqkm) AS d FROM processed WHERE district IS NOT NULL GROUP BY district),
m AS (SELECT min(c) AS c0, max(c) AS c1, min(r) AS r0, max(r) AS r1, min(t) AS t0, max(t) AS t1,
             min(d) AS d0, max(d) AS d1 FROM f),
s AS (SELECT district,
        CASE WHEN c IS NULL THEN NULL WHEN c1 = c0 THEN 0.0 ELSE (c - c0) / (c1 - c0) END AS avg_cases,
        CASE WHEN r IS NULL THEN NULL WHEN r1 = r0 THEN 0.0 ELSE (r - r0) / (r1 - r0) END AS avg_rainfall,
        CASE WHEN t IS NULL THEN NULL WHEN t1 = t0 THEN 0.0 ELSE (t - t0) / (t1 - t0) END AS avg_temp,
        CASE WHEN d IS NULL THEN NULL WHEN d1 = d0 THEN 0.0 ELSE (d - d0) / (d1 - d0) END AS avg_density
      FROM f, m),
o AS (SELECT *, {_rnd_sql('0.40::DOUBLE * avg_cases + 0.25::DOUBLE * avg_rainfall + 0.20::DOUBLE * avg_temp + 0.15::DOUBLE * avg_density', 4)} AS "ORS" FROM s)
SELECT district, avg_cases, avg_rainfall, avg_temp, avg_density, "ORS", {band} AS risk_level
FROM o ORDER BY "ORS" DESC NULLS LAST, district"""


_RISK_BAND = (
    "CASE WHEN \"ORS\" > 0 AND \"ORS\" <= 0.33 THEN 'Low' WHEN \"ORS\" > 0.33 AND \"ORS\" <= 0.66 "
    "THEN 'Medium' WHEN \"ORS\" > 0.66 AND \"ORS\" <= 1 THEN 'High' END"
)
_ALERT_BAND = "CASE WHEN \"ORS\" > 0.6 THEN 'High' WHEN \"ORS\" > 0.4 THEN 'Medium' ELSE 'Low' END"

DISTRICT_RISK_RANKING_SQL = _ranking_sql(PROCESSED_REPORTS_SQL, _RISK_BAND)
CURATED_RISK_RANKING_SQL = _ranking_sql(CURATED_REPORTS_SQL, _ALERT_BAND)
TOP_RISK_DISTRICTS_SQL = (
    "SELECT (row_number() OVER (ORDER BY \"ORS\" DESC NULLS LAST, district))::INTEGER AS rank, "
    f"district, \"ORS\", risk_level FROM ({DISTRICT_RISK_RANKING_SQL}) ORDER BY rank LIMIT 5"
)

DISTRICT_RISK_FACTORS_SQL = _P + (
    "SELECT district, avg(cases) AS mean_cases, avg(rainfall_mm) AS mean_rainfall, "
    "avg(temp_celsius) AS mean_temp, avg(density_per_sqkm) AS mean_density FROM processed "
    "WHERE district IS NOT NULL GROUP BY district"
)

DETECT_SURGES_SQL = _P + (
    ", s AS (SELECT district, avg(cases) AS m, stddev_samp(cases) AS sd FROM processed "
    "WHERE district IS NOT NULL GROUP BY district) "
    "SELECT p.record_id, p.district, p.disease, p.date, p.cases, true AS surge FROM processed p "
    "JOIN s ON p.district = s.district WHERE p.cases > s.m + 2.0::DOUBLE * s.sd "
    "ORDER BY p.cases DESC, p.record_id"
)

TOP_DISTRICTS_SQL = _P + (
    "SELECT (row_number() OVER (ORDER BY total_cases DESC, district))::INTEGER AS rank, district, "
    "total_cases FROM (SELECT district, coalesce(sum(cases), 0.0) AS total_cases FROM processed "
    "WHERE district IS NOT NULL GROUP BY district) ORDER BY rank LIMIT 20"
)

DISTRICT_SUMMARY_SQL = _P + (
    f"SELECT district, {_rnd_sql('coalesce(sum(cases), 0.0)', 2)} AS total_cases, "
    f"{_rnd_sql('avg(cases)', 2)} AS mean_cases, {_rnd_sql('max(cases)', 2)} AS max_cases, "
    f"{_rnd_sql('coalesce(sum(deaths), 0.0)', 2)} AS total_deaths, "
    f"{_rnd_sql('avg(temp_celsius)', 2)} AS avg_temp_c, {_rnd_sql('avg(rainfall_mm)', 2)} AS avg_rainfall "
    "FROM processed WHERE district IS NOT NULL GROUP BY district ORDER BY total_cases DESC, district"
)

DISEASE_BREAKDOWN_SQL = _P + (
    f"SELECT disease, {_rnd_sql('coalesce(sum(cases), 0.0)', 2)} AS total_cases, "
    f"{_rnd_sql('avg(cases)', 2)} AS mean_cases, count(cases)::BIGINT AS case_reports "
    "FROM processed WHERE disease IS NOT NULL GROUP BY disease"
)

_SEASON_POS = (
    "CASE season WHEN 'Winter' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Monsoon' THEN 3 "
    "WHEN 'Post-Monsoon' THEN 4 END"
)

SEASONAL_SUMMARY_SQL = _P + (
    f"SELECT season, {_rnd_sql('avg(cases)', 2)} AS mean_cases, "
    f"{_rnd_sql('coalesce(sum(cases), 0.0)', 2)} AS total_cases, count(cases)::BIGINT AS case_reports "
    f"FROM processed WHERE season IS NOT NULL GROUP BY season ORDER BY {_SEASON_POS}"
)

SEASON_DISEASE_TOTALS_SQL = _P + (
    "SELECT season, disease, coalesce(sum(cases), 0.0) AS total_cases FROM processed "
    f"WHERE season IS NOT NULL AND disease IS NOT NULL GROUP BY season, disease ORDER BY {_SEASON_POS}, disease"
)

MONTHLY_TREND_SQL = _P + (
    "SELECT make_date(year, mon, 1) AS year_month, coalesce(sum(cases), 0.0) AS total_cases "
    "FROM processed WHERE year BETWEEN 1 AND 9999 AND mon BETWEEN 1 AND 12 "
    "GROUP BY year_month ORDER BY year_month"
)

SERIES_MONTHLY_TOTALS_SQL = _P + (
    "SELECT district, disease, year, mon, coalesce(sum(cases), 0.0) AS total_cases FROM processed "
    "WHERE date IS NOT NULL AND district IS NOT NULL AND disease IS NOT NULL "
    "GROUP BY district, disease, year, mon"
)

SERIES_BASELINES_SQL = _P + (
    "SELECT district, disease, count(*)::BIGINT AS reports, avg(cases) AS case_mean, "
    "coalesce(stddev_samp(cases), 0.0) AS case_std FROM processed "
    "WHERE date IS NOT NULL AND district IS NOT NULL AND disease IS NOT NULL GROUP BY district, disease"
)


def _labels_sql(base: str, k: str, fill_std: bool, cols: str) -> str:
    std = "coalesce(stddev_samp(cases), 0.0)" if fill_std else "stddev_samp(cases)"
    row_std = "coalesce(b.case_std, 0.0)" if fill_std else "b.case_std"
    return base + f""",
d AS (SELECT * FROM processed WHERE date IS NOT NULL),
t AS (SELECT district, disease, year, mon, coalesce(sum(cases), 0.0) AS total FROM d
      WHERE district IS NOT NULL AND disease IS NOT NULL GROUP BY ALL),
b AS (SELECT district, disease, avg(cases) AS case_mean, {std} AS case_std FROM d
      WHERE district IS NOT NULL AND disease IS NOT NULL GROUP BY ALL),
x AS (SELECT d.*, (d.date + INTERVAL 1 MONTH)::DATE AS future_date FROM d),
y AS (SELECT x.*, year(future_date)::INTEGER AS future_year, month(future_date)::INTEGER AS future_mon FROM x),
z AS (SELECT y.*, coalesce(t.total, 0.0) AS actual_future_cases, b.case_mean, {row_std} AS case_std
      FROM y LEFT JOIN t ON y.district = t.district AND y.disease = t.disease
        AND y.future_year = t.year AND y.future_mon = t.mon
      LEFT JOIN b ON y.district = b.district AND y.disease = b.disease)
SELECT {cols}, future_date, future_year, future_mon, actual_future_cases, case_mean, case_std,
  case_mean + {k}::DOUBLE * case_std AS surge_threshold,
  (CASE WHEN actual_future_cases > case_mean + {k}::DOUBLE * case_std THEN 1 ELSE 0 END)::INTEGER AS surge
FROM z"""


_PROCESSED_COLS = (
    "record_id, week_label, state, district, disease, cases, deaths, day, mon, year, latitude, "
    "longitude, rainfall_mm, leaf_area_index, temp_celsius, date, population, density_per_sqkm, "
    "cases_per_100k, season, quarter, cases_4wk_avg"
)

LABEL_SURGES_SQL = _labels_sql(PROCESSED_REPORTS_SQL, "0.5", True, _PROCESSED_COLS)
LABEL_SURGES_CURATED_SQL = _labels_sql(
    CURATED_REPORTS_SQL, "0.3", False, _PROCESSED_COLS + ", temp_kelvin, area_sq_km"
)
NEXT_MONTH_CASES_SQL = (
    "SELECT record_id, future_date, future_year, future_mon, actual_future_cases FROM ("
    + LABEL_SURGES_SQL
    + ")"
)
SURGE_CLASS_BALANCE_SQL = (
    "SELECT surge, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share FROM ("
    + LABEL_SURGES_SQL
    + ") GROUP BY surge ORDER BY surge"
)


def _pearson_sql(y: str, x: str) -> str:
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END"
    )


_MATRIX = [
    "cases", "deaths", "temp_celsius", "rainfall_mm", "leaf_area_index", "density_per_sqkm",
    "cases_per_100k", "cases_4wk_avg",
]

CORRELATION_MATRIX_SQL = _P + " UNION ALL ".join(
    f"SELECT '{a}' AS var_a, '{b}' AS var_b, regr_count({a}, {b})::BIGINT AS n, "
    f"{_pearson_sql(a, b)} AS correlation FROM processed"
    for i, a in enumerate(_MATRIX)
    for b in _MATRIX[:i]
)

CLIMATE_CORRELATION_COEFFICIENTS_SQL = _P + " UNION ALL ".join(
    f"SELECT '{v}' AS variable, regr_count(cases, {v})::BIGINT AS n, "
    f"{_rnd_sql(_pearson_sql('cases', v), 4)} AS correlation FROM processed"
    for v in ["temp_celsius", "rainfall_mm", "leaf_area_index", "density_per_sqkm"]
)

LINEAR_TRENDS_SQL = _P + " UNION ALL ".join(
    f"SELECT '{v}' AS variable, regr_count(cases, {v})::BIGINT AS n, "
    f"CASE WHEN regr_count(cases, {v}) >= 2 AND regr_sxx(cases, {v}) > 0 THEN regr_sxy(cases, {v}) / regr_sxx(cases, {v}) END AS slope, "
    f"CASE WHEN regr_count(cases, {v}) >= 2 AND regr_sxx(cases, {v}) > 0 THEN regr_avgy(cases, {v}) - "
    f"regr_sxy(cases, {v}) / regr_sxx(cases, {v}) * regr_avgx(cases, {v}) END AS intercept FROM processed"
    for v in ["temp_celsius", "rainfall_mm"]
)

TREND_LINES_SQL = (
    "WITH fits AS (" + LINEAR_TRENDS_SQL.replace(" FROM processed", ", min(CASE WHEN cases IS NOT NULL THEN "
    "{v} END) AS lo, max(CASE WHEN cases IS NOT NULL THEN {v} END) AS hi FROM processed")
    + ") SELECT variable, i::INTEGER AS point, lo + i * ((hi - lo) / 99.0) AS x, "
    "intercept + slope * (lo + i * ((hi - lo) / 99.0)) AS y FROM fits, range(0, 100) t(i) "
    "WHERE slope IS NOT NULL ORDER BY variable, point"
)
for _v in ["temp_celsius", "rainfall_mm"]:
    TREND_LINES_SQL = TREND_LINES_SQL.replace("{v}", _v, 2)

_C = CURATED_REPORTS_SQL + " "

DISTINCT_DISTRICTS_SQL = _C + (
    "SELECT district, count(*)::BIGINT AS reports FROM processed WHERE district IS NOT NULL "
    "GROUP BY district ORDER BY district"
)

CLEANING_AUDIT_SQL = _C + (
    ", before AS (SELECT count(*)::BIGINT AS rows_before, count_if(district IS NULL OR "
    "lower(regexp_replace(district, '^\\s+|\\s+$', '', 'g')) NOT IN (SELECT district_key FROM census_dim))::BIGINT "
    "AS rows_without_census FROM typed WHERE regexp_matches(state, '(?i)tamil')), "
    "after AS (SELECT count(*)::BIGINT AS rows_after, count(DISTINCT district)::BIGINT AS districts_kept "
    "FROM processed) SELECT rows_before, rows_after, districts_kept, rows_without_census FROM before, after"
)

TABLE_SHAPE_SQL = (
    "SELECT (row_number() OVER ())::INTEGER AS position, column_name, "
    "CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' "
    "WHEN 'DOUBLE' THEN 'double' ELSE 'timestamp' END AS data_type, "
    "(SELECT count(*) FROM outbreak_reports)::BIGINT AS rows FROM (DESCRIBE outbreak_reports)"
)


WEEKLY_CASE_SERIES_SQL = _P + f""", r AS (
  SELECT *, date_trunc('week', date)::DATE AS week_start FROM processed
  WHERE date IS NOT NULL AND district IS NOT NULL AND disease IS NOT NULL),
g AS (SELECT district, disease, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
      FROM r GROUP BY district, disease),
w AS (SELECT district, disease, week_start, count(*) AS reports, sum(cases) AS cases, sum(deaths) AS deaths FROM r GROUP BY ALL),
c AS (SELECT district, week_start, avg(temp_celsius) AS avg_temp, avg(rainfall_mm) AS avg_rainfall FROM r GROUP BY ALL),
p AS (SELECT district, max(population) AS population FROM r GROUP BY district),
f AS (SELECT g.*, coalesce(w.reports, 0)::BIGINT AS reports, coalesce(w.cases, 0.0) AS total_cases,
        coalesce(w.deaths, 0.0) AS total_deaths, population, avg_temp, avg_rainfall
      FROM g LEFT JOIN w USING (district, disease, week_start) LEFT JOIN c USING (district, week_start) LEFT JOIN p USING (district))
SELECT district, disease, week_start, reports, total_cases, total_deaths,
  CASE WHEN population <> 0 THEN {_rnd_sql('total_cases / population * 100000.0::DOUBLE', 4)} END AS cases_per_100k,
  avg_temp, avg_rainfall,
  avg(total_cases) OVER (PARTITION BY district, disease ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS mean_cases_4wk
FROM f"""

FORECAST_HORIZON_LABELS_SQL = PROCESSED_REPORTS_SQL + f""",
d AS (SELECT * FROM processed WHERE date IS NOT NULL),
b AS (SELECT district, disease, avg(cases) AS case_mean, coalesce(stddev_samp(cases), 0.0) AS case_std FROM d
      WHERE district IS NOT NULL AND disease IS NOT NULL GROUP BY ALL),
h AS (SELECT a.record_id, sum(x.cases) AS total FROM d a JOIN d x ON a.district = x.district AND a.disease = x.disease
        AND x.date BETWEEN a.date + 14 AND a.date + 28 GROUP BY a.record_id),
z AS (SELECT d.*, d.date + 14 AS horizon_start, d.date + 28 AS horizon_end, coalesce(total, 0.0) AS horizon_cases,
        case_mean, coalesce(case_std, 0.0) AS case_std, case_mean + 0.5::DOUBLE * coalesce(case_std, 0.0) AS surge_threshold
      FROM d LEFT JOIN h USING (record_id) LEFT JOIN b USING (district, disease))
SELECT {_PROCESSED_COLS}, horizon_start, horizon_end, horizon_cases, case_mean, case_std, surge_threshold,
  (CASE WHEN horizon_cases > surge_threshold THEN 1 ELSE 0 END)::INTEGER AS surge
FROM z"""
