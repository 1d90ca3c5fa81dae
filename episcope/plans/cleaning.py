"""Cleaning jobs: typed ingest, the main and curated cleaning recipes, and the census dimension.

``clean_frame`` and ``curate_frame`` are pure DataFrame transforms; the ``(spark, data_dir)``
functions below wire them to the input tables, publish their outputs under the shared folder
and log the quality reports each job owes its operators.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.operators.checks import report_faults
from episcope.operators.clean import (
    add_quarter,
    add_season,
    cases_per_100k,
    fill_global_median,
    fill_series_median,
    filter_state,
    kelvin_to_celsius,
    rolling_case_mean,
)
from episcope.operators.climate import align_humidity
from episcope.operators.enrich import (
    census_density as census_dimension,
)
from episcope.operators.enrich import (
    enrich_census,
    keep_allowed_districts,
    repair_district_spelling,
)
from episcope.operators.profile import null_counts
from episcope.sources.reports import parse_failures, read_processed, type_reports, write_processed
from episcope.sources.schemas import CURATED_REPORTS, PROCESSED_REPORTS, TYPED_REPORTS
from episcope.sources.storage import dataset_dir, input_stamp, latest_version, publish, stored
from episcope.sources.tables import read_field_files, read_table, table_path

log = logging.getLogger("episcope")

TARGET_STATE = "Tamil"
GLOBAL_FILL_COLUMNS = ("rainfall_mm", "leaf_area_index", "temp_celsius")


def clean_frame(
    typed: DataFrame,
    census_dim: DataFrame,
    state_pattern: str = TARGET_STATE,
    exact_medians: bool = True,
    curated: bool = False,
    rolling: bool = True,
    known: Column | None = None,
) -> DataFrame:
    """The cleaning chain over typed reports, as one lazy plan.

    Keep one state's reports; convert kelvin to Celsius; fill cases with the series median,
    deaths with 0, and rainfall, leaf area and temperature with their medians over the kept rows;
    attach census population and density; add the per-100k rate, season, quarter and the
    four-report rolling mean. ``curated`` keeps kelvin and the census area and gives invalid
    months the season Post-Monsoon. Without ``rolling``, the table lacks the rolling mean, which
    costs further passes over the reports. With ``known``, the medians of case counts, rainfall, leaf
    area and temperature come from rows that meet it alone. The order of the filter and the medians matters: medians are
    taken over the filtered rows.
    """
    df = filter_state(typed, state_pattern)
    df = kelvin_to_celsius(df, keep_kelvin=True)
    df = fill_series_median(df, "cases", known=known)
    df = df.fillna({"deaths": 0.0})
    df = fill_global_median(df, GLOBAL_FILL_COLUMNS, exact=exact_medians, known=known)
    df = enrich_census(df, census_dim, keep_area=curated)
    df = cases_per_100k(df)
    df = add_season(df, default="Post-Monsoon" if curated else None)
    df = add_quarter(df)
    if rolling:
        df = rolling_case_mean(df)
    schema = CURATED_REPORTS if curated else PROCESSED_REPORTS
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields if f.name in df.columns])


def curate_frame(cleaned: DataFrame, aliases: DataFrame, allowed: DataFrame) -> DataFrame:
    """Spelling repair, then the allow-list; both run after all cleaning, as in the recipe."""
    return keep_allowed_districts(repair_district_spelling(cleaned, aliases), allowed)


# ---------------------------------------------------------------- inputs of a data folder


def typed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports of a data folder, typed (lazy; nothing is written)."""
    return type_reports(read_table(spark, data_dir, "outbreak_reports"))


def census_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census dimension of a data folder: key, population, area and density per district."""
    return census_dimension(read_table(spark, data_dir, "census_districts"))


def processed_frame(
    spark: SparkSession, data_dir: str, exact_medians: bool = True, curated: bool = False, rolling: bool = True
) -> DataFrame:
    """The main (or curated, before repair) cleaning of a data folder as a lazy plan."""
    return clean_frame(
        typed_reports(spark, data_dir),
        census_density(spark, data_dir),
        exact_medians=exact_medians,
        curated=curated,
        rolling=rolling,
    )


def curated_frame(spark: SparkSession, data_dir: str, rolling: bool = True) -> DataFrame:
    """The curated cleaning of a data folder as a lazy plan."""
    return curate_frame(
        processed_frame(spark, data_dir, curated=True, rolling=rolling),
        read_table(spark, data_dir, "district_aliases"),
        read_table(spark, data_dir, "allowed_districts"),
    )


# ---------------------------------------------------------------- jobs that write


def log_frame(title: str, df: DataFrame) -> None:
    # Reports are small aggregates; fetching them to the driver is bounded by their row count.
    log.info("%s:\n%s", title, "\n".join(str(r.asDict()) for r in df.collect()))


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw reports, publish the typed table, and log per-measure parse failures."""
    raw = read_table(spark, data_dir, "outbreak_reports")
    log_frame("values that failed to parse", parse_failures(raw))
    path = publish(type_reports(raw), dataset_dir(spark, data_dir, "typed_reports"))
    return spark.read.schema(TYPED_REPORTS).parquet(path)


def ingest_field_files(spark: SparkSession, files: str, table_dir: str) -> DataFrame:
    """Type the raw reports of a folder of field CSV files and publish them as the typed table."""
    path = publish(type_reports(read_field_files(spark, files)), table_dir)
    return spark.read.schema(TYPED_REPORTS).parquet(path)


def _processed_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the processed table made from the input files as they are now."""
    stamps = (input_stamp(spark, table_path(data_dir, t)) for t in ("outbreak_reports", "census_districts"))
    return dataset_dir(spark, data_dir, "processed_reports", "_".join(stamps).replace("-", "n"))


def clean_reports(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Main cleaning job: publish the processed table and log missing values before and after.

    Returns the table as written and read back.
    """
    # Filling reads the reports several times, and parsing their text takes longer than all else.
    kept = stored(filter_state(typed_reports(spark, data_dir), TARGET_STATE), "typed")
    log_frame("missing values before filling", null_counts(kelvin_to_celsius(kept)))
    processed = clean_frame(kept, census_density(spark, data_dir))
    path = write_processed(processed, _processed_dir(spark, data_dir), fmt=fmt)
    written = read_processed(spark, path, fmt=fmt)
    log_frame("missing values after filling", null_counts(written))
    return written


def clean_reports_approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main cleaning with sketch-based global medians, for inputs too large for exact ones."""
    return processed_frame(spark, data_dir, exact_medians=False)


def clean_reports_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated cleaning job: publish the curated table; log rows around the allow-list."""
    cleaned = processed_frame(spark, data_dir, curated=True)
    curated = curate_frame(
        cleaned,
        read_table(spark, data_dir, "district_aliases"),
        read_table(spark, data_dir, "allowed_districts"),
    )
    path = write_processed(curated, dataset_dir(spark, data_dir, "curated_reports"))
    written = read_processed(spark, path, schema=CURATED_REPORTS)
    audit = written.agg(
        F.count(F.lit(1)).alias("rows_after"), F.count_distinct("district").alias("districts_kept")
    ).crossJoin(typed_reports(spark, data_dir).transform(lambda d: filter_state(d, TARGET_STATE)).agg(
        F.count(F.lit(1)).alias("rows_before")
    ))
    log_frame("allow-list", audit)
    return written


def read_processed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the newest processed table of a data folder back with declared types.

    Writes it first when there is none yet for the reports and census as they are now.
    """
    table_dir = _processed_dir(spark, data_dir)
    try:
        path = latest_version(spark, table_dir)
    except FileNotFoundError:
        clean_reports(spark, data_dir)
        path = latest_version(spark, table_dir)
    return read_processed(spark, path)


def quarantine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every raw report: sound ones go to one table, typed, faulty ones to another, as received.

    Logs the number of reports per fault, and returns every report's faults.
    """
    checked = stored(report_faults(read_table(spark, data_dir, "outbreak_reports")), "checked")
    accepted = F.size("faults") == 0
    publish(type_reports(checked.where(accepted)), dataset_dir(spark, data_dir, "accepted_reports"))
    publish(checked.where(~accepted), dataset_dir(spark, data_dir, "quarantined_reports"))
    log_frame("reports per fault", checked.select(F.explode("faults").alias("fault")).groupBy("fault").count())
    return checked.select("record_id", accepted.alias("accepted"), "faults")


def align_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the processed reports with the humidity last measured in their district."""
    readings = read_table(spark, data_dir, "climate_readings")
    aligned = align_humidity(read_processed_reports(spark, data_dir), readings)
    path = publish(aligned, dataset_dir(spark, data_dir, "aligned_reports"))
    return spark.read.schema(aligned.schema).parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs compute, over views named after the input tables.
# Tests compare the Spark jobs with them.


def _missing_sql(c: str) -> str:
    return (
        f"({c} IS NULL OR lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) "
        "IN ('', 'na', 'n/a', 'null', 'nan', 'none'))"
    )


def _text_sql(c: str) -> str:
    return f"CASE WHEN NOT {_missing_sql(c)} THEN {c} END"


def _number_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _rnd_sql(x: str, d: int) -> str:
    return f"(round_even(({x}) * {10**d}.0::DOUBLE, 0) / {10**d}.0::DOUBLE + 0.0::DOUBLE)"


DATE_SQL = (
    "CASE WHEN year BETWEEN 1 AND 9999 AND mon BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31 THEN "
    "CASE WHEN day <= day(last_day(make_date(year, mon, 1))) THEN make_date(year, mon, day) END END"
)

TYPED_REPORTS_SQL = f"""
typed AS (
  SELECT record_id,
    {_text_sql('week_of_outbreak')} AS week_label,
    {_text_sql('state_ut')} AS state,
    {_text_sql('district')} AS district,
    {_text_sql('"Disease"')} AS disease,
    {_number_sql('"Cases"')} AS cases,
    {_number_sql('"Deaths"')} AS deaths,
    day, mon, year,
    "Latitude" AS latitude, "Longitude" AS longitude,
    {_number_sql('preci')} AS rainfall_mm,
    {_number_sql('"LAI"')} AS leaf_area_index,
    {_number_sql('"Temp"')} AS temp_kelvin,
    {DATE_SQL} AS date,
    received_at
  FROM outbreak_reports
)"""

CENSUS_DENSITY_SQL = f"""
census_dim AS (
  SELECT district,
    lower(regexp_replace(district, '^\\s+|\\s+$', '', 'g')) AS district_key,
    population, area_sq_km,
    CASE WHEN area_sq_km <> 0 THEN {_rnd_sql('population::DOUBLE / area_sq_km::DOUBLE', 2)} END
      AS density_per_sqkm
  FROM census_districts
)"""


def _processed_sql(curated: bool, exact: bool = True) -> str:
    season_default = "'Post-Monsoon'" if curated else "NULL"
    extra = ", temp_kelvin, area_sq_km" if curated else ""
    return f"""
kept AS (
  SELECT *, {_rnd_sql('temp_kelvin - 273.15::DOUBLE', 2)} AS temp_celsius
  FROM typed WHERE regexp_matches(state, '(?i)tamil')
),
series_median AS (
  SELECT district, disease, median(cases) AS m FROM kept
  WHERE district IS NOT NULL AND disease IS NOT NULL AND cases IS NOT NULL
  GROUP BY district, disease
),
global_median AS (
  SELECT median(rainfall_mm) AS rain, median(leaf_area_index) AS lai, median(temp_celsius) AS temp
  FROM kept
),
census_median AS (
  SELECT median(population::DOUBLE) AS pop, median(density_per_sqkm) AS dens FROM census_dim
),
filled AS (
  SELECT k.record_id, k.week_label, k.state, k.district, k.disease,
    coalesce(k.cases, s.m) AS cases,
    coalesce(k.deaths, 0.0::DOUBLE) AS deaths,
    k.day, k.mon, k.year, k.latitude, k.longitude,
    coalesce(k.rainfall_mm, g.rain) AS rainfall_mm,
    coalesce(k.leaf_area_index, g.lai) AS leaf_area_index,
    coalesce(k.temp_celsius, g.temp) AS temp_celsius,
    k.date,
    coalesce(c.population::DOUBLE, cm.pop) AS population,
    coalesce(c.density_per_sqkm, cm.dens) AS density_per_sqkm,
    k.temp_kelvin, c.area_sq_km::DOUBLE AS area_sq_km
  FROM kept k
  LEFT JOIN series_median s ON k.district = s.district AND k.disease = s.disease
  LEFT JOIN census_dim c ON lower(regexp_replace(k.district, '^\\s+|\\s+$', '', 'g')) = c.district_key
  CROSS JOIN global_median g CROSS JOIN census_median cm
),
{'curated_base' if curated else 'processed'} AS (
  SELECT record_id, week_label, state, district, disease, cases, deaths, day, mon, year,
    latitude, longitude, rainfall_mm, leaf_area_index, temp_celsius, date, population,
    density_per_sqkm,
    CASE WHEN population <> 0 THEN {_rnd_sql('cases / population * 100000.0::DOUBLE', 4)} END
      AS cases_per_100k,
    CASE WHEN mon IN (12, 1, 2) THEN 'Winter' WHEN mon IN (3, 4, 5) THEN 'Summer'
      WHEN mon IN (6, 7, 8, 9) THEN 'Monsoon' WHEN mon IN (10, 11) THEN 'Post-Monsoon'
      ELSE {season_default} END AS season,
    (floor((mon - 1) / 3) + 1)::INTEGER AS quarter,
    CASE WHEN district IS NOT NULL AND disease IS NOT NULL THEN {_rnd_sql(
        'avg(cases) OVER (PARTITION BY district, disease ORDER BY year ASC NULLS LAST, '
        'mon ASC NULLS LAST, day ASC NULLS LAST, record_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)',
        2)} END AS cases_4wk_avg{extra}
  FROM filled
)"""


PROCESSED_REPORTS_SQL = "WITH " + ",".join(
    [TYPED_REPORTS_SQL, CENSUS_DENSITY_SQL, _processed_sql(curated=False)]
)

CURATED_REPORTS_SQL = (
    "WITH "
    + ",".join([TYPED_REPORTS_SQL, CENSUS_DENSITY_SQL, _processed_sql(curated=True)])
    + """,
processed AS (
  SELECT b.* REPLACE (coalesce(a.district, b.district) AS district)
  FROM curated_base b LEFT JOIN district_aliases a ON b.district = a.alias
  WHERE coalesce(a.district, b.district) IN (SELECT district FROM allowed_districts)
)"""
)

INGEST_REPORTS_SQL = "WITH " + TYPED_REPORTS_SQL + " SELECT * FROM typed"
CENSUS_DENSITY_QUERY_SQL = "WITH " + CENSUS_DENSITY_SQL + " SELECT * FROM census_dim"
CLEAN_REPORTS_SQL = PROCESSED_REPORTS_SQL + " SELECT * FROM processed"
CLEAN_REPORTS_CURATED_SQL = CURATED_REPORTS_SQL + " SELECT * FROM processed"

_UNPARSEABLE_SQL = " OR ".join(
    f"(NOT {_missing_sql(c)} AND {_number_sql(c)} IS NULL)" for c in ('"Cases"', '"Deaths"', "preci", '"LAI"', '"Temp"')
)

QUARANTINE_REPORTS_SQL = f"""WITH {TYPED_REPORTS_SQL},
c AS (SELECT record_id, {_UNPARSEABLE_SQL} AS bad, row_number() OVER (
    PARTITION BY week_of_outbreak, state_ut, district, "Disease", "Cases", "Deaths", day, mon, year, "Latitude", "Longitude", preci, "LAI", "Temp"
    ORDER BY received_at, record_id) AS copy FROM outbreak_reports),
f AS (SELECT record_id, list_filter([
    CASE WHEN bad THEN 'measure' END,
    CASE WHEN cases < 0 OR deaths < 0 OR rainfall_mm < 0 OR leaf_area_index < 0 THEN 'negative' END,
    CASE WHEN deaths > cases THEN 'deaths' END,
    CASE WHEN temp_kelvin < 180 OR temp_kelvin > 335 THEN 'temperature' END,
    CASE WHEN date IS NULL THEN 'date' END,
    CASE WHEN (received_at AT TIME ZONE 'UTC')::DATE < date THEN 'early' END,
    CASE WHEN copy > 1 THEN 'copy' END], lambda x: x IS NOT NULL) AS faults FROM typed JOIN c USING (record_id))
SELECT record_id, len(faults) = 0 AS accepted, faults FROM f"""

ALIGN_CLIMATE_SQL = PROCESSED_REPORTS_SQL + """,
fits AS (SELECT *, lower(regexp_replace(district, '^\\s+|\\s+$', '', 'g')) AS k, (measured_at AT TIME ZONE 'UTC')::DATE AS day
  FROM climate_readings WHERE humidity_pct BETWEEN 0 AND 100),
latest AS (SELECT p.record_id, max_by({'id': c.reading_id, 'at': c.measured_at, 'h': c.humidity_pct}, (c.measured_at, c.reading_id)) AS r
  FROM processed p JOIN fits c ON lower(regexp_replace(p.district, '^\\s+|\\s+$', '', 'g')) = c.k AND c.day BETWEEN p.date - 27 AND p.date
  GROUP BY p.record_id)
SELECT p.*, r.id AS reading_id, r.at AS measured_at, r.h AS humidity_pct FROM processed p LEFT JOIN latest USING (record_id)"""
