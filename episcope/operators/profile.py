"""Profiling and data-quality operators over raw, typed and processed reports.

Each is a single aggregate pass (or a grouped aggregate with map-side combine); wide one-row
results are turned into long form with ``unpivot`` rather than by looping over columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episcope.functions import calendar_date, is_missing_token, normalise_key, parse_number, rnd
from episcope.operators.ranges import exact_quantiles
from episcope.sources.schemas import MEASURE_COLUMNS

RAW_MEASURES = tuple(MEASURE_COLUMNS)
TYPED_MEASURES = ("cases", "deaths", "temp_kelvin", "rainfall_mm", "leaf_area_index")


def table_shape(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, exact name, Spark SQL type, and the table's rows."""
    columns = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    rows = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return columns.crossJoin(F.broadcast(rows))


def null_counts(df: DataFrame, text_tokens: bool = False) -> DataFrame:
    """Missing values per column with at least one, plus a ``'*'`` row with the total.

    With ``text_tokens`` a text value also counts as missing when it is blank or a token such as
    NA or None. One aggregate pass computes every column's count.
    """
    aggs = []
    for f in df.schema.fields:
        missing = (
            is_missing_token(f.name)
            if text_tokens and isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`").isNull()
        )
        aggs.append(F.count_if(missing).cast("bigint").alias(f.name))
    wide = df.agg(*aggs)
    long = wide.unpivot([], [F.col(f"`{c}`") for c in df.columns], "column_name", "missing")
    long = long.where(F.col("missing") > 0)
    total = wide.select(
        F.lit("*").alias("column_name"),
        sum((F.col(f"`{c}`") for c in df.columns), F.lit(0)).cast("bigint").alias("missing"),
    )
    return long.unionByName(total)


def describe_measures(typed: DataFrame, cols=TYPED_MEASURES) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles, rounded to 3 dp.

    Quartiles are exact and interpolate at position (n - 1) * p.
    """
    stats = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    aggs = []
    for c in cols:
        aggs.append(F.count(c).alias(f"{c}__n"))
        aggs += [fn(F.col(c)).cast("double").alias(f"{c}__{name}") for name, fn in stats.items()]
    rows = [
        F.struct(
            F.lit(c).alias("variable"),
            F.col(f"{c}__n").cast("bigint").alias("n"),
            *[F.col(f"{c}__{name}").alias(name) for name in stats],
        )
        for c in cols
    ]
    wide = typed.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    quartiles = exact_quantiles(typed, cols, [0.25, 0.5, 0.75]).select(
        "variable", *[F.col("quantiles")[i].alias(q) for i, q in enumerate(("q25", "median", "q75"))]
    )
    order = ("mean", "std", "min", "q25", "median", "q75", "max")
    return wide.join(quartiles, "variable").select("variable", "n", *[rnd(F.col(c), 3).alias(c) for c in order])


def dataset_overview(typed: DataFrame) -> DataFrame:
    """Records, distinct states and districts, year range, total cases and deaths in one row."""
    return typed.agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("state").cast("bigint").alias("states"),
        F.count_distinct("district").cast("bigint").alias("districts"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.coalesce(F.sum("cases"), F.lit(0.0)).alias("total_cases"),
        F.coalesce(F.sum("deaths"), F.lit(0.0)).alias("total_deaths"),
    )


def value_counts(df: DataFrame, col: str, count_name: str = "reports") -> DataFrame:
    """Rows per non-NULL value, most frequent first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
        .orderBy(F.desc(count_name), F.asc(col))
    )


def climate_ranges(typed: DataFrame) -> DataFrame:
    """Extremes of temperature (kelvin and Celsius, 2 dp) and of rainfall (4 dp)."""
    k_min, k_max = F.min("temp_kelvin"), F.max("temp_kelvin")
    return typed.agg(
        rnd(k_min, 2).alias("min_temp_k"),
        rnd(k_max, 2).alias("max_temp_k"),
        rnd(k_min - F.lit(273.15), 2).alias("min_temp_c"),
        rnd(k_max - F.lit(273.15), 2).alias("max_temp_c"),
        rnd(F.min("rainfall_mm"), 4).alias("min_rainfall"),
        rnd(F.max("rainfall_mm"), 4).alias("max_rainfall"),
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of a column, sorted ascending."""
    return df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col)


def state_profile(typed: DataFrame, pattern: str = "Tamil") -> DataFrame:
    """Records, distinct districts and the sorted list of diseases within one state."""
    from episcope.operators.clean import filter_state

    return filter_state(typed, pattern).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("district").cast("bigint").alias("districts"),
        F.sort_array(F.collect_set("disease")).alias("diseases"),
    )


def unparseable_values(raw: DataFrame) -> DataFrame:
    """Per raw measure, and for the assembled date, how many values are missing or unparseable."""
    aggs = []
    for c in RAW_MEASURES:
        aggs.append(F.count_if(is_missing_token(c)).alias(f"{c}__missing"))
        aggs.append(F.count_if(~is_missing_token(c) & parse_number(c).isNull()).alias(f"{c}__bad"))
    parts_missing = F.col("day").isNull() | F.col("mon").isNull() | F.col("year").isNull()
    aggs.append(F.count_if(parts_missing).alias("date__missing"))
    aggs.append(
        F.count_if(~parts_missing & calendar_date("year", "mon", "day").isNull()).alias("date__bad")
    )
    aggs.append(F.count(F.lit(1)).alias("total"))
    wide = raw.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__missing").cast("bigint").alias("missing"),
                    F.col(f"{c}__bad").cast("bigint").alias("unparseable"),
                    F.col("total").cast("bigint").alias("total"),
                )
                for c in (*RAW_MEASURES, "date")
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def duplicate_reports(raw: DataFrame, ignore=("record_id", "received_at")) -> DataFrame:
    """Groups of raw rows equal in every column but the ingest id and arrival time.

    Grouping compares raw values exactly and treats NULL as equal to NULL. The aggregate is
    partially combined before the shuffle, so a large group of copies costs one buffer per task.
    """
    keys = [c for c in raw.columns if c not in ignore]
    return (
        raw.groupBy(*[F.col(f"`{c}`") for c in keys])
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") >= 2)
        .select("first_record_id", "copies", "first_received_at", "last_received_at")
    )


def unmatched_districts(reports: DataFrame, census_dim: DataFrame) -> DataFrame:
    """Normalised district names that match no census key, with report and spelling counts.

    Reports are first reduced to (key, spelling, count) with a map-side combine; only that small
    result meets the census, in an anti join against the broadcast key list.
    """
    from episcope.operators.joins import bounded_broadcast

    per_spelling = (
        reports.where(F.col("district").isNotNull())
        .groupBy(normalise_key("district").alias("district_key"), F.col("district"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = census_dim.select("district_key").distinct()
    unmatched = per_spelling.join(bounded_broadcast(keys), "district_key", "left_anti")
    return (
        unmatched.groupBy("district_key")
        .agg(
            F.sum("n").cast("bigint").alias("reports"),
            F.count(F.lit(1)).cast("bigint").alias("spellings"),
        )
        .orderBy(F.desc("reports"), F.asc("district_key"))
    )


def preview(df: DataFrame, n: int = 10, order_by: str = "record_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order_by``, in that order (a top-k, not a full sort)."""
    return df.orderBy(F.asc(order_by)).limit(n)
