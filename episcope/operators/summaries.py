"""Epidemiological summaries: grouped aggregates over raw or processed reports.

Every summary is a grouped aggregate with map-side partial aggregation, so a hot district or
disease is combined inside each task before the shuffle and never collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.functions import rnd
from episcope.operators.clean import SEASON_ORDER
from episcope.operators.risk import top_ranked
from episcope.sources.storage import stored


def _sum0(c: str) -> Column:
    """Sum of non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def season_rank(col: str = "season") -> Column:
    """Position of a season in report order: Winter, Summer, Monsoon, Post-Monsoon."""
    return F.array_position(F.array(*[F.lit(s) for s in SEASON_ORDER]), F.col(col))


def district_summary(processed: DataFrame) -> DataFrame:
    """Per district: total, mean and maximum cases, total deaths, mean temperature and rainfall."""
    return (
        processed.where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(
            rnd(_sum0("cases"), 2).alias("total_cases"),
            rnd(F.avg("cases"), 2).alias("mean_cases"),
            rnd(F.max("cases"), 2).alias("max_cases"),
            rnd(_sum0("deaths"), 2).alias("total_deaths"),
            rnd(F.avg("temp_celsius"), 2).alias("avg_temp_c"),
            rnd(F.avg("rainfall_mm"), 2).alias("avg_rainfall"),
        )
        .orderBy(F.desc("total_cases"), F.asc("district"))
    )


def disease_breakdown(processed: DataFrame) -> DataFrame:
    """Per disease: total and mean of cases, and the number of reports with a case count."""
    return (
        processed.where(F.col("disease").isNotNull())
        .groupBy("disease")
        .agg(
            rnd(_sum0("cases"), 2).alias("total_cases"),
            rnd(F.avg("cases"), 2).alias("mean_cases"),
            F.count("cases").cast("bigint").alias("case_reports"),
        )
        .orderBy(F.desc("total_cases"), F.asc("disease"))
    )


def seasonal_summary(processed: DataFrame) -> DataFrame:
    """Per season present: mean, total and count of cases, in season order."""
    return (
        processed.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(
            rnd(F.avg("cases"), 2).alias("mean_cases"),
            rnd(_sum0("cases"), 2).alias("total_cases"),
            F.count("cases").cast("bigint").alias("case_reports"),
        )
        .orderBy(season_rank())
    )


def season_disease_totals(processed: DataFrame) -> DataFrame:
    """Total cases per (season, disease), long form, in season order then disease."""
    return (
        processed.where(F.col("season").isNotNull() & F.col("disease").isNotNull())
        .groupBy("season", "disease")
        .agg(_sum0("cases").alias("total_cases"))
        .orderBy(season_rank(), F.asc("disease"))
    )


def monthly_trend(processed: DataFrame) -> DataFrame:
    """Total cases per calendar month (first day of the month); the day part is ignored."""
    valid = F.col("year").between(1, 9999) & F.col("mon").between(1, 12)
    return (
        processed.where(valid)
        .groupBy(F.make_date(F.col("year"), F.col("mon"), F.lit(1)).alias("year_month"))
        .agg(_sum0("cases").alias("total_cases"))
        .orderBy("year_month")
    )


def series_monthly_totals(processed: DataFrame) -> DataFrame:
    """Cases per (district, disease, year, month) over reports with a valid date."""
    return (
        processed.where(
            F.col("date").isNotNull() & F.col("district").isNotNull() & F.col("disease").isNotNull()
        )
        .groupBy("district", "disease", "year", "mon")
        .agg(_sum0("cases").alias("total_cases"))
    )


def yearly_totals(typed: DataFrame) -> DataFrame:
    """Cases per year over all reports, including years of invalid dates."""
    return (
        typed.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(_sum0("cases").alias("total_cases"))
        .orderBy("year")
    )


def top_by_total_cases(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` values of ``key`` with the largest case totals, ranked, ties by key."""
    totals = df.where(F.col(key).isNotNull()).groupBy(key).agg(_sum0("cases").alias("total_cases"))
    order = (F.col("total_cases").desc(), F.col(key).asc())
    return top_ranked(totals, n, order, [key, "total_cases"])


def top_by_reports(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` values of ``key`` with the most reports, ranked, ties by key."""
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("reports"))
    )
    order = (F.col("reports").desc(), F.col(key).asc())
    return top_ranked(counts, n, order, [key, "reports"])


def weekly_series(processed: DataFrame) -> DataFrame:
    """Gapless weekly series per district and disease, weeks starting on Monday.

    Weeks without reports have zero cases and deaths. Temperature and rainfall are means over all
    of the district's reports that week. ``mean_cases_4wk`` covers the week and the three before
    it, as far as the series has them.
    """
    monday = F.trunc("date", "week").alias("week_start")
    rows = processed.where("date is not null and district is not null and disease is not null").select("*", monday)
    measures = ("cases", "deaths", "temp_celsius", "rainfall_mm")
    sums = [x for c in measures for x in (F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"count_{c}"))]
    weeks = rows.groupBy("district", "disease", "week_start").agg(
        F.count(F.lit(1)).alias("reports"), F.max("population").alias("population"), *sums
    )
    weeks = stored(weeks, "weeks")
    climate = weeks.groupBy("district", "week_start").agg(
        *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"count_{c}")).alias(name) for c, name in (("temp_celsius", "avg_temp"), ("rainfall_mm", "avg_rainfall"))]
    )
    people = weeks.groupBy("district").agg(F.max("population").alias("population"))
    span = F.sequence(F.min("week_start"), F.max("week_start"), F.expr("interval 7 days"))
    grid = weeks.groupBy("district", "disease").agg(span.alias("w")).select("district", "disease", F.explode("w").alias("week_start"))
    full = grid.join(weeks.drop("population"), ["district", "disease", "week_start"], "left")
    full = full.join(climate, ["district", "week_start"], "left").join(people, "district", "left")
    total = F.coalesce("sum_cases", F.lit(0.0))
    last_four = Window.partitionBy("district", "disease").orderBy("week_start").rowsBetween(-3, 0)
    return full.select(
        "district",
        "disease",
        "week_start",
        F.coalesce("reports", F.lit(0)).alias("reports"),
        total.alias("total_cases"),
        F.coalesce("sum_deaths", F.lit(0.0)).alias("total_deaths"),
        rnd(F.try_divide(total, F.col("population")) * 100000.0, 4).alias("cases_per_100k"),
        "avg_temp",
        "avg_rainfall",
        F.avg(total).over(last_four).alias("mean_cases_4wk"),
    )
