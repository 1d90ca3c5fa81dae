"""What gapless weekly series tell: early-warning alarms, growth of outbreaks, effects of weather.

A series has one row per calendar week however many reports it sums up: a decade is about 520 rows.
So one task can hold a series, while reports are added up before they get here.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.functions import normalise_key, rnd
from episcope.operators.stats import pair_sums, pearson, t_test_p_value

SERIES = ["district", "disease"]
#: Share of a case's new cases that appear 1, 2, 3 and 4 weeks after it.
SERIAL_INTERVAL = (0.4, 0.3, 0.2, 0.1)
WEATHER = ("humidity_pct", "rainfall_mm", "temp_kelvin")


def alarms(weekly: DataFrame, slack: float = 0.5, limit: float = 4.0, least_weeks: int = 8) -> DataFrame:
    """Alarms on cases that drift above the past of their own series (a one-sided CUSUM).

    Each week's excess over the mean of all earlier weeks, in deviations (1 at least), less
    ``slack``, is added up as long as the sum stays above 0. A sum above ``limit`` raises the alarm
    and starts again. Weeks with fewer than ``least_weeks`` before them add no excess. Later weeks
    never change an earlier row.
    """
    before = Window.partitionBy(*SERIES).orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    deviation = F.greatest(F.lit(1.0), F.stddev_samp("total_cases").over(before))
    excess = (F.col("total_cases") - F.col("expected")) / deviation
    known = F.count(F.lit(1)).over(before) >= least_weeks
    rows = weekly.select(*SERIES, "week_start", "total_cases", F.avg("total_cases").over(before).alias("expected"))
    rows = rows.withColumn("excess", F.when(known, excess).otherwise(0.0))

    def add_up(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week_start")
        total, sums = 0.0, []
        for step in series["excess"].to_numpy() - slack:
            total = max(0.0, (0.0 if total > limit else total) + step)
            sums.append(total)
        sums = np.array(sums)
        return series.drop(columns="excess").assign(cusum=sums, alarm=sums > limit)

    schema = "district string, disease string, week_start date, total_cases double, expected double, cusum double, alarm boolean"
    return rows.groupBy(*SERIES).applyInPandas(add_up, schema)


def reproduction_numbers(weekly: DataFrame, shares: tuple[float, ...] = SERIAL_INTERVAL, weeks: int = 4) -> DataFrame:
    """New cases that each case leads to, per week: above 1 an outbreak grows.

    ``pressure`` is what earlier cases should lead to this week, by ``shares``; NULL until the series
    is as long as they reach. The number compares cases with pressure over this week and the
    ``weeks - 1`` before it; NULL if a pressure is missing there or their sum isn't above 0.
    """
    series = Window.partitionBy(*SERIES).orderBy("week_start")
    pressure = sum((F.lag("total_cases", i).over(series) * share for i, share in enumerate(shares, 1)), F.lit(0.0))
    rows = weekly.select(*SERIES, "week_start", "total_cases", pressure.alias("pressure"))
    recent = series.rowsBetween(1 - weeks, 0)
    total, full = F.sum("pressure").over(recent), F.count("pressure").over(recent) == weeks
    return rows.withColumn("reproduction_number", F.when(full & (total > 0), F.sum("total_cases").over(recent) / total))


def weekly_weather(readings: DataFrame) -> DataFrame:
    """Mean humidity, rainfall and temperature per normalised district and week (from Monday, UTC).

    Missing and non-finite values don't count, nor does humidity outside 0 to 100.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("measured_at") / 86400).cast("int"))
    finite = lambda c: F.abs(F.col(c)) < float("inf")
    valid = {c: finite(c) for c in WEATHER}
    valid["humidity_pct"] = F.col("humidity_pct").between(0, 100)
    rows = readings.where("district is not null").groupBy(normalise_key("district").alias("district_key"), F.trunc(day, "week").alias("week"))
    return rows.agg(*[F.avg(F.when(ok, F.col(c))).alias(c) for c, ok in valid.items()])


def lagged_effects(weekly: DataFrame, weather: DataFrame, lags: int = 12, alpha: float = 0.05) -> DataFrame:
    """Correlation of each disease's weekly case rates with the weather 1 to ``lags`` weeks before.

    One row per disease, weather variable and lag, also without any pair. ``strongest`` marks the
    significant lag with the largest absolute correlation, the shortest of equal ones.
    """
    ahead = F.explode(F.sequence(F.lit(1), F.lit(lags)))
    seen = weather.select("*", ahead.alias("lag_weeks")).withColumn("week_start", F.expr("date_add(week, 7 * lag_weeks)"))
    rows = weekly.select("disease", normalise_key("district").alias("district_key"), "week_start", "cases_per_100k")
    sums = [s for v in WEATHER for s in pair_sums("cases_per_100k", v, v)]
    found = rows.where("cases_per_100k is not null").join(seen, ["district_key", "week_start"]).groupBy("disease", "lag_weeks").agg(*sums)

    def result(variable: str) -> Column:
        n, r = F.coalesce(F.col(f"{variable}__n"), F.lit(0)).cast("long"), pearson(variable)
        p = t_test_p_value(r, n)
        named = {"variable": F.lit(variable), "n": n, "correlation": rnd(r, 4), "p_value": rnd(p, 4), "significant": F.coalesce(p < alpha, F.lit(False))}
        return F.struct(*[c.alias(name) for name, c in named.items()])

    every = weekly.select("disease").distinct().select("disease", ahead.alias("lag_weeks"))
    rows = every.join(found, ["disease", "lag_weeks"], "left").select("disease", "lag_weeks", F.explode(F.array(*map(result, WEATHER))).alias("r"))
    best = Window.partitionBy("disease", "r.variable").orderBy(F.desc("r.significant"), F.desc(F.abs("r.correlation")), "lag_weeks")
    strongest = F.col("r.significant") & (F.row_number().over(best) == 1)
    return rows.select("disease", "r.variable", "lag_weeks", "r.n", "r.correlation", "r.p_value", "r.significant", strongest.alias("strongest"))
