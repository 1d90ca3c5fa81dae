"""Weekly case forecasts with a yearly pattern, and how well they would have done in the past year.

A forecast is the mean of the same weeks in earlier years, shifted by how the last weeks differ from
theirs. How many neighbouring weeks are averaged, and how much of the shift is kept, is chosen per
series and origin by the errors that each choice made before; plain recent means compete too. So
nothing later than the origin plays a part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.operators.joins import attach_constants

YEAR = 52
_WIDTHS = (0, 1, 2, 4)  # weeks on both sides that a yearly pattern is averaged over
_SHIFTS = (0.0, 0.3, 0.6, 0.9)
_RECENT = 8  # weeks that tell how this year differs
_MEANS = (4, 13, 52)
_JUDGED = 2 * YEAR  # weeks whose errors count


def _mean_before(values: np.ndarray, weeks: int, gap: int) -> np.ndarray:
    """Per place the mean of the known values ``gap`` to ``gap + weeks - 1`` places before it."""
    known = ~np.isnan(values)
    sums, counts = (np.append(0.0, np.cumsum(x)) for x in (np.where(known, values, 0), known))
    end = np.clip(np.arange(len(values)) - gap + 1, 0, None)
    start = np.clip(end - weeks, 0, None)
    with np.errstate(invalid="ignore"):
        return (sums[end] - sums[start]) / (counts[end] - counts[start])


def _candidates(cases: np.ndarray, gap: int) -> np.ndarray:
    """Forecasts of every week from what was known ``gap`` weeks before, a row per choice."""
    rows = [_mean_before(cases, weeks, gap) for weeks in _MEANS]
    for width in _WIDTHS:
        around = np.roll(_mean_before(np.append(cases, np.full(width, np.nan)), 2 * width + 1, 0), -width)[: len(cases)]
        years = [np.append(np.full(YEAR * k, np.nan), around)[: len(cases)] for k in range(1, len(cases) // YEAR + 1)]
        known = ~np.isnan(years) if years else np.zeros((1, len(cases)), bool)
        with np.errstate(invalid="ignore"):
            pattern = np.where(known, years or 0, 0).sum(axis=0) / known.sum(axis=0)
        shift = np.nan_to_num(_mean_before(cases - pattern, _RECENT, gap))
        rows += [pattern + share * shift for share in _SHIFTS]
    return np.array(rows)


def smoothed(cases: np.ndarray, origins: set[int], ahead: int = 4) -> dict[int, np.ndarray]:
    """Forecasts of the ``ahead`` weeks after each origin (a place in ``cases``), never negative."""
    cases = np.append(cases, np.full(ahead, np.nan))
    found = {o: np.zeros(ahead) for o in sorted(origins) if 0 <= o < len(cases) - ahead}
    for gap in range(1, ahead + 1):
        forecasts = _candidates(cases, gap)
        errors = np.abs(forecasts - cases)
        for origin, values in found.items():
            judged = errors[:, max(0, origin + 1 - _JUDGED) : origin + 1]
            known = (~np.isnan(judged)).sum(axis=1)
            usable = ~np.isnan(forecasts[:, origin + gap])
            mean = np.where(usable, np.nansum(judged, axis=1) / np.maximum(known, 1), np.inf)
            # A yearly pattern has no past errors until the second year; it waits for some weeks of them.
            mean = np.where(usable & (known < YEAR // 4), np.finfo(float).max, mean)
            values[gap - 1] = max(0.0, forecasts[mean.argmin(), origin + gap])
    return found


def weekly_forecasts(weekly: DataFrame, ahead: int = 4, step: int = 4, origins: int = 14) -> DataFrame:
    """Forecasts of every series 1 to ``ahead`` weeks after each of ``origins`` weeks, ``step`` apart.

    The last origin is the latest week of any series; series that ended earlier go on with 0 cases.
    ``actual`` is NULL for weeks to come, and ``last_year``, the cases 52 weeks before, for weeks
    before the series began. A series has a row per calendar week, so one task can hold it.
    """
    last = weekly.agg(F.max("week_start").alias("last_week"))
    rows = attach_constants(weekly.select("district", "disease", "week_start", "total_cases"), last)
    names = ["district", "disease", "origin", "weeks_ahead", "week_start", "forecast", "actual", "last_year"]

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week_start")
        first, end = (pd.Timestamp(series[c].iloc[0]) for c in ("week_start", "last_week"))
        cases = np.zeros((end - first).days // 7 + 1)
        cases[: len(series)] = series["total_cases"]
        at = {len(cases) - 1 - step * i for i in range(origins)}
        known = lambda week: float(cases[week]) if 0 <= week < len(cases) else None
        day = lambda week: (first + pd.Timedelta(weeks=week)).date()
        key = (series["district"].iloc[0], series["disease"].iloc[0])
        found = [
            (*key, day(origin), h, day(origin + h), float(value), known(origin + h), known(origin + h - YEAR))
            for origin, values in smoothed(cases, at, ahead).items()
            for h, value in enumerate(values, 1)
        ]
        return pd.DataFrame(found, columns=names)

    schema = "district string, disease string, origin date, weeks_ahead int, week_start date, forecast double, actual double, last_year double"
    return rows.groupBy("district", "disease").applyInPandas(forecast, schema)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of last year's value, per week ahead, where both are known."""
    known = forecasts.where("actual is not null and last_year is not null")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual"))).alias(f"{c}_error")
    return known.groupBy("weeks_ahead").agg(F.count(F.lit(1)).alias("weeks"), error("forecast"), error("last_year")).orderBy("weeks_ahead")
