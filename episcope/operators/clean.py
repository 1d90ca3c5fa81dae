"""Cleaning operators: state filter, unit conversion, gap filling, calendar features, rolling mean."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.functions import rnd
from episcope.operators.joins import attach_constants, broadcast_summary
from episcope.operators.ranges import exact_quantiles
from episcope.sources.storage import stored

SERIES_KEYS = ("district", "disease")

# Calendar months of each season, in report order.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Summer": (3, 4, 5),
    "Monsoon": (6, 7, 8, 9),
    "Post-Monsoon": (10, 11),
}
SEASON_ORDER = tuple(SEASON_MONTHS)

KELVIN_OFFSET = 273.15


def filter_state(df: DataFrame, pattern: str = "Tamil", col: str = "state") -> DataFrame:
    """Keep rows whose state matches ``pattern`` anywhere, ignoring case; NULL states never match.

    The pattern is a regular expression, so plain names match as substrings.
    """
    return df.where(F.col(col).rlike("(?iu)" + pattern))


def kelvin_to_celsius(df: DataFrame, keep_kelvin: bool = False) -> DataFrame:
    """Add ``temp_celsius`` = kelvin - 273.15 rounded half to even to 2 decimals."""
    out = df.withColumn("temp_celsius", rnd(F.col("temp_kelvin") - F.lit(KELVIN_OFFSET), 2))
    return out if keep_kelvin else out.drop("temp_kelvin")


def _all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def fill_series_median(df: DataFrame, col: str = "cases", keys=SERIES_KEYS, known: Column | None = None) -> DataFrame:
    """Fill NULLs of ``col`` with the exact median of the row's series.

    Medians come from a grouped aggregate, whose partial (map-side) buffers count values per
    series before the shuffle, so a hot series never lands whole in one task. The per-series
    result is checkpointed, counted and broadcast back within a size bound, so report rows are
    not shuffled for it. Rows with a NULL key, or in a series without values, keep their NULL;
    observed values are never changed. With ``known``, medians come from rows that meet it alone.
    """
    keys = list(keys)
    medians = (
        (df if known is None else df.where(known)).where(_all_present(keys) & F.col(col).isNotNull())
        .groupBy(*keys)
        .agg(F.median(col).alias("_series_median"))
    )
    joined = df.join(broadcast_summary(medians), on=keys, how="left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_series_median"))).select(*df.columns)


def fill_global_median(
    df: DataFrame, cols, exact: bool = True, relative_error: float = 0.001, known: Column | None = None
) -> DataFrame:
    """Fill NULLs of each column with that column's median over all rows of ``df``.

    ``exact`` counts values and sorts them in ranges, so no task holds them all. With
    ``exact=False`` a quantile sketch is used instead: the fill is an actual value of the column
    whose rank is within ``relative_error`` times the count of the exact median's rank. With
    ``known``, medians come from rows that meet it alone.
    """
    cols = list(cols)
    rows = df if known is None else df.where(known)
    if exact:
        quantiles = exact_quantiles(rows, cols, [0.5])
        medians = quantiles.agg(
            *[F.max(F.when(F.col("variable") == c, F.col("quantiles")[0])).alias(f"_median_{c}") for c in cols]
        )
    else:
        accuracy = max(1, int(round(1.0 / relative_error)))
        medians = rows.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(f"_median_{c}") for c in cols])
    out = attach_constants(df, stored(medians, "medians"))
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_median_{c}")) for c in cols}).select(
        *df.columns
    )


def add_season(df: DataFrame, default: str | None = None) -> DataFrame:
    """Season of the report month; months outside 1 to 12, or NULL, get ``default``."""
    expr = None
    for season, months in SEASON_MONTHS.items():
        cond = F.col("mon").isin(*months)
        expr = F.when(cond, F.lit(season)) if expr is None else expr.when(cond, F.lit(season))
    return df.withColumn("season", expr.otherwise(F.lit(default).cast("string")))


def add_quarter(df: DataFrame) -> DataFrame:
    """Quarter from the month alone, floor((mon - 1) / 3) + 1, so it survives an invalid date."""
    return df.withColumn("quarter", (F.floor((F.col("mon") - 1) / 3) + 1).cast("int"))


def rolling_case_mean(df: DataFrame, rows: int = 4, keys=SERIES_KEYS) -> DataFrame:
    """``cases_4wk_avg``: mean of non-NULL cases over this report and the previous ``rows - 1`` (1 or more)
    of its series, rounded half to even to 2 dp. The frame counts reports, not weeks; NULL for
    rows with a NULL series key. Reports follow each other by year, month, day (NULLs last) and
    ingest id.

    Reports are shuffled once, by series and month, so a very large series is spread over its
    months. The first reports of a month also need the last ones of earlier months; those come from
    a small table with the last ``rows - 1`` reports of every month.
    """
    keys, earlier = list(keys), rows - 1
    month = [*keys, "year", "mon"]
    keyed = _all_present(keys)
    # Reports without a series are no series together: each stands alone.
    within = Window.partitionBy(*month, F.when(~keyed, F.col("record_id"))).orderBy(F.col("day").asc_nulls_last(), "record_id")
    frame = within.rowsBetween(-earlier, 0)
    placed = df.withColumns(
        {
            "_place": F.row_number().over(within),
            "_last": F.lead("record_id", earlier).over(within).isNull() & keyed,
            "_sum": F.coalesce(F.sum("cases").over(frame), F.lit(0.0)),
            "_count": F.count("cases").over(frame),
        }
    )
    placed = stored(placed, "reports")

    final = lambda reports, n: F.slice(reports, F.greatest(F.lit(1), F.size(reports) - n + 1), F.greatest(F.lit(0), n))
    months = placed.where("_last").groupBy(*month).agg(F.sort_array(F.collect_list(F.struct("_place", "cases"))).alias("_own"))
    by_month = Window.partitionBy(*keys).orderBy(F.col("year").asc_nulls_last(), F.col("mon").asc_nulls_last())
    none = F.slice("_own", 1, 0)
    before = F.concat(*[F.coalesce(F.lag("_own", i).over(by_month), none) for i in range(earlier, 0, -1)])
    months = months.select(*[F.col(c).alias(f"_m_{c}") for c in month], final(before, F.lit(earlier)).alias("_before")).where(F.size("_before") > 0)
    match = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in month])
    joined = placed.join(broadcast_summary(months), match & (F.col("_place") <= earlier), "left")
    missing = F.transform(F.coalesce(final(F.col("_before"), rows - F.col("_place")), F.array()), lambda r: r["cases"])
    total = F.aggregate(missing, F.col("_sum"), lambda total, x: total + F.coalesce(x, F.lit(0.0)))
    count = F.col("_count") + F.size(F.filter(missing, lambda x: x.isNotNull()))
    return joined.select(*df.columns, F.when(keyed & (count > 0), rnd(total / count, 2)).alias("cases_4wk_avg"))


def cases_per_100k(df: DataFrame) -> DataFrame:
    """``cases_per_100k`` = cases / population * 100000, rounded half to even to 4 decimals."""
    rate = F.try_divide(F.col("cases"), F.col("population")) * F.lit(100000.0)
    return df.withColumn("cases_per_100k", rnd(rate, 4))
