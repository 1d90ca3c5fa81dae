"""Next-month surge labels: calendar-month look-ahead, series baselines and the label itself.

The label needs, per report, its series' case total in the next calendar month and the series'
mean and deviation. Both come from small per-series and per-month aggregates, which are combined
into one table keyed by (district, disease, year, month). Reports then meet that table in a
single join on all four keys, so even a very large series is spread over its months instead of
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.operators.joins import attach_constants, broadcast_summary
from episcope.operators.summaries import series_monthly_totals

SERIES = ["district", "disease"]
MONTH = ["district", "disease", "year", "mon"]


def next_month_key(df: DataFrame, months: int = 1) -> DataFrame:
    """Add ``future_date`` (day clamped to the month end), ``future_year`` and ``future_mon``."""
    future = F.add_months(F.col("date"), months)
    return df.withColumns(
        {
            "future_date": future,
            "future_year": F.year(future),
            "future_mon": F.month(future),
        }
    )


def series_baselines(dated: DataFrame, fill_std: bool = True) -> DataFrame:
    """Per (district, disease): reports, mean and sample deviation of non-NULL cases.

    With ``fill_std`` an undefined deviation (fewer than two values) becomes 0, else NULL.
    """
    std = F.stddev_samp("cases")
    return (
        dated.where(F.col("date").isNotNull() & F.col("district").isNotNull() & F.col("disease").isNotNull())
        .groupBy(*SERIES)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("reports"),
            F.avg("cases").alias("case_mean"),
            (F.coalesce(std, F.lit(0.0)) if fill_std else std).alias("case_std"),
        )
    )


def month_outlook(dated: DataFrame, fill_std: bool = True, known: Column | None = None) -> DataFrame:
    """One row per series month present: next calendar month's total and the series baseline.

    With ``known``, baselines come from rows that meet it alone.
    """
    totals = series_monthly_totals(dated)
    first_day = F.make_date(F.col("year"), F.col("mon"), F.lit(1))
    months = totals.select(
        *MONTH,
        F.year(F.add_months(first_day, 1)).alias("_fy"),
        F.month(F.add_months(first_day, 1)).alias("_fm"),
    )
    nxt = totals.select(
        *[F.col(c).alias(f"_n_{c}") for c in MONTH], F.col("total_cases").alias("actual_future_cases")
    )
    joined = months.join(
        nxt,
        (F.col("district") == F.col("_n_district"))
        & (F.col("disease") == F.col("_n_disease"))
        & (F.col("_fy") == F.col("_n_year"))
        & (F.col("_fm") == F.col("_n_mon")),
        "left",
    ).select(*MONTH, F.coalesce("actual_future_cases", F.lit(0.0)).alias("actual_future_cases"))
    baselines = series_baselines(dated if known is None else dated.where(known), fill_std).drop("reports")
    return joined.join(baselines, SERIES, "left")


def next_month_cases(dated: DataFrame, outlook: DataFrame | None = None) -> DataFrame:
    """Each dated report with its series' next-calendar-month total, 0 when there is none."""
    dated = dated.where(F.col("date").isNotNull())
    outlook = month_outlook(dated) if outlook is None else outlook
    return (
        next_month_key(dated)
        .join(broadcast_summary(outlook.select(*MONTH, "actual_future_cases")), MONTH, "left")
        .withColumn("actual_future_cases", F.coalesce("actual_future_cases", F.lit(0.0)))
    )


def surge_labels(processed: DataFrame, k: float = 0.5, fill_std: bool = True, known: Column | None = None) -> DataFrame:
    """Label each dated report 1 when next month's series total exceeds mean + k * deviation.

    Rows with an invalid date are dropped. A NULL threshold gives 0. For a NULL district or
    disease the mean is NULL and, with ``fill_std``, the deviation 0. The last month of a series
    always has a future total of 0. With ``known``, mean and deviation come from rows that meet it
    alone.
    """
    dated = processed.where(F.col("date").isNotNull())
    outlook = broadcast_summary(month_outlook(dated, fill_std, known))
    out = next_month_key(dated).join(outlook, MONTH, "left")
    std = F.col("case_std")
    out = out.withColumns(
        {
            "actual_future_cases": F.coalesce("actual_future_cases", F.lit(0.0)),
            "case_std": F.coalesce(std, F.lit(0.0)) if fill_std else std,
        }
    )
    out = out.withColumn("surge_threshold", F.col("case_mean") + F.lit(k) * F.col("case_std"))
    surge = F.when(F.col("actual_future_cases") > F.col("surge_threshold"), 1).otherwise(0)
    label_cols = [
        "future_date",
        "future_year",
        "future_mon",
        "actual_future_cases",
        "case_mean",
        "case_std",
        "surge_threshold",
    ]
    return out.withColumn("surge", surge.cast("int")).select(*processed.columns, *label_cols, "surge")


def first_test_month(dated: DataFrame, share: float = 0.2) -> DataFrame:
    """One row: ``test_start``, first day of the latest month from which on ``share`` of the rows
    are dated, and ``last_date``. Both are NULL without rows."""
    months = dated.where("date is not null").groupBy(F.trunc("date", "month").alias("month"))
    months = months.agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("last"))
    # One row per calendar month, so a single task holds them easily.
    later = months.agg(F.sort_array(F.collect_list(F.struct("month", "n"))).alias("m"), F.sum("n").alias("all"), F.max("last").alias("last_date"))
    since = F.filter(
        "m",
        lambda a: F.aggregate("m", F.lit(0).cast("long"), lambda s, b: s + F.when(b["month"] >= a["month"], b["n"]).otherwise(0))
        >= F.lit(share) * F.col("all"),
    )
    return later.select(F.try_element_at(since, F.lit(-1))["month"].alias("test_start"), "last_date")


def time_split(labelled: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add ``split`` by date, with ``bounds`` from ``first_test_month``.

    'train' if the labelled month ends before the test months; 'test' if the report is dated in
    them and its outcome is known; NULL otherwise.
    """
    outcome = F.trunc("future_date", "month")
    split = F.when(outcome < F.col("test_start"), "train").when(
        (F.col("date") >= F.col("test_start")) & (outcome <= F.trunc("last_date", "month")), "test"
    )
    return attach_constants(labelled, bounds).withColumn("split", split).drop("test_start", "last_date")


def horizon_labels(processed: DataFrame, first: int = 14, last: int = 28, k: float = 0.5) -> DataFrame:
    """Label each dated report 1 if its series' cases ``first`` to ``last`` days later exceed
    the series mean plus ``k`` deviations.

    Daily totals are sent to the report dates that look ahead to them, so a long series is spread
    over its dates. A NULL district or disease has no cases ahead.
    """
    dated = processed.where(F.col("date").isNotNull())
    daily = dated.where("district is not null and disease is not null").groupBy(*SERIES, "date").agg(F.sum("cases").alias("cases"))
    seen_from = F.explode(F.sequence(F.date_sub("date", last), F.date_sub("date", first)))
    ahead = daily.select(*SERIES, "cases", seen_from.alias("date")).groupBy(*SERIES, "date").agg(F.sum("cases").alias("horizon_cases"))
    baselines = broadcast_summary(series_baselines(dated).drop("reports"))
    out = dated.join(ahead, [*SERIES, "date"], "left").join(baselines, SERIES, "left")
    out = out.select(
        *processed.columns,
        F.date_add("date", first).alias("horizon_start"),
        F.date_add("date", last).alias("horizon_end"),
        F.coalesce("horizon_cases", F.lit(0.0)).alias("horizon_cases"),
        "case_mean",
        F.coalesce("case_std", F.lit(0.0)).alias("case_std"),
    ).withColumn("surge_threshold", F.col("case_mean") + F.lit(k) * F.col("case_std"))
    return out.withColumn("surge", F.when(F.col("horizon_cases") > F.col("surge_threshold"), 1).otherwise(0))


def class_balance(labelled: DataFrame, label: str = "surge") -> DataFrame:
    """Count and share of each label value present."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(label, "rows", (F.col("rows") / F.col("_total")).alias("share"))
        .orderBy(label)
    )
