"""Outbreak risk score: per-district factors, min-max scaling, weighted score and bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.functions import rnd
from episcope.operators.joins import attach_constants
from episcope.sources.storage import stored

# Risk factors: output column, source column of the processed table, and weight in the score.
RISK_FACTORS = (
    ("avg_cases", "cases", 0.40),
    ("avg_rainfall", "rainfall_mm", 0.25),
    ("avg_temp", "temp_celsius", 0.20),
    ("avg_density", "density_per_sqkm", 0.15),
)

# Right-closed risk bands over the rounded score: (0, 0.33] Low, (0.33, 0.66] Medium, (0.66, 1] High.
RISK_BANDS = ((0.0, 0.33, "Low"), (0.33, 0.66, "Medium"), (0.66, 1.0, "High"))


def risk_factors(processed: DataFrame) -> DataFrame:
    """Per non-NULL district, the unrounded means of cases, rainfall, temperature and density."""
    return (
        processed.where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(
            F.avg("cases").alias("mean_cases"),
            F.avg("rainfall_mm").alias("mean_rainfall"),
            F.avg("temp_celsius").alias("mean_temp"),
            F.avg("density_per_sqkm").alias("mean_density"),
        )
    )


def minmax_scale(df: DataFrame, cols) -> DataFrame:
    """Scale each column to [0, 1] across rows: (x - min) / (max - min).

    A constant column becomes 0 and NULL stays NULL. The bounds are one aggregated row, and the
    rows are written first, as they are read twice.
    """
    df = stored(df, "factors")
    cols = list(cols)
    bounds = df.agg(
        *[F.min(c).alias(f"_lo_{c}") for c in cols], *[F.max(c).alias(f"_hi_{c}") for c in cols]
    )
    out = attach_constants(df, bounds)
    scaled = {}
    for c in cols:
        x, lo, hi = F.col(c), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        scaled[c] = F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
            (x - lo) / (hi - lo)
        )
    return out.withColumns(scaled).select(*df.columns)


def weighted_score(weights=RISK_FACTORS) -> Column:
    """ORS: weighted sum of the scaled factors in the listed order, rounded half to even to 4 dp."""
    total = None
    for name, _, w in weights:
        term = F.lit(w) * F.col(name)
        total = term if total is None else total + term
    return rnd(total, 4)


def risk_band(score: Column | str = "ORS", bands=RISK_BANDS) -> Column:
    """Right-closed band of a score; a score of exactly 0 (or NULL) gets no band."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for lo, hi, label in bands:
        cond = (s > lo) & (s <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def alert_band(score: Column | str = "ORS", medium: float = 0.4, high: float = 0.6) -> Column:
    """Second banding: High above ``high``, Medium above ``medium``, otherwise Low (NULL too)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > high, "High").when(s > medium, "Medium").otherwise("Low")


def ranking_order() -> tuple[Column, Column]:
    """Risk ranking order: score descending with NULL scores last, ties by district."""
    return (F.col("ORS").desc_nulls_last(), F.col("district").asc())


def outbreak_risk_score(processed: DataFrame, band=risk_band) -> DataFrame:
    """Rank districts by the weighted outbreak risk score, highest first, with a band.

    The four ``avg_*`` columns hold the scaled factors. Work after the grouped aggregate runs on
    one row per district.
    """
    factors = risk_factors(processed).select(
        "district",
        F.col("mean_cases").alias("avg_cases"),
        F.col("mean_rainfall").alias("avg_rainfall"),
        F.col("mean_temp").alias("avg_temp"),
        F.col("mean_density").alias("avg_density"),
    )
    scaled = minmax_scale(factors, [name for name, _, _ in RISK_FACTORS])
    scored = scaled.withColumn("ORS", weighted_score()).withColumn("risk_level", band("ORS"))
    return scored.orderBy(*ranking_order())


def risk_history(processed: DataFrame) -> DataFrame:
    """The risk ranking of each year by itself: factors are scaled across that year's districts.

    ``position`` numbers a year's districts in ranking order; ``ors_change`` is the difference to
    the same district's score in the calendar year before, NULL without one.
    """
    names = [name for name, _, _ in RISK_FACTORS]
    means = [F.avg(source).alias(name) for name, source, _ in RISK_FACTORS]
    yearly = processed.where("year is not null and district is not null").groupBy("year", "district").agg(*means)
    year = Window.partitionBy("year")
    scaled = {}
    for c in names:
        low, high = F.min(c).over(year), F.max(c).over(year)
        scaled[c] = F.when(F.col(c).isNotNull(), F.when(high == low, 0.0).otherwise((F.col(c) - low) / (high - low)))
    scored = yearly.withColumns(scaled).withColumn("ORS", weighted_score()).withColumn("risk_level", risk_band("ORS"))
    before = Window.partitionBy("district").orderBy("year").rangeBetween(-1, -1)
    return scored.select(
        "year",
        "district",
        *names,
        "ORS",
        "risk_level",
        F.row_number().over(year.orderBy(*ranking_order())).cast("int").alias("position"),
        (F.col("ORS") - F.max("ORS").over(before)).alias("ors_change"),
    ).orderBy("year", "position")


def top_ranked(df: DataFrame, n: int, order, cols, rank_name: str = "rank") -> DataFrame:
    """First ``n`` rows in ``order``, numbered 1 to n. The limit runs before numbering, so the
    numbering window only ever sees ``n`` rows."""
    head = df.orderBy(*order).limit(n)
    numbered = head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_name, *cols).orderBy(rank_name)
