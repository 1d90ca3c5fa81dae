"""Statistics: Pearson correlation with its p-value, least-squares trends, histogram, quantiles.

Each statistic is one aggregate pass built from Spark's regression aggregates, which are
merged across tasks, so no value list is gathered anywhere. ``corr`` is avoided because it
raises on a constant column under ANSI mode; ``try_divide`` gives NULL there instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.functions import rnd
from episcope.operators.joins import attach_constants

CLIMATE_VARIABLES = ("temp_celsius", "rainfall_mm", "leaf_area_index", "density_per_sqkm")
MATRIX_VARIABLES = (
    "cases",
    "deaths",
    "temp_celsius",
    "rainfall_mm",
    "leaf_area_index",
    "density_per_sqkm",
    "cases_per_100k",
    "cases_4wk_avg",
)
TREND_VARIABLES = ("temp_celsius", "rainfall_mm")


def pair_sums(y: str, x: str, tag: str) -> list[Column]:
    """Count and centred sums of squares over the rows where both y and x are present."""
    return [
        F.regr_count(F.col(y), F.col(x)).alias(f"{tag}__n"),
        F.regr_sxx(F.col(y), F.col(x)).alias(f"{tag}__sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias(f"{tag}__syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias(f"{tag}__sxy"),
    ]


def pearson(tag: str) -> Column:
    """r from the pair sums, clamped to [-1, 1]; NULL when n < 2 or a side is constant."""
    n, sxx, syy, sxy = (F.col(f"{tag}__{s}") for s in ("n", "sxx", "syy", "sxy"))
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # least and greatest skip NULLs, so the clamp applies only to a defined r.
    return F.when((n >= 2) & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def t_test_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of zero correlation: I(1 - r^2; (n - 2) / 2, 1/2), and 1 when n = 2.

    The regularised incomplete beta comes from Apache Commons Math, which Spark ships. It runs
    once per result row, never per input row.
    """
    beta = F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        (F.lit(1.0) - r * r).cast("double"),
        ((n - 2) / 2.0).cast("double"),
        F.lit(0.5),
    ).cast("double")
    return F.when(r.isNull(), None).when(n == 2, F.lit(1.0)).otherwise(beta)


def climate_correlation(processed: DataFrame, y: str = "cases", variables=CLIMATE_VARIABLES, alpha=0.05):
    """Pearson r and p of ``y`` against each variable over complete pairs, 4 dp, and significance."""
    wide = processed.agg(*[a for i, v in enumerate(variables) for a in pair_sums(y, v, f"v{i}")])
    rows = []
    for i, v in enumerate(variables):
        tag = f"v{i}"
        r = pearson(tag)
        n = F.col(f"{tag}__n").cast("bigint")
        p = t_test_p_value(r, n)
        rows.append(
            F.struct(
                F.lit(v).alias("variable"),
                n.alias("n"),
                rnd(r, 4).alias("correlation"),
                rnd(p, 4).alias("p_value"),
                F.coalesce(p < alpha, F.lit(False)).alias("significant"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def correlation_matrix(processed: DataFrame, variables=MATRIX_VARIABLES) -> DataFrame:
    """Pairwise-complete Pearson r for every pair (var_a, var_b) with var_b listed before var_a."""
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[:i]]
    wide = processed.agg(*[x for k, (a, b) in enumerate(pairs) for x in pair_sums(a, b, f"p{k}")])
    rows = [
        F.struct(
            F.lit(a).alias("var_a"),
            F.lit(b).alias("var_b"),
            F.col(f"p{k}__n").cast("bigint").alias("n"),
            pearson(f"p{k}").alias("correlation"),
        )
        for k, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _trend_aggs(y: str, x: str, tag: str) -> list[Column]:
    both = F.col(y).isNotNull() & F.col(x).isNotNull()
    return [
        F.regr_count(F.col(y), F.col(x)).alias(f"{tag}__n"),
        F.regr_sxx(F.col(y), F.col(x)).alias(f"{tag}__sxx"),
        F.regr_sxy(F.col(y), F.col(x)).alias(f"{tag}__sxy"),
        F.regr_avgx(F.col(y), F.col(x)).alias(f"{tag}__mx"),
        F.regr_avgy(F.col(y), F.col(x)).alias(f"{tag}__my"),
        F.min(F.when(both, F.col(x))).alias(f"{tag}__lo"),
        F.max(F.when(both, F.col(x))).alias(f"{tag}__hi"),
    ]


def _trend_structs(variables) -> list[Column]:
    rows = []
    for i, v in enumerate(variables):
        t = f"t{i}"
        n = F.col(f"{t}__n").cast("bigint")
        slope = F.when(n >= 2, F.try_divide(F.col(f"{t}__sxy"), F.col(f"{t}__sxx")))
        intercept = F.col(f"{t}__my") - slope * F.col(f"{t}__mx")
        rows.append(
            F.struct(
                F.lit(v).alias("variable"),
                n.alias("n"),
                slope.alias("slope"),
                intercept.alias("intercept"),
                F.col(f"{t}__lo").alias("lo"),
                F.col(f"{t}__hi").alias("hi"),
            )
        )
    return rows


def _trend_fits(processed: DataFrame, y: str, variables) -> DataFrame:
    wide = processed.agg(*[a for i, v in enumerate(variables) for a in _trend_aggs(y, v, f"t{i}")])
    return wide.select(F.explode(F.array(*_trend_structs(variables))).alias("r")).select("r.*")


def linear_trends(processed: DataFrame, y: str = "cases", variables=TREND_VARIABLES) -> DataFrame:
    """Least-squares slope and intercept of ``y`` on each variable over complete pairs."""
    return _trend_fits(processed, y, variables).select("variable", "n", "slope", "intercept")


def trend_lines(processed: DataFrame, y: str = "cases", variables=TREND_VARIABLES, points: int = 100):
    """``points`` evenly spaced points on each fitted line, from min to max of x, ends included."""
    fits = _trend_fits(processed, y, variables).where(F.col("slope").isNotNull())
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    return (
        fits.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("x", F.col("lo") + F.col("point") * step)
        .select(
            "variable",
            F.col("point").cast("int").alias("point"),
            "x",
            (F.col("intercept") + F.col("slope") * F.col("x")).alias("y"),
        )
    )


def histogram(df: DataFrame, x: Column, bins: int = 30) -> DataFrame:
    """Equal-width histogram from min to max of ``x``; the last bin is closed, empty bins count 0.

    A zero range is widened by 0.5 on each side. Bin numbers are computed per row and counted
    with a grouped aggregate; the bin list is generated from the one-row bounds.
    """
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("_lo0"), F.max("x").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    lo, w = F.col("_lo"), F.col("_w")
    guess = F.least(F.greatest(F.floor((F.col("x") - lo) / w) + 1, F.lit(1)), F.lit(bins))
    fixed = (
        F.when(F.col("x") < lo + (F.col("_b") - 1) * w, F.col("_b") - 1)
        .when((F.col("_b") < bins) & (F.col("x") >= lo + F.col("_b") * w), F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    counts = (
        attach_constants(values, bounds)
        .withColumn("_b", guess)
        .groupBy(fixed.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    all_bins = bounds.where(lo.isNotNull()).select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_lo", "_w"
    )
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (lo + (F.col("bin") - 1) * w).alias("lower"),
            (lo + F.col("bin") * w).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def approx_quartiles(df: DataFrame, cols, relative_error: float = 0.001) -> DataFrame:
    """Exact counts and sketch quartiles per column; rank error at most ``relative_error`` * n."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.percentile_approx(c, probs, accuracy).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("variable"),
            F.col(f"{c}__n").cast("bigint").alias("n"),
            F.col(f"{c}__q")[0].cast("double").alias("q25"),
            F.col(f"{c}__q")[1].cast("double").alias("median"),
            F.col(f"{c}__q")[2].cast("double").alias("q75"),
        )
        for c in cols
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
