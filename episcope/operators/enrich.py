"""Census dimension and spelling repair: the joins of reports to their reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.functions import normalise_key, rnd
from episcope.operators.joins import attach_constants, bounded_broadcast


class DuplicateKeyError(ValueError):
    """Raised when a dimension has two rows for one join key."""


def census_density(census: DataFrame) -> DataFrame:
    """Census dimension: normalised ``district_key`` and density rounded half to even to 2 dp.

    Density is NULL when population or area is NULL, or the area is 0. Two rows with one key
    would multiply every matching report, so the dimension is checked and rejected instead.
    """
    dim = census.select(
        "district",
        normalise_key("district").alias("district_key"),
        F.col("population").cast("bigint").alias("population"),
        F.col("area_sq_km").cast("bigint").alias("area_sq_km"),
    ).withColumn(
        "density_per_sqkm",
        rnd(F.try_divide(F.col("population").cast("double"), F.col("area_sq_km").cast("double")), 2),
    )
    clash = dim.groupBy("district_key").count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise DuplicateKeyError(f"census has several rows for district key {clash[0][0]!r}")
    return dim


def enrich_census(df: DataFrame, census_dim: DataFrame, keep_area: bool = False) -> DataFrame:
    """Attach population and density by normalised district name.

    Unmatched reports, and matched ones whose census value is NULL, take the median of that value
    over all census rows (not over the joined reports). With ``keep_area`` the matched area is
    added too, NULL when unmatched. The census is broadcast after a row-count check, so report
    rows are not shuffled for this join.
    """
    right = census_dim.select(
        F.col("district_key").alias("_census_key"),
        F.col("population").cast("double").alias("_census_population"),
        F.col("density_per_sqkm").alias("_census_density"),
        F.col("area_sq_km").cast("double").alias("_census_area"),
    )
    medians = census_dim.agg(
        F.median(F.col("population").cast("double")).alias("_median_population"),
        F.median("density_per_sqkm").alias("_median_density"),
    )
    joined = df.join(
        bounded_broadcast(right), normalise_key(F.col("district")) == F.col("_census_key"), "left"
    )
    joined = attach_constants(joined, medians)
    out = joined.withColumns(
        {
            "population": F.coalesce("_census_population", "_median_population"),
            "density_per_sqkm": F.coalesce("_census_density", "_median_density"),
        }
    )
    cols = [*df.columns, "population", "density_per_sqkm"]
    if keep_area:
        out = out.withColumn("area_sq_km", F.col("_census_area"))
        cols.append("area_sq_km")
    return out.select(*cols)


def repair_district_spelling(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace a district that equals an alias exactly (whole value, case-sensitive).

    Other values pass through unchanged. The alias table is broadcast after a size check.
    """
    right = aliases.select(F.col("alias").alias("_alias"), F.col("district").alias("_canonical"))
    joined = df.join(bounded_broadcast(right), F.col("district") == F.col("_alias"), "left")
    return joined.withColumn("district", F.coalesce("_canonical", "district")).select(*df.columns)


def keep_allowed_districts(df: DataFrame, allowed: DataFrame) -> DataFrame:
    """Keep rows whose district equals an allow-list entry exactly (a broadcast semi join)."""
    right = allowed.select(F.col("district").alias("_allowed"))
    return df.join(bounded_broadcast(right), F.col("district") == F.col("_allowed"), "left_semi")
