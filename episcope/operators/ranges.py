"""Order statistics over whole tables without a task that holds a whole table.

Values are counted, dealt to tasks by range, and summed per range. The sums form a small table,
whose running totals tell where each range starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.sources.storage import stored


def in_ranges(df: DataFrame, *order: Column | str, name: str = "bucket") -> DataFrame:
    """``df``, written in ranges of ``order`` that follow its distribution, numbered from 0 on.

    All rows of one range lie before those of the next. Rows equal in ``order`` share a range.
    """
    return stored(df.repartitionByRange(*order).withColumn(name, F.spark_partition_id()), "ranges")


def exact_quantiles(df: DataFrame, cols, fractions) -> DataFrame:
    """Exact interpolated quantiles: one row per column, ``variable`` and ``quantiles`` (an array).

    The quantile of fraction p lies at place (n - 1) * p among the sorted non-NULL values, as in
    Spark's ``percentile``. A column without values has only NULLs.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in cols]))
    counts = df.select(pairs.alias("p")).select("p.*").where("value is not null").groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = in_ranges(counts, "variable", "value")
    before = Window.partitionBy("variable").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("variable", "bucket").agg(F.sum("n").alias("held")).select(
        "variable",
        "bucket",
        F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"),
        F.sum("held").over(Window.partitionBy("variable")).alias("total"),
    )
    upto = Window.partitionBy("variable", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.join(F.broadcast(offsets), ["variable", "bucket"]).withColumn("upto", F.col("offset") + F.sum("n").over(upto))
    place = [(F.col("total") - 1) * F.lit(float(p)) for p in fractions]
    ends = []
    for i, at in enumerate(place):
        ends += [F.min(F.when(F.col("upto") > end(at), F.col("value"))).alias(f"{side}{i}") for side, end in (("low", F.floor), ("high", F.ceil))]
    found = placed.groupBy("variable").agg(F.first("total").alias("total"), *ends)
    part = [at - F.floor(at) for at in place]
    values = [F.col(f"low{i}") * (1 - s) + F.col(f"high{i}") * s for i, s in enumerate(part)]
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "variable string")
    found = found.select("variable", F.array(*values).alias("quantiles"))
    missing = F.array(*[F.lit(None).cast("double") for _ in fractions])
    return names.join(F.broadcast(found), "variable", "left").select("variable", F.coalesce("quantiles", missing).alias("quantiles"))
