"""Clusters of reports that lie close together in space and time.

Reports are placed in cubes of space and blocks of days so small that all reports of one cell are
linked. Clusters are then the connected cells: most neighbouring cells are settled by the finer
cubes inside them, and only the others have their reports compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.operators.graph import connected_components
from episcope.operators.joins import by_shuffle
from episcope.sources.storage import stored

EARTH_KM = 6371.0
_FINER = 8  # cubes per side of a cell


def _cube(side: float) -> Column:
    return F.array(*[F.floor(F.col(axis) / F.lit(side)) for axis in ("x", "y", "z")])


def _gaps(a: str, b: str, add: int) -> Column:
    """Squared distance of two finer cubes, in cubes: the least (``add`` -1) or the largest (1)."""
    apart = F.zip_with(a, b, lambda i, j: F.greatest(F.abs(i - j) + add, F.lit(0)))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)


def space_time_clusters(reports: DataFrame, km: float = 100.0, days: int = 28) -> DataFrame:
    """Add ``cluster_id``, the smallest record id among all reports that chains of links reach.

    Reports (``record_id, disease, date, latitude, longitude``, none of them NULL) are linked if
    they share the disease and lie at most ``days`` and ``km`` (great circle) apart.
    """
    chord = 2 * EARTH_KM * math.sin(km / (2 * EARTH_KM))
    fine = chord / math.sqrt(3) * (1 - 1e-9) / _FINER
    north, east = F.radians("latitude"), F.radians("longitude")
    placed = reports.withColumns(
        {
            "x": F.cos(north) * F.cos(east) * EARTH_KM,
            "y": F.cos(north) * F.sin(east) * EARTH_KM,
            "z": F.sin(north) * EARTH_KM,
            "day": F.unix_date("date"),
        }
    ).withColumn("fine", _cube(fine))
    block = F.floor(F.col("day") / (days + 1))
    placed = placed.withColumns({"cube": F.transform("fine", lambda i: F.floor(i / _FINER)), "block": block})
    cell = ["disease", "block", "cube"]
    placed = stored(placed, "placed")
    fines = placed.groupBy(*cell, "fine").agg(F.min("record_id").alias("least"), F.min("day").alias("first"), F.max("day").alias("last"))
    cells = stored(fines.groupBy(*cell).agg(F.min("least").alias("cell")), "cells")
    fines = stored(fines.join(by_shuffle(cells), cell).select("cell", "fine", "first", "last"), "cubes")

    steps = F.sequence(F.lit(-2), F.lit(2))
    around = cells.select("disease", "block", "cube", F.col("cell").alias("a"))
    for i in range(3):
        around = around.withColumn(f"s{i}", F.explode(steps))
    around = around.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "a",
        "later",
        "disease",
        (F.col("block") + F.col("later")).alias("block"),
        F.array(*[F.col("cube")[i] + F.col(f"s{i}") for i in range(3)]).alias("cube"),
    )
    near = around.join(by_shuffle(cells.withColumnRenamed("cell", "b")), cell).where("a < b or later = 1 and a != b").select("a", "b", "later")
    left = fines.select(F.col("cell").alias("a"), F.col("fine").alias("fine_a"), F.col("last").alias("last_a"))
    right = fines.select(F.col("cell").alias("b"), F.col("fine").alias("fine_b"), F.col("first").alias("first_b"))
    in_time = (F.col("later") == 0) | (F.col("first_b") - F.col("last_a") <= days)
    cubes = chord * chord / (fine * fine)
    maybe = near.join(by_shuffle(left), "a").join(by_shuffle(right), "b").where(in_time & (_gaps("fine_a", "fine_b", -1) <= cubes))
    maybe = stored(maybe.withColumn("sure", _gaps("fine_a", "fine_b", 1) <= cubes), "pairs")
    settled = maybe.where("sure").select("a", "b").distinct()

    own = placed.join(by_shuffle(cells), cell).select("cell", "fine", "x", "y", "z", "day")
    sides = [own.select(*[F.col(c).alias(f"{c}_{s}") for c in own.columns]).withColumnRenamed(f"cell_{s}", s) for s in "ab"]
    open_pairs = maybe.join(by_shuffle(settled), ["a", "b"], "left_anti").select("a", "b", "fine_a", "fine_b")
    squares = sum(((F.col(f"{c}_a") - F.col(f"{c}_b")) ** 2 for c in "xyz"), F.lit(0.0))
    linked = open_pairs.join(by_shuffle(sides[0]), ["a", "fine_a"]).join(by_shuffle(sides[1]), ["b", "fine_b"])
    linked = linked.where((squares <= chord * chord) & (F.abs(F.col("day_b") - F.col("day_a")) <= days))
    roots = connected_components(settled.union(linked.select("a", "b").distinct()))

    rooted = cells.join(by_shuffle(roots), cells["cell"] == roots["node"], "left")
    rooted = rooted.select(*cell, F.coalesce("root", "cell").alias("cluster_id"))
    return placed.join(by_shuffle(rooted), cell).select(*reports.columns, "cluster_id")
