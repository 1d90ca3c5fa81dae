"""Checks of raw reports on arrival: which report a row repeats, and which faults it has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.functions import calendar_date, is_missing_token, parse_number, utc_day
from episcope.operators.joins import broadcast_summary
from episcope.sources.schemas import MEASURE_COLUMNS

#: Air temperatures that occur on earth, in kelvin; a temperature sent in Celsius lies below.
KELVIN_RANGE = (180.0, 335.0)
FAULTS = ("measure", "negative", "deaths", "temperature", "date", "early", "copy")


def mark_copies(rows: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Add ``repeats``: the ``record_id`` of the report that a row repeats, NULL for first reports.

    Rows are copies if all columns but ``record_id`` and ``received_at`` are equal, NULL to NULL. The
    first to arrive counts as the report, but reports in ``seen`` (same columns) come before all rows.
    Rows are counted per content before the shuffle, and only contents that occur twice are joined
    back, so a report sent a million times never gathers in one task.
    """
    content = [c for c in rows.columns if c not in ("record_id", "received_at")]
    arrivals = lambda df, new: df.select(*content, F.struct(F.lit(new).alias("new"), "received_at", "record_id").alias("_arrival"))
    every = arrivals(rows, 1) if seen is None else arrivals(rows, 1).union(arrivals(seen, 0))
    sent = every.groupBy(*content).agg(F.min("_arrival").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    first = broadcast_summary(sent.select(*[F.col(c).alias(f"_sent_{c}") for c in content], F.col("_first.record_id").alias("_first")))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_sent_{c}")) for c in content])
    repeats = F.when(F.col("_first") != F.col("record_id"), F.col("_first"))
    return rows.join(first, same, "left").select(*rows.columns, repeats.alias("repeats"))


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def report_faults(raw: DataFrame) -> DataFrame:
    """Add ``faults`` to raw reports: the names of all faults of a report, empty for a sound one.

    ``measure``: a measure is present but no number. ``negative``: a count, rainfall or leaf area
    below 0. ``deaths``: more deaths than cases. ``temperature``: outside ``KELVIN_RANGE``. ``date``: no
    such date, or none. ``early``: received before its date. ``copy``: sent before. Missing measures
    are no fault.
    """
    typed = F.struct(*[parse_number(c).alias(name) for c, name in MEASURE_COLUMNS.items()])
    rows = mark_copies(raw).withColumns({"_m": typed, "_date": calendar_date("year", "mon", "day")})
    m = lambda name: F.col(f"_m.{name}")
    found = {
        "measure": _any([~is_missing_token(c) & m(name).isNull() for c, name in MEASURE_COLUMNS.items()]),
        "negative": _any([m(name) < 0 for name in ("cases", "deaths", "rainfall_mm", "leaf_area_index")]),
        "deaths": m("deaths") > m("cases"),
        "temperature": ~m("temp_kelvin").between(*KELVIN_RANGE),
        "date": F.col("_date").isNull(),
        "early": utc_day("received_at") < F.col("_date"),
        "copy": F.col("repeats").isNotNull(),
    }
    faults = F.array_compact(F.array(*[F.when(found[name], F.lit(name)) for name in FAULTS]))
    return rows.select(*raw.columns, faults.alias("faults"))
