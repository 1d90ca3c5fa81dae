"""Case totals of recent months, corrected for reports that are still on their way.

How late earlier months' reports came in tells how much a young month will still grow (the chain
ladder method). Reports are added up per month and delay first; everything after works on that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.operators.joins import attach_constants
from episcope.sources.storage import stored


def first_reports(raw: DataFrame) -> DataFrame:
    """``raw`` with only the first to arrive of rows equal in all but ingest id and arrival time."""
    content = [c for c in raw.columns if c not in ("record_id", "received_at")]
    first = F.min(F.struct("received_at", "record_id")).alias("_first")
    return raw.groupBy(*content).agg(first).select(*content, "_first.*").select(*raw.columns)


def completed_months(reports: DataFrame) -> DataFrame:
    """``year_month, reported_cases, estimated_cases, final_cases`` per month before the latest one.

    ``reports`` (``date, received_at, cases``, none NULL) dated and received (UTC) before the latest
    date's month are known. Growth d is how much older months grew by reports that came in d month
    ends late; a month is multiplied by every growth that it is too young to have seen.
    """
    month = lambda day: F.year(day) * 12 + F.month(day)
    arrival = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    rows = reports.select(month("date").alias("month"), month(arrival).alias("arrived"), "cases")
    cells = stored(rows.groupBy("month", "arrived").agg(F.sum("cases").alias("cases")), "delays")
    cells = attach_constants(cells, cells.agg(F.max("month").alias("now"))).where("month < now")
    cells = cells.withColumns({"age": F.expr("now - 1 - month"), "delay": F.expr("greatest(0, arrived - month)"), "known": F.expr("arrived < now")})

    known = cells.where("known")
    steps = known.where("delay <= age and age > 0").select("delay", "cases", F.explode(F.expr("sequence(greatest(1, delay), age)")).alias("d"))
    growth = steps.groupBy("d").agg(F.sum("cases").alias("upto"), F.sum(F.when(F.col("delay") < F.col("d"), F.col("cases"))).alias("before"))
    growth = growth.select("d", F.when(F.col("before") != 0, F.col("upto") / F.col("before")).otherwise(1.0).alias("growth"))
    # One entry per month of delay. Delays longer than any known one have nothing to grow by.
    growth = growth.agg(F.collect_list(F.struct("d", "growth")).alias("growths"))
    months = cells.groupBy("month", "age").agg(
        F.count_if("known").alias("n"), F.sum(F.when(F.col("known"), F.col("cases"))).alias("reported_cases"), F.sum("cases").alias("final_cases")
    )
    still = F.filter("growths", lambda g: g["d"] > F.col("age"))
    factor = F.aggregate(F.array_sort(still), F.lit(1.0), lambda product, g: product * g["growth"])
    return (
        attach_constants(months.where("n > 0"), growth)
        .select(
            F.expr("make_date((month - 1) div 12, (month - 1) % 12 + 1, 1)").alias("year_month"),
            "reported_cases",
            (F.col("reported_cases") * factor).alias("estimated_cases"),
            "final_cases",
        )
        .orderBy("year_month")
    )
