"""Climate readings aligned with reports in place and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episcope.functions import normalise_key, utc_day


def align_humidity(reports: DataFrame, readings: DataFrame, days: int = 28) -> DataFrame:
    """Add ``reading_id, measured_at, humidity_pct`` of the last reading in a report's district.

    A reading fits from the day it was taken (UTC) for ``days`` days; of readings at the same time, the
    one with the largest id counts. Readings without a humidity from 0 to 100 never fit. Without a
    fitting reading, or without date or district, all three are NULL.

    Readings are reduced to one per district and day, and each is laid out over the days for which
    it is the last one. Reports then join on equal district and day: a district with many reports is
    spread over its days, and no report is compared with more than one reading.
    """
    valid = readings.where("humidity_pct between 0 and 100 and district is not null")
    last = F.max(F.struct("measured_at", "reading_id", "humidity_pct")).alias("_reading")
    daily = valid.groupBy(normalise_key("district").alias("_place"), utc_day("measured_at").alias("_from")).agg(last)
    following = F.lead("_from").over(Window.partitionBy("_place").orderBy("_from"))
    until = F.least(F.date_add("_from", days - 1), F.date_sub(following, 1))
    covered = daily.withColumn("_until", until).select("_place", "_reading", F.explode(F.sequence("_from", "_until")).alias("_day"))
    placed = reports.withColumn("_key", normalise_key("district"))
    joined = placed.join(covered, (F.col("_key") == F.col("_place")) & (F.col("date") == F.col("_day")), "left")
    return joined.select(*reports.columns, "_reading.reading_id", "_reading.measured_at", "_reading.humidity_pct")
