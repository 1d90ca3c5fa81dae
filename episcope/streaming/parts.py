"""Tables that streams update part by part, where a part is one month of report dates.

A batch writes only the months it touches, into a version folder of its own, and then notes in the
log which parts that version holds. Readers take what the log names, so a batch shows up as a whole
or not at all, and a batch that is repeated after a failure replaces its first try. Nothing is
deleted: older versions stay until the storage's retention removes them.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.functions import calendar_date
from episcope.sources.storage import new_version_path, work_folder

_LOG = "batch bigint, version string, part int"


class Part(NamedTuple):
    batch: int
    version: str
    part: int


def month_part() -> Column:
    """Months since year 0 of a report's ``year`` and ``mon``; 0 for all without a calendar month."""
    dated = calendar_date("year", "mon", F.lit(1)).isNotNull()
    return F.when(dated, F.col("year") * 12 + F.col("mon")).otherwise(0)


def arrived(spark: SparkSession, batch: DataFrame) -> tuple[DataFrame, list[int]]:
    """A stream's batch with its ``part``, written once and read in session ``spark``; and its parts.

    Streams switch adaptive execution off in their own session; the caller's has it. The list has at
    most one entry per calendar month.
    """
    path = work_folder(spark, "arrivals")
    rows = batch.withColumn("part", month_part())
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    return rows, [r.part for r in rows.select("part").distinct().collect()]


def log(spark: SparkSession, folder: str) -> list[Part]:
    """What each batch wrote: one small entry per batch and month."""
    try:
        noted = spark.read.schema(_LOG).option("recursiveFileLookup", "true").parquet(f"{folder}/log")
        return [Part(*r) for r in noted.collect()]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def newest(entries: list[Part], by: str) -> list[Part]:
    """The entries of the newest version per ``part`` or per ``batch``."""
    last: dict[int, str] = {}
    for e in entries:
        last[getattr(e, by)] = max(e.version, last.get(getattr(e, by), ""))
    return [e for e in entries if e.version == last[getattr(e, by)]]


def write_parts(spark: SparkSession, folder: str, batch: int, parts: list[int], tables: dict[str, DataFrame]) -> None:
    """Write a batch's rows of each table by their ``part``; they show up together, once noted."""
    version = new_version_path(folder).rpartition("version=")[2]
    for name, rows in tables.items():
        rows.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(f"{folder}/{name}/version={version}")
    noted = spark.createDataFrame([(batch, version, p) for p in parts], _LOG)
    noted.coalesce(1).write.parquet(f"{folder}/log/{version}")


def read_parts(spark: SparkSession, folder: str, name: str, schema: str, entries: list[Part]) -> DataFrame:
    """Rows of a table in the given entries; only their files are read."""
    parts = defaultdict(list)
    for e in entries:
        parts[e.version].append(e.part)
    if not parts:
        return spark.createDataFrame([], f"{schema}, part int")
    base = f"{folder}/{name}"
    reader = spark.read.schema(f"{schema}, version string, part int").option("basePath", base)
    wanted = [(F.col("version") == v) & F.col("part").isin(p) for v, p in parts.items()]
    return reader.parquet(*[f"{base}/version={v}" for v in parts]).where(reduce(lambda a, b: a | b, wanted)).drop("version")
