"""Readers for the input tables of a data folder, with declared schemas bound by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.operators.joins import broadcast_summary
from episcope.sources.schemas import RAW_REPORTS, TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; Parquet binds columns by name."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_raw_reports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw reports from Parquet or a headered CSV, binding every column by its name.

    A CSV schema given to Spark binds by position, so CSV files are read as text with their
    header, and each declared column is then picked by name and cast. Columns the file lacks
    come back NULL, extra columns are ignored. Files without ``record_id`` get one assigned at
    the scan, which keeps ids unique without a shuffle.
    """
    if fmt == "parquet":
        return spark.read.schema(RAW_REPORTS).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported report format: {fmt}")
    text = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    present = set(text.columns)
    cols = []
    for field in RAW_REPORTS.fields:
        if field.name in present:
            c = F.col(f"`{field.name}`")
            if field.dataType.simpleString() != "string":
                c = c.try_cast(field.dataType)
        elif field.name == "record_id":
            c = F.monotonically_increasing_id()
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return text.select(*cols)


def read_field_files(spark: SparkSession, path: str, line_sep: str = "\n", most_columns: int = 100) -> DataFrame:
    """Read raw reports from a folder of CSV files, binding columns by each file's own header.

    Files may order their columns differently, lack some or have extra ones. A header is the row
    that names the ingest id and the case count. Quoted text may hold line breaks, quotes and white
    space, and comes back unchanged; files with a line end of their own need ``line_sep``. A file
    without a header, or with more than ``most_columns`` columns, is an error that names the file.
    """
    names = [f"c{i}" for i in range(most_columns + 1)]
    # A row shorter than the schema counts as faulty, which takes far longer than reading it. Rows are filled
    # up instead where only some columns are read, so there is one more that is never read.
    reader = spark.read.schema(", ".join(f"{n} string" for n in [*names, "unread"]))
    reader = reader.options(columnPruning=True, multiLine=True, escape='"', lineSep=line_sep, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    rows = reader.csv(path).select(F.array(*names).alias("row"), F.col("_metadata.file_path").alias("file"))
    is_header = F.array_contains("row", "record_id") & F.array_contains("row", "Cases")
    headers = rows.where(is_header).select("file", F.col("row").alias("header")).distinct()
    places = F.array(*[(F.array_position("header", f.name) - 1).cast("int") for f in RAW_REPORTS.fields])
    headers = headers.withColumn("places", places)
    rows = rows.where(~F.coalesce(is_header, F.lit(False))).join(broadcast_summary(headers), "file", "left")
    fail = lambda why: F.raise_error(F.concat(F.lit(f"{why}: "), "file")).cast("boolean")
    too_wide = F.get("row", F.lit(most_columns)).isNotNull() | F.get("header", F.lit(most_columns)).isNotNull()
    rows = rows.where(
        F.when(F.col("header").isNull(), fail("no header with record_id and Cases"))
        .when(too_wide, fail(f"more than {most_columns} columns"))
        .otherwise(True)
    )
    cell = lambda i: F.get("row", F.get("places", F.lit(i)))
    return rows.select(*[cell(i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(RAW_REPORTS.fields)])
