"""Typing of raw reports, and the processed-table sink and source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episcope.functions import calendar_date, clean_text, is_missing_token, parse_number
from episcope.sources.schemas import MEASURE_COLUMNS, PROCESSED_REPORTS, TYPED_REPORTS

# Raw text column -> typed text column.
TEXT_COLUMNS = {
    "week_of_outbreak": "week_label",
    "state_ut": "state",
    "district": "district",
    "Disease": "disease",
}

# Options that make CSV a faithful round trip: no trimming, NULL as an empty field and an
# empty string as a quoted one, quotes escaped by doubling, records free to span lines.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}


def type_reports(raw: DataFrame) -> DataFrame:
    """One typed row per raw row: missing-value tokens to NULL, measures parsed, date assembled.

    Text keeps its exact spelling (case and inner spaces); only blanks and tokens such as NA
    become NULL. Measures become doubles only when the text is a plain decimal number.
    """
    cols = {typed: clean_text(raw_name) for raw_name, typed in TEXT_COLUMNS.items()}
    cols.update({typed: parse_number(raw_name) for raw_name, typed in MEASURE_COLUMNS.items()})
    cols["latitude"] = F.col("Latitude")
    cols["longitude"] = F.col("Longitude")
    cols["date"] = calendar_date("year", "mon", "day")
    out = raw.withColumns(cols)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TYPED_REPORTS.fields])


def parse_failures(raw: DataFrame) -> DataFrame:
    """Per measure, how many values were present but failed to parse, in one pass."""
    aggs = [
        F.count_if(~is_missing_token(raw_name) & parse_number(raw_name).isNull()).alias(typed)
        for raw_name, typed in MEASURE_COLUMNS.items()
    ]
    wide = raw.agg(*aggs)
    return wide.unpivot([], list(MEASURE_COLUMNS.values()), "measure", "failed")


def write_processed(df: DataFrame, table_dir: str, fmt: str = "parquet") -> str:
    """Publish the processed table as a new version, sorted by series and report date.

    The global sort is a range shuffle at the sink only; upstream operators never sort.
    Returns the version folder written.
    """
    from episcope.sources.storage import publish

    ordered = df.orderBy(
        *[F.col(c).asc_nulls_last() for c in ("district", "disease", "year", "mon", "day")],
        F.col("record_id"),
    )
    options = CSV_OPTIONS if fmt == "csv" else {}
    return publish(ordered, table_dir, fmt=fmt, **options)


def read_processed(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType = PROCESSED_REPORTS
) -> DataFrame:
    """Read a processed table back with declared types, binding columns by name.

    Parquet binds by name natively. CSV is read as text with its header, so the column order in
    the files does not matter, and every declared column is then cast to its type.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    reader = spark.read
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    text = reader.csv(path)
    return text.select(
        *[
            (F.col(f"`{f.name}`") if f.dataType == T.StringType() else F.col(f"`{f.name}`").cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )
