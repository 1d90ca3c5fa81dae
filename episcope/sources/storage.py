"""Where jobs keep their outputs, and how a new output replaces an older one.

Outputs live under the folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. A job never deletes anything: each write goes to a fresh ``version=<id>`` folder of
the table, and readers take the newest complete version. Publishing is therefore atomic for
readers, a failed write leaves the previous version in place, and earlier versions stay
available until the storage's own retention policy removes them.

A version counts once its marker lies in the table's ``complete`` folder, which is written last.
A job that dies halfway leaves no marker, and finding the newest version lists markers only.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_VERSION = re.compile(r"/version=([0-9]{20}-[0-9a-f]{8})(/|$)")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder from ``spark.checkpoint.dir``; fails if the session has none."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder for one input data folder, so outputs of different inputs never mix."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "episcope", tag, *parts])


def work_folder(spark: SparkSession, what: str) -> str:
    """A fresh folder path for a job's intermediate files."""
    return f"{shared_dir(spark)}/episcope/work/{what}-{uuid.uuid4().hex}"


def stored(df: DataFrame, what: str, schema: T.StructType | None = None) -> DataFrame:
    """Write an intermediate table once and return a DataFrame that reads what was written.

    Later steps neither compute it again nor depend on the executors that did. Shuffle files of
    the writing job are dropped when it ends: nothing reads them again. With ``schema``, the columns
    are read as these types, which must be stored in the same way.
    """
    spark = df.sparkSession
    path = work_folder(spark, what)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(schema or df.schema).parquet(path)


def new_version_path(table_dir: str) -> str:
    """A fresh, time-ordered version folder of a table."""
    return f"{table_dir.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the new version of a table and return the version folder."""
    path = new_version_path(table_dir)
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    mark_complete(df.sparkSession, path)
    return path


def mark_complete(spark: SparkSession, path: str) -> None:
    """Declare a version folder complete; readers ignore it before."""
    table_dir, _, version = path.rpartition("/")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.text(f"{table_dir}/complete/{version}")


def input_stamp(spark: SparkSession, path: str) -> str:
    """Changes whenever files of ``path`` are added, replaced or removed; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    marks = files.select(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)").alias("m"))
    return str(marks.agg(F.sum("m")).first()[0] or 0)


def latest_version(spark: SparkSession, table_dir: str) -> str:
    """Folder of the newest version of a table (data tables and saved models alike).

    The file listing comes from Spark's file index, so it works on any Hadoop file system and
    reads no data.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(f"{table_dir.rstrip('/')}/complete")
            .inputFiles()
        )
    except AnalysisException as missing:
        raise FileNotFoundError(f"no published version under {table_dir}") from missing
    versions = sorted({m.group(1) for f in files if (m := _VERSION.search(f))})
    if not versions:
        raise FileNotFoundError(f"no published version under {table_dir}")
    return f"{table_dir.rstrip('/')}/version={versions[-1]}"
