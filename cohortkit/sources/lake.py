"""Lake tables with all-or-nothing full replace.

A plain Parquet ``overwrite`` deletes the old files before the new ones are
complete, so a failed load loses the table.  Here every load goes to a new
folder ``load-<time>-<id>`` below the table location; Spark writes a
``_SUCCESS`` marker when the job commits, and readers take the newest folder
that has one.  No absolute path is stored, so a moved table still reads.
``format="iceberg"`` or ``"delta"`` hands the write to that connector's
``createOrReplace`` when it is installed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

LOAD_PREFIX = "load-"
CONNECTOR_FORMATS = ("iceberg", "delta")


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_loads(spark: SparkSession, location: str) -> list[str]:
    """Committed load folders of a table, oldest first."""
    fs, path = _fs(spark, location)
    if not fs.exists(path):
        return []
    loads = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(LOAD_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                loads.append(name)
    return sorted(loads)


def table_write(df: DataFrame, location: str, format: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as the new full content of the table at ``location``.

    Returns the folder of the load.  With a table connector, ``location`` is
    the table name and the connector's atomic replace is used instead.
    """
    if format in CONNECTOR_FORMATS:
        df.writeTo(location).using(format).createOrReplace()
        return location
    target = f"{location.rstrip('/')}/{LOAD_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.format(format).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def table_scan(spark: SparkSession, location: str, format: str = "parquet") -> DataFrame:
    """Read the latest complete load of the table at ``location``."""
    if format in CONNECTOR_FORMATS:
        return spark.read.table(location)
    loads = list_loads(spark, location)
    if not loads:
        raise FileNotFoundError(f"no committed load in table {location}")
    return spark.read.format(format).load(f"{location.rstrip('/')}/{loads[-1]}")


def table_replace(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Create or replace a catalog working table; a rerun never adds rows.

    With ``path`` the table's files live there (an external table), so a new
    session with an empty catalog can replace it again.
    """
    writer = df.write.mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def model_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a transformation as a named relation for later SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
