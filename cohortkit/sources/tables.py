"""Source tables of a data set: one Parquet table per name below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("patient_extract", "fhir_bundles", "encounter_extract",
                 "observation_stream", "organizations", "payers")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path of a source table for a file stream.  Being a pattern, it takes a table stored as one
    file as well as a folder of part files; a plain path only takes folders."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` from the data-set folder ``root``.

    Plain Parquet reads keep predicate pushdown and column pruning, so jobs
    select and filter right after this call.
    """
    return spark.read.parquet(table_path(root, name))
