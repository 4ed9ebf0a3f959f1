"""FHIR bundle files: one JSON document per row in ``raw_json_data``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bundle_scan(spark: SparkSession, path: str | list[str], json_lines: bool = False) -> DataFrame:
    """Load bundle documents as text, one row per document.

    ``json_lines=False`` reads each file whole (a bundle file may be indented
    over many lines); ``json_lines=True`` reads one bundle per line, which
    splits large files across tasks.
    """
    df = spark.read.text(path, wholetext=not json_lines)
    if json_lines:
        df = df.where(F.trim("value") != "")
    return df.select(F.col("value").alias("raw_json_data"),
                     F.col("_metadata.file_path").alias("source_file"))
