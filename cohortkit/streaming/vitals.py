"""Event-time windows over vital-sign readings.

Readings come from the exactly-once observations table (see
``cohortkit.streaming.observations``).  Each is assigned to its event-time window(s); one
that arrived more than the allowed lateness after its window closed is dropped.

A window is final once the newest arrival is past its end by that lateness, because later
readings would be dropped anyway.  Final windows are appended to the window table once; the rest
are computed from the readings that reach into them.  Event times don't decide this, so a reading
dated in the future closes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortkit.functions.numbers import clean_number
from cohortkit.sources.tables import stream_path
from cohortkit.streaming.common import read_appended, write_batch
from cohortkit.streaming.observations import INGESTED_SCHEMA, ingest_observations

LATENESS = "2 hours"


def _windowed(readings: DataFrame, size: str, slide: str | None, by: list[str],
              aggregates: list) -> DataFrame:
    w = F.window("DATE", size, slide) if slide else F.window("DATE", size)
    kept = (readings.withColumn("value", clean_number("VALUE")).where(F.col("value").isNotNull())
            .withColumn("w", w)
            .where(F.col("arrived_at") <= F.col("w.end") + F.expr(f"INTERVAL {LATENESS}")))
    return kept.groupBy(*by, "w").agg(*aggregates)


def _finish(df: DataFrame, by: list[str], metrics: list[str]) -> DataFrame:
    return df.select(*by, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     *metrics)


def window_table(spark: SparkSession, observations: str, out: str, size: str, slide: str | None,
                 where, by: list[str], aggregates: list, metrics: list[str]) -> DataFrame:
    """Append the windows that became final since the last run; return all final and open ones."""
    readings = read_appended(spark, observations, INGESTED_SCHEMA)
    windows = _finish(_windowed(readings.where(where), size, slide, by, aggregates), by, metrics)
    table = StructType([*windows.schema.fields, StructField("batch_id", LongType())])
    # The second up to which windows are final numbers the batch that holds them.
    final = readings.agg(F.unix_seconds(F.max("arrived_at") - F.expr(f"INTERVAL {LATENESS}"))).first()[0]
    if final is None:
        return windows
    done = read_appended(spark, out, table).agg(F.max("batch_id")).first()[0]
    end = F.unix_seconds("window_end")
    if done is None or final > done:
        fresh = windows.where(end <= final)
        write_batch(fresh if done is None else fresh.where(end > done), out, final)
    return (read_appended(spark, out, table).select(*windows.columns)
            .unionByName(windows.where(end > max(final, done or final))))


def hourly_vital_windows(spark: SparkSession, landing: str, lake: str,
                         name_glob: str | None = None) -> DataFrame:
    """Hourly tumbling windows of numeric vital signs per patient and code."""
    ingest_observations(spark, landing, lake, f"{lake}/_checkpoints/observations", name_glob)
    return window_table(
        spark, f"{lake}/observations", f"{lake}/vitals_hourly",
        "1 hour", None, F.col("CATEGORY") == "vital-signs", ["PATIENT", "CODE"],
        [F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
         F.max("value").alias("max_value"), F.avg("value").alias("avg_value")],
        ["n", "min_value", "max_value", "avg_value"])


def sliding_heart_rate_windows(spark: SparkSession, landing: str, lake: str,
                               name_glob: str | None = None) -> DataFrame:
    """One-hour heart-rate windows every fifteen minutes per patient."""
    ingest_observations(spark, landing, lake, f"{lake}/_checkpoints/observations", name_glob)
    return window_table(
        spark, f"{lake}/observations", f"{lake}/vitals_sliding",
        "60 minutes", "15 minutes", F.col("CODE") == "VS-001", ["PATIENT"],
        [F.count(F.lit(1)).alias("n"), F.avg("value").alias("avg_value")], ["n", "avg_value"])


def vitals_hourly_windows(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Hourly vital windows over ``observation_stream`` of the data-set folder."""
    from cohortkit.session import fresh_lake
    return hourly_vital_windows(spark, stream_path(root, "observation_stream"), lake or fresh_lake(spark))


def vitals_sliding_windows(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Sliding heart-rate windows over ``observation_stream`` of the data-set folder."""
    from cohortkit.session import fresh_lake
    return sliding_heart_rate_windows(spark, stream_path(root, "observation_stream"), lake or fresh_lake(spark))
