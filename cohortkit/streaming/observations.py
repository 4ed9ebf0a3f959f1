"""Exactly-once ingest of the observation message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.versions import first_copies
from cohortkit.sources.tables import stream_path
from cohortkit.functions.dates import utc_date
from cohortkit.streaming.common import file_stream, read_appended, run_until_caught_up, write_batch

OBSERVATION_SCHEMA = ("message_id bigint, DATE timestamp, PATIENT string, ENCOUNTER string, "
                      "CATEGORY string, CODE string, DESCRIPTION string, VALUE string, "
                      "UNITS string, TYPE string, arrived_at timestamp")
# Schema of the observations lake table: the message plus its partitions.
INGESTED_SCHEMA = OBSERVATION_SCHEMA + ", arrival_month string, batch_id bigint"
OBSERVATION_COLUMNS = ("message_id", "DATE", "PATIENT", "ENCOUNTER", "CATEGORY", "CODE",
                       "DESCRIPTION", "VALUE", "UNITS", "TYPE", "arrived_at")


def ingest_observations(spark: SparkSession, landing: str, lake: str, checkpoint: str,
                        name_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Append each message once to the observations lake table.

    Within a batch the first copy of each message_id is kept (least
    arrived_at, then smallest VALUE, NULL first); ids already written by
    earlier batches are dropped with an anti join, so redeliveries arriving
    in later batches never duplicate a message.  Only the id column of
    earlier batches is read.

    The table is partitioned by arrival month (``yyyy-MM``).  Every earlier id is
    checked, which is exact whatever the delay between copies.
    """
    table = f"{lake}/observations"

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = first_copies(batch.select(*OBSERVATION_COLUMNS)).withColumn(
            "arrival_month", F.date_format(utc_date("arrived_at"), "yyyy-MM"))
        seen = read_appended(spark, table, INGESTED_SCHEMA, before_batch=batch_id)
        write_batch(fresh.join(seen.select("message_id"), "message_id", "left_anti"), table,
                    batch_id, partition_by=["arrival_month"])

    stream = file_stream(spark, landing, "parquet", OBSERVATION_SCHEMA, name_glob, max_files)
    run_until_caught_up(stream, apply, checkpoint)
    return read_appended(spark, table, INGESTED_SCHEMA).select(*OBSERVATION_COLUMNS)


def observation_stream_ingest(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Ingest ``observation_stream`` from the data-set folder as a stream."""
    from cohortkit.session import fresh_lake
    lake = lake or fresh_lake(spark)
    return ingest_observations(spark, stream_path(root, "observation_stream"), lake,
                               f"{lake}/_checkpoints/observations")
