"""Streaming upsert of encounter rows into the current encounters table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.versions import pick_per_key
from cohortkit.sources.lake import list_loads, table_scan, table_write
from cohortkit.sources.tables import stream_path
from cohortkit.streaming.common import (file_stream, read_appended, run_until_caught_up,
                                        table_exists, write_batch)

ENCOUNTER_SCHEMA = (
    "Id string, START timestamp, STOP timestamp, PATIENT string, ORGANIZATION string, "
    "PROVIDER string, PAYER string, ENCOUNTERCLASS string, CODE string, DESCRIPTION string, "
    "BASE_ENCOUNTER_COST double, TOTAL_CLAIM_COST double, PAYER_COVERAGE double, "
    "REASONCODE string, REASONDESCRIPTION string, ingested_at timestamp")
CURRENT_ORDER = ("ingested_at", "total_claim_cost", "payer_coverage")
CHANGE_SCHEMA = ("encounter_id string, ingested_at timestamp, total_claim_cost double, "
                 "payer_coverage double, start_ts timestamp, stop_ts timestamp, patient_id string, "
                 "encounter_class string, batch_id bigint")
CURRENT_COLUMNS = ("encounter_id", "start_ts", "stop_ts", "patient_id", "encounter_class",
                   "total_claim_cost", "ingested_at")


def upsert_encounters(spark: SparkSession, landing: str, lake: str, checkpoint: str,
                      name_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep a current encounters table upserted by encounter id.

    A row replaces the stored one when its ingested_at is greater, or equal
    with a greater claim cost, then greater coverage.  Each micro-batch only
    appends its per-id winners to a changes table (work proportional to the
    batch, replay-safe per ``batch_id``); once the stream has caught up, the
    changes newer than the last compacted table are merged into it and the
    result is published as a new load.  Merging is a pick by the same order,
    so replaying a batch or compacting twice yields the same table.  Rows
    without an id go to a quarantine table.
    """
    changes = f"{lake}/encounters_stream_changes"
    current = f"{lake}/encounters_stream_current"
    quarantine = f"{lake}/encounters_stream_quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("Id").isNull()), quarantine, batch_id)
        incoming = batch.where(F.col("Id").isNotNull()).select(
            F.col("Id").alias("encounter_id"), F.col("START").alias("start_ts"),
            F.col("STOP").alias("stop_ts"), F.col("PATIENT").alias("patient_id"),
            F.col("ENCOUNTERCLASS").alias("encounter_class"),
            F.col("TOTAL_CLAIM_COST").alias("total_claim_cost"),
            F.col("PAYER_COVERAGE").alias("payer_coverage"), "ingested_at")
        write_batch(pick_per_key(incoming, ["encounter_id"], CURRENT_ORDER, greatest=True),
                    changes, batch_id)

    stream = file_stream(spark, landing, "parquet", ENCOUNTER_SCHEMA, name_glob, max_files)
    run_until_caught_up(stream, apply, checkpoint)
    compact(spark, changes, current)
    if not list_loads(spark, current):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(
            CURRENT_COLUMNS, ("string", "timestamp", "timestamp", "string", "string", "double",
                              "timestamp"))))
    return table_scan(spark, current).select(*CURRENT_COLUMNS)


def compact(spark: SparkSession, changes: str, current: str) -> None:
    """Merge change batches newer than the current table into a new load."""
    if not table_exists(spark, changes):
        return
    base = table_scan(spark, current) if list_loads(spark, current) else None
    merged_through = base.agg(F.max("merged_through")).first()[0] if base is not None else None
    delta = read_appended(spark, changes, CHANGE_SCHEMA)
    if merged_through is not None:
        delta = delta.where(F.col("batch_id") > merged_through)
    newest = delta.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return
    rows = delta.drop("batch_id")
    if base is not None:
        rows = base.drop("merged_through").unionByName(rows)
    merged = pick_per_key(rows, ["encounter_id"], CURRENT_ORDER, greatest=True)
    table_write(merged.withColumn("merged_through", F.lit(newest).cast("long")), current)


def encounter_stream_upsert(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Upsert ``encounter_extract`` from the data-set folder as a stream."""
    from cohortkit.session import fresh_lake
    lake = lake or fresh_lake(spark)
    return upsert_encounters(spark, stream_path(root, "encounter_extract"), lake,
                             f"{lake}/_checkpoints/encounters")
