"""Streaming flattening of FHIR bundles into per-type lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from cohortkit.functions.json import parsed_json
from cohortkit.operators import fhir
from cohortkit.operators.parallel import spread_for_cpu
from cohortkit.sources.tables import stream_path
from cohortkit.streaming.common import file_stream, read_appended, run_until_caught_up, write_batch

BUNDLE_SCHEMA = "bundle_id bigint, raw_json_data string, source_file string, received_at timestamp"
RESOURCE_SCHEMA = ("bundle_id bigint, entry_index int, resource_id string, received_at timestamp, "
                   "resource_json string, batch_id bigint")


def flatten_bundles(spark: SparkSession, landing: str, lake: str, checkpoint: str,
                    name_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Append every typed entry of each arriving bundle to the table of its
    resource type, keeping the resource as JSON text.  Each type's table is
    its own folder ``fhir_resources/resource_type=<type>`` (case-sensitive),
    appended one ``batch_id`` folder per micro-batch.  Unparsable bundles are
    recorded in ``fhir_stream_quarantine``."""
    resources = f"{lake}/fhir_resources"
    quarantine = f"{lake}/fhir_stream_quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = spread_for_cpu(batch).withColumn("doc", parsed_json(batch, "raw_json_data"))
        write_batch(parsed.where(F.col("doc").isNull()).select("bundle_id", "source_file",
                                                                  "received_at"),
                    quarantine, batch_id)
        entries = fhir.explode_entries(parsed.where(F.col("doc").isNotNull()),
                                       keep=("bundle_id", "received_at"))
        typed = entries.where(F.col("resource_type").isNotNull()).select(
            "bundle_id", "entry_index", "resource_id", "received_at",
            F.to_json("resource").alias("resource_json"), "resource_type")
        typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            types = [r[0] for r in typed.select("resource_type").distinct().collect()]
            for resource_type in types:
                write_batch(typed.where(F.col("resource_type") == resource_type).drop("resource_type"),
                            type_table(resources, resource_type), batch_id)
        finally:
            typed.unpersist()

    stream = file_stream(spark, landing, "parquet", BUNDLE_SCHEMA, name_glob, max_files)
    run_until_caught_up(stream, apply, checkpoint)
    return read_appended(spark, resources, RESOURCE_SCHEMA + ", resource_type string").select(
        "bundle_id", "entry_index", "resource_type", "resource_id", "received_at")


def type_table(resources: str, resource_type: str) -> str:
    """Folder of the table for one resource type.  The name is %-encoded, so
    any type name makes a valid, case-preserving folder; Spark decodes it
    back when the folder is read as a ``resource_type`` partition."""
    from urllib.parse import quote
    return f"{resources}/resource_type={quote(resource_type, safe='')}"


def fhir_bundle_stream_flatten(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Flatten ``fhir_bundles`` from the data-set folder as a stream."""
    from cohortkit.session import fresh_lake
    lake = lake or fresh_lake(spark)
    return flatten_bundles(spark, stream_path(root, "fhir_bundles"), lake, f"{lake}/_checkpoints/bundles")
