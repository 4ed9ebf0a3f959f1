"""One ordered history per patient from all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import fhir
from cohortkit.operators.ranking import position_per_key
from cohortkit.operators.versions import latest_encounters, pick_per_key, reading_versions
from cohortkit.session import stored
from cohortkit.sources.tables import read_table


def _latest_conditions(bundles: DataFrame) -> DataFrame:
    """Condition resources, of each id the one received last (in a bundle: the first)."""
    entries = fhir.filter_resource_type(fhir.bundle_entries(bundles, keep=("bundle_id", "received_at")), "Condition")
    rows = (entries.select("received_at", "bundle_id", (-F.col("entry_index")).alias("back"), *fhir.condition_fields())
            .where("condition_id is not null")
            .select("condition_id", "received_at", "bundle_id", "back", "patient_id", "onset", "code"))
    return pick_per_key(rows, ["condition_id"], ["received_at", "bundle_id", "back"])


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Encounters, conditions and observation messages of each patient, numbered in order of time.

    Events without a patient or a time are left out."""
    encounters = latest_encounters(read_table(spark, root, "encounter_extract"), columns=["PATIENT", "START", "CODE"])
    readings = reading_versions(read_table(spark, root, "observation_stream"), "CODE", "DATE", "PATIENT")

    def events(df: DataFrame, kind: str, id_col: str, patient: str, time: str, code: str, value: str = "null") -> DataFrame:
        return df.selectExpr(f"{patient} as patient_id", f"{time} as event_time", f"'{kind}' as event_type",
                             f"cast({id_col} as string) as event_id", f"{code} as code", f"cast({value} as string) as value")

    both = (events(encounters, "encounter", "Id", "PATIENT", "START", "CODE")
            .union(events(readings, "observation", "message_id", "PATIENT", "DATE", "CODE", "VALUE"))
            .union(events(_latest_conditions(read_table(spark, root, "fhir_bundles")), "condition",
                          "condition_id", "patient_id", "onset", "code"))
            .where("patient_id is not null and event_time is not null"))
    # Bundles are parsed once, not again to count the events of each month.
    ordered = position_per_key(stored(both, "events"), "patient_id", ["event_time", "event_type", "event_id"],
                               chunk_ts="event_time", out="event_no")
    return ordered.select("patient_id", "event_no", "event_time", "event_type", "event_id", "code", "value")
