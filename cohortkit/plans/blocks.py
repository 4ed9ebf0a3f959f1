"""The building blocks as runnable jobs over a data-set folder.

Each job applies one source, transform, function, report or check to the
source tables, so every block can be run and inspected on its own:
patient blocks on the latest delivery's rows, FHIR blocks on the bundles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import age_years as age_years_expr
from cohortkit.functions.dates import cast_date as cast_date_expr
from cohortkit.functions.json import json_element as json_element_expr
from cohortkit.functions.json import json_subdoc as json_subdoc_expr
from cohortkit.functions.json import json_text as json_text_expr
from cohortkit.functions.text import concat_name as concat_name_expr
from cohortkit.operators import checks, fhir, report
from cohortkit.operators.patients import (latest_delivery, loaded_patients,
                                          patients_from_csv as patients_from_csv_rows,
                                          project_rename as project_rename_df,
                                          split_bad_birth_dates, with_age)
from cohortkit.session import fresh_lake
from cohortkit.sources import lake
from cohortkit.sources.tables import read_table

PATIENT_RENAMES = {"Id": "patient_id", "BIRTHDATE": "birth_date_text", "FIRST": "first_name",
                   "LAST": "last_name", "GENDER": "GENDER", "RACE": "RACE"}


def _latest_rows(spark: SparkSession, root: str) -> DataFrame:
    return latest_delivery(read_table(spark, root, "patient_extract"))


def _patients(spark: SparkSession, root: str) -> DataFrame:
    return loaded_patients(read_table(spark, root, "patient_extract"))


def _bundles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fhir_bundles")


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivery's patient columns, kept, ordered and renamed."""
    return project_rename_df(_latest_rows(spark, root), PATIENT_RENAMES)


def patients_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """The ingest transform over the latest delivery's rows whose birth date
    is valid or missing (malformed ones are set aside, not loaded)."""
    good, _ = split_bad_birth_dates(_latest_rows(spark, root))
    return patients_from_csv_rows(good)


def cast_date(spark: SparkSession, root: str) -> DataFrame:
    """Birth-date text of every delivered row and its DATE (NULL when the
    text is not a valid date; the strict form fails instead)."""
    rows = read_table(spark, root, "patient_extract")
    return rows.select("Id", "BIRTHDATE", cast_date_expr("BIRTHDATE", strict=False).alias("birth_date"))


def concat_name(spark: SparkSession, root: str) -> DataFrame:
    """Full names of the latest delivery's rows (NULL if a part is NULL)."""
    return _latest_rows(spark, root).select("Id", "FIRST", "LAST",
                                            concat_name_expr("FIRST", "LAST").alias("full_name"))


def age_years(spark: SparkSession, root: str) -> DataFrame:
    """Loaded patients with their age in calendar years against 2024."""
    return _patients(spark, root).select("patient_id", "birth_date",
                                         age_years_expr("birth_date", 2024).alias("age"))


def total_patients(spark: SparkSession, root: str) -> DataFrame:
    return report.total_patients(_patients(spark, root))


def average_age(spark: SparkSession, root: str) -> DataFrame:
    return report.average_age(_patients(spark, root))


def gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    return report.gender_distribution(_patients(spark, root))


def age_histogram(spark: SparkSession, root: str) -> DataFrame:
    return report.age_histogram(with_age(_patients(spark, root)))


def preview(spark: SparkSession, root: str) -> DataFrame:
    return report.preview(with_age(_patients(spark, root)), 100,
                          ["patient_id", "birth_date", "full_name", "GENDER", "RACE"])


def table_write(spark: SparkSession, root: str) -> DataFrame:
    """Publish the loaded patients as a new load of the lake table and
    return the rows of exactly that load."""
    location = f"{fresh_lake(spark)}/blocks/patients"
    return spark.read.parquet(lake.table_write(_patients(spark, root), location))


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Publish the loaded patients, then read the latest complete load."""
    location = f"{fresh_lake(spark)}/blocks/patients"
    lake.table_write(_patients(spark, root), location)
    return lake.table_scan(spark, location)


def table_replace(spark: SparkSession, root: str) -> DataFrame:
    """Create or replace the working table ``raw_patients``."""
    return lake.table_replace(_patients(spark, root), "raw_patients",
                              path=f"{fresh_lake(spark)}/blocks/raw_patients")


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return fhir.bundle_entries(_bundles(spark, root))


def json_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each bundle's ``entry`` array, as JSON text."""
    rows = fhir.json_explode(_bundles(spark, root).select("bundle_id", "raw_json_data"),
                             "raw_json_data", "$.entry")
    return rows.select("bundle_id", "position", F.to_json("element").alias("element"))


def json_text(spark: SparkSession, root: str) -> DataFrame:
    """Resource type and id of every entry, as text."""
    return fhir.bundle_entries(_bundles(spark, root), spelled=True).select(
        "bundle_id", "entry_index", json_text_expr("entry", "$.resource.resourceType").alias("resource_type"),
        json_text_expr("entry", "$.resource.id").alias("resource_id"))


def json_subdoc(spark: SparkSession, root: str) -> DataFrame:
    """The subject reference object of every clinical resource, kept as JSON."""
    return (_entries(spark, root).where(F.col("resource_type").isin("Encounter", "Condition", "Observation"))
            .select("bundle_id", "entry_index",
                    F.to_json(json_subdoc_expr("entry", "$.resource.subject")).alias("subject")))


def json_element(spark: SparkSession, root: str) -> DataFrame:
    """The first ``name`` entry of every Patient (JSON) and its first given name."""
    patients = fhir.filter_resource_type(_entries(spark, root), "Patient")
    return patients.select(
        "bundle_id", "entry_index",
        F.to_json(json_element_expr("resource", "$.name", 0)).alias("first_name_entry"),
        json_element_expr("resource", "$.name[0].given", 0, as_text=True).alias("first_given"))


def filter_resource_type(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose resource type is exactly ``Patient``."""
    return fhir.filter_resource_type(_entries(spark, root), "Patient").select(
        "bundle_id", "entry_index", "resource_type", "resource_id")


def unnest_resources(spark: SparkSession, root: str) -> DataFrame:
    """Patient resources as (resource_id, resource_content JSON text)."""
    rows = fhir.unnest_resources(_bundles(spark, root), resource_type="Patient",
                                 keep=("bundle_id",), strict=False)
    return rows.select("bundle_id", "entry_index", "resource_id",
                       F.to_json("resource_content").alias("resource_content"))


def patients_from_fhir(spark: SparkSession, root: str) -> DataFrame:
    """The patient staging model over the parsable bundles."""
    return fhir.patients_from_fhir(_bundles(spark, root), strict=False)


def model_view(spark: SparkSession, root: str) -> DataFrame:
    """Register the staging model as ``stg_fhir_patients`` and query it by name."""
    lake.model_view(fhir.patients_from_fhir(_bundles(spark, root), strict=False), "stg_fhir_patients")
    return spark.sql("SELECT * FROM stg_fhir_patients")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Staging patient ids occurring more than once."""
    return checks.check_unique(fhir.patients_from_fhir(_bundles(spark, root), strict=False), "patient_id")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows without a patient id."""
    return checks.check_not_null(fhir.patients_from_fhir(_bundles(spark, root), strict=False), "patient_id")


def check_column_type(spark: SparkSession, root: str) -> DataFrame:
    """Declared type of staging ``birth_date`` against date."""
    return checks.check_column_type(fhir.patients_from_fhir(_bundles(spark, root), strict=False),
                                    "birth_date", "date")
