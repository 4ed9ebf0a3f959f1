"""FHIR bundle jobs: staging tables per resource type, checks and reports.

Unless a job says otherwise, bundles that are not valid JSON contribute
nothing (``fhir_bundle_parse_failures`` lists them) and entries are the
elements of each bundle's top-level ``entry`` array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import age_band, age_years, strict_date, utc_date
from cohortkit.functions.json import json_text, parsed_json
from cohortkit.operators import fhir
from cohortkit.operators.checks import check_column_type, check_summary
from cohortkit.operators.parallel import spread_for_cpu
from cohortkit.operators.versions import latest_encounters, merge_versions, pick_per_key
from cohortkit.session import fresh_lake, workspace
from cohortkit.sources.lake import list_loads, model_view, table_scan, table_write
from cohortkit.sources.tables import read_table

AS_OF_YEAR = 2024
CLINICAL_TYPES = ("Encounter", "Condition", "Observation")


def _bundles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fhir_bundles")


def _entries(spark: SparkSession, root: str, keep=("bundle_id",)) -> DataFrame:
    return fhir.bundle_entries(_bundles(spark, root), keep=keep)


def _resources(spark: SparkSession, root: str, resource_type: str,
               keep=("bundle_id",)) -> DataFrame:
    return fhir.filter_resource_type(_entries(spark, root, keep), resource_type)


def fhir_patient_staging(spark: SparkSession, root: str) -> DataFrame:
    """The patient staging model over every bundle, registered as the view
    ``stg_fhir_patients``.  Parsing is strict: one malformed bundle fails
    the job when it runs."""
    staging = fhir.patients_from_fhir(_bundles(spark, root), strict=True)
    return model_view(staging, "stg_fhir_patients")


def _patients_and_failures(spark: SparkSession, root: str) -> DataFrame:
    """Patient entries, and one row with a ``reason`` for every bundle that can't be flattened.

    Each bundle is parsed once: an outer explode keeps a row for those without entries, and
    the compact rows are checkpointed for the jobs that read both kinds."""
    workspace(spark)
    bundles = spread_for_cpu(_bundles(spark, root))
    parsed = bundles.select("bundle_id", "source_file", "received_at",
                            parsed_json(bundles, "raw_json_data").alias("doc"))
    rows = parsed.select(
        "bundle_id", "source_file", "received_at",
        fhir.parse_failure_reason(F.col("doc")).alias("reason"),
        F.posexplode_outer(F.try_variant_get("doc", "$.entry", "array<variant>"))
        .alias("entry_index", "entry"))
    rows = rows.withColumn("resource", F.try_variant_get("entry", "$.resource", "variant"))
    return (rows.where(F.col("reason").isNotNull()
                       | (json_text("entry", "$.resource.resourceType") == "Patient"))
            .select("bundle_id", "source_file", "received_at", "reason", "entry_index",
                    json_text("entry", "$.resource.id").alias("patient_id"),
                    *fhir.patient_fields("resource"))
            .checkpoint())


def _write_failures(rows: DataFrame, location: str) -> DataFrame:
    """Write the bundles that can't be flattened to a table; returns the Patient entries."""
    table_write(rows.where(F.col("reason").isNotNull())
                .select("bundle_id", "source_file", "received_at", "reason"), location)
    return rows.where(F.col("reason").isNull())


def fhir_patient_staging_typed(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Typed patient staging (birth dates as DATE) with unparsable bundles
    quarantined to a side table; registered as ``stg_fhir_patients_typed``."""
    lake = lake or fresh_lake(spark)
    patients = _write_failures(_patients_and_failures(spark, root), f"{lake}/fhir_quarantine")
    staging = patients.select("bundle_id", "patient_id", strict_date("birth_date").alias("birth_date"),
                              "last_name", "first_name", "gender")
    return model_view(staging, "stg_fhir_patients_typed")


def _untyped_staging(spark: SparkSession, root: str) -> DataFrame:
    return fhir.patients_from_fhir(_bundles(spark, root), typed=False, strict=False)


def fhir_staging_checks(spark: SparkSession, root: str) -> DataFrame:
    """The staging model's declared tests, one result row per test."""
    return check_summary(_untyped_staging(spark, root), "patient_id", "birth_date", "date")


def birth_date_type_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared type of staging ``birth_date`` against the type the model declares for it: date."""
    return check_column_type(_untyped_staging(spark, root), "birth_date", "date")


def fhir_resource_unnest(spark: SparkSession, root: str, resource_type: str = "Encounter") -> DataFrame:
    """One row per resource of ``resource_type`` with its JSON text."""
    rows = fhir.unnest_resources(_bundles(spark, root), resource_type=resource_type,
                                 keep=("bundle_id",), strict=False)
    return rows.select("bundle_id", "entry_index", "resource_id",
                       F.to_json("resource_content").alias("resource_content"))


def fhir_entry_explode(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every bundle with its position, type and id."""
    return _entries(spark, root).select(
        "bundle_id", "entry_index", "resource_type", "resource_id",
        fhir.has_resource("entry").alias("has_resource"))


def fhir_resource_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entries and distinct bundles per resource type (NULL for untyped)."""
    return (_entries(spark, root).groupBy("resource_type")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("bundle_id").alias("bundles")))


def fhir_bundle_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Bundles that cannot be flattened, with the reason."""
    return fhir.bundle_parse_failures(_bundles(spark, root))


def fhir_patient_latest_version(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Current FHIR patient table: per id the version from the most recently
    received bundle, and how many Patient entries carried that id.

    Every run reads all bundles, so late ones count like any others; those that can't be
    parsed are recorded in a quarantine of this job's own.
    """
    lake = lake or fresh_lake(spark)
    location = f"{lake}/fhir_patients_current"
    patients = _write_failures(_patients_and_failures(spark, root), f"{lake}/fhir_patients_quarantine")
    rows = (patients.where(F.col("patient_id").isNotNull())
            .select("patient_id", "bundle_id", "received_at", (-F.col("entry_index")).alias("neg_index"),
                    "birth_date", "last_name", "first_name", "gender"))
    merged = merge_versions(None, rows, ["patient_id"], ["received_at", "bundle_id", "neg_index"])
    table_write(merged.select("patient_id", "bundle_id", "received_at", "versions", "birth_date",
                              "last_name", "first_name", "gender", "neg_index"), location)
    return table_scan(spark, location).drop("neg_index")


def fhir_reference_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Clinical resources whose subject points to no Patient in any bundle.

    Bundles are parsed once into a compact table of entry ids and subject
    references, checkpointed to the shared checkpoint folder; the known ids
    and the clinical entries are both read from it.
    """
    workspace(spark)
    entries = (_entries(spark, root)
               .where(F.col("resource_type").isin("Patient", *CLINICAL_TYPES))
               .select("bundle_id", "entry_index", "resource_type", "resource_id",
                       fhir.subject_patient("resource").alias("patient_ref"))
               .checkpoint())
    known = (entries.where((F.col("resource_type") == "Patient") & F.col("resource_id").isNotNull())
             .select(F.col("resource_id").alias("known_id")).distinct())
    clinical = entries.where(F.col("resource_type").isin(*CLINICAL_TYPES))
    dangling = clinical.join(known, clinical["patient_ref"] == known["known_id"], "left_anti")
    return dangling.select("bundle_id", "entry_index", "resource_type", "resource_id", "patient_ref")


def fhir_encounter_staging(spark: SparkSession, root: str) -> DataFrame:
    """Relational encounter staging table from Encounter resources."""
    return _resources(spark, root, "Encounter").select("bundle_id", *fhir.encounter_fields())


def fhir_condition_staging(spark: SparkSession, root: str) -> DataFrame:
    """Relational condition staging table from Condition resources."""
    return _resources(spark, root, "Condition").select("bundle_id", *fhir.condition_fields())


def fhir_observation_staging(spark: SparkSession, root: str) -> DataFrame:
    """Relational observation staging table with numeric values."""
    entries = fhir.bundle_entries(_bundles(spark, root), spelled=True)
    return fhir.filter_resource_type(entries, "Observation").select("bundle_id", *fhir.observation_fields())


def fhir_dashboard_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Patient count, average age and gender split from typed staging rows."""
    staging = fhir.patients_from_fhir(_bundles(spark, root), typed=True, strict=False)
    groups = staging.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.year("birth_date")).alias("year_sum"),
        F.count("birth_date").alias("dated"))
    everything = Window.partitionBy()
    return groups.select(
        "gender", "n",
        F.sum("n").over(everything).cast("long").alias("total_patients"),
        (F.lit(float(AS_OF_YEAR)) - F.sum("year_sum").over(everything)
         / F.sum("dated").over(everything)).alias("average_age"),
        (F.lit(float(AS_OF_YEAR)) - F.col("year_sum") / F.col("dated")).alias("group_average_age"))


def _patients_and_conditions(spark: SparkSession, root: str, checkpoint: bool = True) -> DataFrame:
    """Patient and Condition entries reduced to the text fields the condition
    reports use.  Jobs that read both kinds get it parsed once and
    checkpointed to the shared checkpoint folder."""
    workspace(spark)
    base = (_entries(spark, root, keep=("bundle_id", "received_at"))
            .where(F.col("resource_type").isin("Patient", "Condition"))
            .select("bundle_id", "received_at", "entry_index", "resource_type", "resource_id",
                    F.try_variant_get("resource", "$.birthDate", "string").alias("birth_text"),
                    fhir.subject_patient("resource").alias("patient_ref"),
                    F.try_variant_get("resource", "$.code.coding[0].code", "string").alias("code"),
                    fhir.iso_instant(F.try_variant_get("resource", "$.onsetDateTime", "string"))
                    .alias("onset")))
    return base.checkpoint() if checkpoint else base


def _condition_codes(base: DataFrame) -> DataFrame:
    """Distinct (patient_id, code) of Condition resources."""
    return (base.where((F.col("resource_type") == "Condition") & F.col("patient_ref").isNotNull()
                       & F.col("code").isNotNull())
            .select(F.col("patient_ref").alias("patient_id"), "code").distinct())


def condition_prevalence_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Share of each ten-year age band's patients carrying each condition."""
    base = _patients_and_conditions(spark, root)
    patients = (base.where(F.col("resource_type") == "Patient")
                .select(F.col("resource_id").alias("patient_id"),
                        strict_date("birth_text").alias("birth_date"))
                .where(F.col("patient_id").isNotNull() & F.col("birth_date").isNotNull())
                .groupBy("patient_id").agg(F.max("birth_date").alias("birth_date"))
                .withColumn("age_band", age_band(age_years("birth_date", AS_OF_YEAR), 10)))
    band_sizes = patients.groupBy("age_band").agg(F.count(F.lit(1)).alias("patients_in_band"))
    with_code = (_condition_codes(base).join(patients, "patient_id")
                 .groupBy("age_band", "code").agg(F.count(F.lit(1)).alias("patients_with")))
    return (with_code.join(band_sizes, "age_band")
            .select("age_band", "code", "patients_with", "patients_in_band",
                    (F.col("patients_with") / F.col("patients_in_band")).alias("prevalence")))


def condition_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of condition codes held by the same patient, with Jaccard index.

    Patients are first grouped by their whole code set, so pairs are
    enumerated once per distinct set (weighted by its patient count), not
    once per patient; a set holds at most the code vocabulary.
    """
    codes = _condition_codes(_patients_and_conditions(spark, root, checkpoint=False))
    sets = (codes.groupBy("patient_id").agg(F.array_sort(F.collect_set("code")).alias("codes"))
            .groupBy("codes").agg(F.count(F.lit(1)).alias("patients")))
    singles = (sets.select(F.explode("codes").alias("code"), "patients")
               .groupBy("code").agg(F.sum("patients").cast("long").alias("holders")))
    pairs = (sets.select("patients", F.posexplode("codes").alias("i", "code_a"), "codes")
             .select("patients", "code_a",
                     F.explode(F.slice("codes", F.col("i") + 2, F.size("codes"))).alias("code_b"))
             .groupBy("code_a", "code_b").agg(F.sum("patients").cast("long").alias("patients_both")))
    a = singles.select(F.col("code").alias("code_a"), F.col("holders").alias("patients_a"))
    b = singles.select(F.col("code").alias("code_b"), F.col("holders").alias("patients_b"))
    out = pairs.join(a, "code_a").join(b, "code_b")
    return out.select(
        "code_a", "code_b", "patients_both", "patients_a", "patients_b",
        (F.col("patients_both") / (F.col("patients_a") + F.col("patients_b")
                                   - F.col("patients_both"))).alias("jaccard"))


def encounter_source_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Encounters matched between the extract and FHIR Encounter resources."""
    extract = latest_encounters(read_table(spark, root, "encounter_extract"),
                                columns=["START", "ENCOUNTERCLASS"]).select(
        F.col("Id").alias("encounter_id"), F.col("START").alias("x_start"),
        F.col("ENCOUNTERCLASS").alias("x_class"))
    rows = (_resources(spark, root, "Encounter", keep=("bundle_id", "received_at"))
            .where(F.col("resource_id").isNotNull())
            .select(F.col("resource_id").alias("encounter_id"), "bundle_id", "received_at",
                    (-F.col("entry_index")).alias("neg_index"),
                    fhir.iso_instant(F.try_variant_get("resource", "$.period.start", "string"))
                    .alias("f_start"),
                    F.try_variant_get("resource", "$.class.code", "string").alias("f_class")))
    resources = pick_per_key(rows, ["encounter_id"], ["received_at", "bundle_id", "neg_index"])
    joined = (extract.withColumn("in_extract", F.lit(True))
              .join(resources.withColumn("in_fhir", F.lit(True)), "encounter_id", "full"))

    def match(x: str, f: str) -> F.Column:
        return F.when(F.col(x).isNotNull() & F.col(f).isNotNull(), F.col(x) == F.col(f))

    return joined.select(
        "encounter_id",
        F.coalesce("in_extract", F.lit(False)).alias("in_extract"),
        F.coalesce("in_fhir", F.lit(False)).alias("in_fhir"),
        match("x_start", "f_start").alias("start_match"),
        match("x_class", "f_class").alias("class_match"))


def condition_onset_before_birth(spark: SparkSession, root: str) -> DataFrame:
    """Condition resources whose onset day (UTC) precedes the birth date of
    the current version of the Patient they refer to."""
    base = _patients_and_conditions(spark, root)
    patients = (base.where((F.col("resource_type") == "Patient") & F.col("resource_id").isNotNull())
                .select(F.col("resource_id").alias("patient_id"), "received_at", "bundle_id",
                        (-F.col("entry_index")).alias("neg_index"), "birth_text"))
    births = (pick_per_key(patients, ["patient_id"], ["received_at", "bundle_id", "neg_index"])
              .select("patient_id", strict_date("birth_text").alias("birth_date"))
              .where(F.col("birth_date").isNotNull()))
    conditions = (base.where((F.col("resource_type") == "Condition") & F.col("onset").isNotNull()
                             & F.col("patient_ref").isNotNull())
                  .select("bundle_id", F.col("resource_id").alias("condition_id"),
                          F.col("patient_ref").alias("patient_id"), "code", "onset"))
    return (conditions.join(births, "patient_id")
            .where(utc_date("onset") < F.col("birth_date"))
            .select("bundle_id", "condition_id", "patient_id", "code", "onset", "birth_date"))
