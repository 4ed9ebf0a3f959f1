"""Vital signs across readings: drifting codes, lost encounters, warning scores, blood pressure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import utc_date
from cohortkit.functions.json import json_text
from cohortkit.functions.numbers import clean_number
from cohortkit.operators import fhir
from cohortkit.operators.joins import join_groups
from cohortkit.operators.quantiles import lower_quantile
from cohortkit.operators.versions import encounter_versions, reading_versions
from cohortkit.session import fresh_lake, stored
from cohortkit.sources.lake import table_scan, table_write
from cohortkit.sources.tables import read_table

# Points of the National Early Warning Score (NEWS2) for one reading.
WARNING_POINTS = """
CASE CODE
  WHEN 'VS-006' THEN  -- breaths a minute
    CASE WHEN value <= 8 THEN 3 WHEN value <= 11 THEN 1 WHEN value <= 20 THEN 0 WHEN value <= 24 THEN 2 ELSE 3 END
  WHEN 'VS-005' THEN  -- oxygen saturation
    CASE WHEN value <= 91 THEN 3 WHEN value <= 93 THEN 2 WHEN value <= 95 THEN 1 ELSE 0 END
  WHEN 'VS-002' THEN  -- systolic blood pressure
    CASE WHEN value <= 90 THEN 3 WHEN value <= 100 THEN 2 WHEN value <= 110 THEN 1 WHEN value < 220 THEN 0 ELSE 3 END
  WHEN 'VS-001' THEN  -- heart rate
    CASE WHEN value <= 40 THEN 3 WHEN value <= 50 THEN 1 WHEN value <= 90 THEN 0 WHEN value <= 110 THEN 1
         WHEN value <= 130 THEN 2 ELSE 3 END
  WHEN 'VS-004' THEN  -- body temperature
    CASE WHEN value <= 35 THEN 3 WHEN value <= 36 THEN 1 WHEN value <= 38 THEN 0 WHEN value <= 39 THEN 1 ELSE 2 END
END"""
WARNING_SIGNS = ("VS-006", "VS-005", "VS-002", "VS-001", "VS-004")
SYSTOLIC, DIASTOLIC = "VS-002", "VS-003"
HYPERTENSION = "C0102"


def _readings(spark: SparkSession, root: str, *order: str) -> DataFrame:
    return reading_versions(read_table(spark, root, "observation_stream"), *order)


def observation_code_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per code and month, the share of numeric readings outside the code's usual range.

    The range reaches one and a half interquartile ranges beyond the quartiles of all the
    code's readings; a changed unit or device shows as a month with many outside it."""
    numeric = stored(_readings(spark, root, "CODE", "DATE")
                     .select("CODE", F.date_format(utc_date("DATE"), "yyyy-MM").alias("month"), clean_number("VALUE").alias("value"))
                     .where("value is not null"), "numeric-readings")
    quartiles = join_groups(lower_quantile(numeric, ["CODE"], "value", 0.25, out="q1"),
                            lower_quantile(numeric, ["CODE"], "value", 0.75, out="q3"), ["CODE"])
    usual = quartiles.selectExpr("CODE", "q1 - 1.5 * (q3 - q1) as usual_low", "q3 + 1.5 * (q3 - q1) as usual_high")
    outside = "value < usual_low - 0.000001 or value > usual_high + 0.000001"
    return (join_groups(numeric, usual, ["CODE"]).groupBy("CODE", "month", "usual_low", "usual_high")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.expr(outside)).alias("outside"))
            .selectExpr("CODE", "month", "readings", "outside", "outside / readings as share_outside", "usual_low", "usual_high"))


def observation_encounter_repair(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Find the encounter of readings that came without one: the patient's latest begun that was
    going on at the time.

    Writes all readings, completed, to the lake table ``observations_completed`` and returns those
    that came without an encounter.  Readings meet encounters by patient and day."""
    lake = lake or fresh_lake(spark)
    readings = stored(_readings(spark, root, "CODE", "DATE", "PATIENT", "ENCOUNTER"), "readings")
    missing = readings.where("ENCOUNTER is null").drop("ENCOUNTER")
    spans = (encounter_versions(read_table(spark, root, "encounter_extract"), "TOTAL_CLAIM_COST", "PAYER_COVERAGE",
                                "START", "STOP", "PATIENT")
             .where("STOP >= START").select("Id", "PATIENT", "START", "STOP")
             .withColumn("day", F.explode(F.sequence(utc_date("START"), utc_date("STOP")))))
    found = (missing.select("message_id", "PATIENT", "DATE", utc_date("DATE").alias("day")).join(spans, ["PATIENT", "day"])
             .where("DATE between START and STOP")
             .groupBy("message_id").agg(F.max(F.struct("START", "Id")).alias("e")).select("message_id", F.col("e.Id").alias("ENCOUNTER")))
    completed = (missing.join(found, "message_id", "left").withColumn("came_without", F.lit(True))
                 .unionByName(readings.where("ENCOUNTER is not null").withColumn("came_without", F.lit(False))))
    table_write(completed, f"{lake}/observations_completed")
    return (table_scan(spark, f"{lake}/observations_completed").where("came_without")
            .select("message_id", "PATIENT", "DATE", F.col("ENCOUNTER").alias("encounter_id")))


def early_warning_score(spark: SparkSession, root: str) -> DataFrame:
    """Warning score of the patient at every new reading, from the latest reading of each vital
    sign in the 24 hours up to it.

    Readings are ordered per patient and day.  From the day before only the last reading of
    each sign can still count, so just that one is carried over."""
    scored = (_readings(spark, root, "CODE", "DATE", "PATIENT").where(F.col("CODE").isin(*WARNING_SIGNS))
              .withColumn("value", clean_number("VALUE")).where("value is not null")
              .select("PATIENT", "CODE", utc_date("DATE").alias("day"),
                      F.struct("DATE", "message_id", F.expr(WARNING_POINTS).alias("points")).alias("reading")))
    carried = (scored.groupBy("PATIENT", "CODE", "day").agg(F.max("reading").alias("reading"))
               .select("PATIENT", "CODE", F.date_add("day", 1).alias("day"), "reading", F.lit(False).alias("new")))
    rows = (scored.withColumn("new", F.lit(True)).unionByName(carried)
            .withColumn("at", F.unix_micros("reading.DATE")))
    up_to = Window.partitionBy("PATIENT", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = rows.select("*", *[F.max(F.when(F.col("CODE") == code, F.col("reading"))).over(up_to).alias(code)
                                for code in WARNING_SIGNS]).where("new")
    points = [F.when(F.col(f"`{code}`.DATE") >= F.col("reading.DATE") - F.expr("interval 24 hours"), F.col(f"`{code}`.points"))
              for code in WARNING_SIGNS]
    known = F.array_compact(F.array(*points))
    return latest.select("reading.message_id", "PATIENT", "reading.DATE",
                         F.aggregate(known, F.lit(0), lambda total, p: total + p).alias("score"), F.size(known).alias("signs"))


def hypertension_control(spark: SparkSession, root: str, year: int = 2024, lake: str | None = None) -> DataFrame:
    """Blood pressure in ``year`` of every patient with active hypertension: ``high``, ``controlled``,
    or ``unknown`` where a measurement is missing.

    Writes the share of patients under control to the lake table ``hypertension_control_share``."""
    lake = lake or fresh_lake(spark)
    conditions = fhir.filter_resource_type(fhir.bundle_entries(read_table(spark, root, "fhir_bundles")), "Condition")
    patients = (conditions.where((json_text("resource", "$.code.coding[0].code") == HYPERTENSION)
                                 & (json_text("resource", "$.clinicalStatus.coding[0].code") == "active"))
                .select(fhir.subject_patient().alias("patient_id")).where("patient_id is not null").distinct())
    latest = (_readings(spark, root, "CODE", "DATE", "PATIENT")
              .where(F.col("CODE").isin(SYSTOLIC, DIASTOLIC) & (F.year(utc_date("DATE")) == year))
              .withColumn("value", clean_number("VALUE")).where("value is not null")
              .withColumn("reading", F.struct("DATE", "message_id", "value"))
              .groupBy(F.col("PATIENT").alias("patient_id"))
              .agg(F.max(F.when(F.col("CODE") == SYSTOLIC, F.col("reading"))).alias("s"),
                   F.max(F.when(F.col("CODE") == DIASTOLIC, F.col("reading"))).alias("d")))
    status = (F.when((F.col("systolic") >= 140) | (F.col("diastolic") >= 90), "high")
              .when(F.col("systolic").isNotNull() & F.col("diastolic").isNotNull(), "controlled").otherwise("unknown"))
    result = stored(patients.join(latest, "patient_id", "left")
                    .select("patient_id", F.col("s.value").alias("systolic"), F.col("d.value").alias("diastolic"))
                    .withColumn("status", status), "hypertension")
    controlled = F.count_if(F.col("status") == "controlled")
    table_write(result.agg(F.count(F.lit(1)).alias("patients"), controlled.alias("controlled"),
                           F.try_divide(controlled, F.count(F.lit(1))).alias("share_controlled")),
                f"{lake}/hypertension_control_share")
    return result
