"""Encounter jobs: lake load, current versions, checks and utilisation reports.

Most reports start from the current version of each encounter: the row with
the greatest ``ingested_at``, then greatest TOTAL_CLAIM_COST, then greatest
PAYER_COVERAGE (``operators.versions.latest_encounters``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import age_band, strict_date, utc_date
from cohortkit.operators.intervals import (daily_occupancy, minutes_between,
                                           overlapping_pairs, readmissions)
from cohortkit.operators.joins import broadcast_if_small, join_groups
from cohortkit.operators.patients import latest_delivery
from cohortkit.operators.quantiles import lower_quantile
from cohortkit.operators.ranking import top_k_per_group
from cohortkit.operators.regression import category_ols
from cohortkit.operators.versions import latest_encounters, merge_versions
from cohortkit.session import fresh_lake
from cohortkit.sources.lake import list_loads, table_scan, table_write
from cohortkit.sources.tables import read_table

# Lake column names of the encounter extract, in source order.
ENCOUNTER_RENAMES = {
    "Id": "encounter_id", "START": "start_ts", "STOP": "stop_ts", "PATIENT": "patient_id",
    "ORGANIZATION": "organization_id", "PROVIDER": "provider_id", "PAYER": "payer_id",
    "ENCOUNTERCLASS": "encounter_class", "CODE": "code", "DESCRIPTION": "description",
    "BASE_ENCOUNTER_COST": "base_cost", "TOTAL_CLAIM_COST": "total_claim_cost",
    "PAYER_COVERAGE": "payer_coverage", "REASONCODE": "reason_code",
    "REASONDESCRIPTION": "reason_description", "ingested_at": "ingested_at",
}


def _latest(spark: SparkSession, root: str, *columns: str, count_as: str | None = None) -> DataFrame:
    """Current encounter versions carrying ``columns`` (all when none given)."""
    return latest_encounters(read_table(spark, root, "encounter_extract"), count_as,
                             list(columns) if columns else None)


def _organizations(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return broadcast_if_small(read_table(spark, root, "organizations").select("Id", *cols))


def encounter_quarantine_reason(df: DataFrame) -> F.Column:
    return (F.when(F.col("Id").isNull(), "no_id")
            .when(F.col("PATIENT").isNull(), "no_patient")
            .when(F.col("STOP") < F.col("START"), "stop_before_start"))


def encounter_csv_ingest(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Full replace of the encounters lake table; rows without ids or with a
    stop before the start go to a quarantine table with a reason."""
    lake = lake or fresh_lake(spark)
    extract = read_table(spark, root, "encounter_extract")
    tagged = extract.withColumn("reason", encounter_quarantine_reason(extract))
    table_write(tagged.where(F.col("reason").isNotNull()), f"{lake}/encounters_quarantine")
    good = tagged.where(F.col("reason").isNull()).select(
        *[F.col(src).alias(dst) for src, dst in ENCOUNTER_RENAMES.items()])
    table_write(good, f"{lake}/encounters")
    return table_scan(spark, f"{lake}/encounters")


def encounter_latest_version(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Current encounters table: one row per encounter id, its latest version
    and how many rows carried that id.

    Every run reads the whole extract, so rows that arrive late, or with the same load
    time as rows already seen, count like any others.
    """
    lake = lake or fresh_lake(spark)
    location = f"{lake}/encounters_current"
    rows = read_table(spark, root, "encounter_extract").where(F.col("Id").isNotNull())
    incoming = rows.select(
        F.col("Id").alias("encounter_id"), F.col("START").alias("start_ts"),
        F.col("STOP").alias("stop_ts"), F.col("PATIENT").alias("patient_id"),
        F.col("ORGANIZATION").alias("organization_id"),
        F.col("ENCOUNTERCLASS").alias("encounter_class"),
        F.col("TOTAL_CLAIM_COST").alias("total_claim_cost"),
        F.col("PAYER_COVERAGE").alias("payer_coverage"), "ingested_at")
    merged = merge_versions(None, incoming, ["encounter_id"],
                            ["ingested_at", "total_claim_cost", "payer_coverage"])
    table_write(merged.select("encounter_id", "start_ts", "stop_ts", "patient_id", "organization_id",
                              "encounter_class", "total_claim_cost", "payer_coverage", "ingested_at",
                              "versions"), location)
    return table_scan(spark, location)


def encounter_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Current encounters whose patient or organization is unknown or missing."""
    latest = _latest(spark, root, "PATIENT", "ORGANIZATION")
    known_patients = (read_table(spark, root, "patient_extract")
                      .where(F.col("Id").isNotNull()).select(F.col("Id").alias("pid")).distinct()
                      .withColumn("known_patient", F.lit(True)))
    orgs = _organizations(spark, root).select(F.col("Id").alias("oid"),
                                              F.lit(True).alias("known_org"))
    joined = (latest.join(known_patients, latest["PATIENT"] == known_patients["pid"], "left")
              .join(orgs, latest["ORGANIZATION"] == orgs["oid"], "left"))
    flagged = joined.select(
        F.col("Id").alias("encounter_id"), F.col("PATIENT").alias("patient_id"),
        F.col("ORGANIZATION").alias("organization_id"),
        F.col("known_patient").isNull().alias("missing_patient"),
        F.col("known_org").isNull().alias("missing_organization"))
    return flagged.where(F.col("missing_patient") | F.col("missing_organization"))


def encounter_interval_errors(spark: SparkSession, root: str) -> DataFrame:
    """Current encounters with no stop time or a stop before the start."""
    problem = (F.when(F.col("STOP").isNull(), "no_stop")
               .when(F.col("STOP") < F.col("START"), "stop_before_start"))
    return (_latest(spark, root, "START", "STOP").withColumn("problem", problem)
            .where(F.col("problem").isNotNull())
            .select(F.col("Id").alias("encounter_id"), F.col("START").alias("start_ts"),
                    F.col("STOP").alias("stop_ts"), "problem"))


def patient_encounter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: encounters, first and last start, inpatient stays, cost."""
    return (_latest(spark, root, "PATIENT", "START", "ENCOUNTERCLASS").where(F.col("PATIENT").isNotNull())
            .groupBy(F.col("PATIENT").alias("patient_id")).agg(
                F.count(F.lit(1)).alias("encounters"),
                F.min("START").alias("first_start"), F.max("START").alias("last_start"),
                F.count(F.when(F.col("ENCOUNTERCLASS") == "inpatient", 1)).alias("inpatient"),
                F.sum("TOTAL_CLAIM_COST").alias("total_claim_cost")))


def org_monthly_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Monthly encounters, distinct patients and claim cost per organization."""
    return (_latest(spark, root, "ORGANIZATION", "START", "PATIENT")
            .groupBy(F.col("ORGANIZATION").alias("organization_id"),
                     F.date_format(utc_date("START"), "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.countDistinct("PATIENT").alias("patients"),
                 F.sum("TOTAL_CLAIM_COST").alias("total_claim_cost")))


def _with_org(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    orgs = _organizations(spark, root, *cols)
    latest = _latest(spark, root, "ORGANIZATION")
    return latest.join(orgs, latest["ORGANIZATION"] == orgs["Id"]).drop(orgs["Id"])


def org_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Claim cost and coverage by organization, city, state and in total."""
    rolled = (_with_org(spark, root, "STATE", "CITY")
              .rollup("STATE", "CITY", F.col("ORGANIZATION").alias("organization_id"))
              .agg(F.count(F.lit(1)).alias("encounters"),
                   F.sum("TOTAL_CLAIM_COST").alias("total_claim_cost"),
                   F.sum("PAYER_COVERAGE").alias("payer_coverage"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "organization").when(F.col("gid") == 1, "city")
             .when(F.col("gid") == 3, "state").otherwise("total"))
    return rolled.select(level.alias("level"), "STATE", "CITY", "organization_id",
                         "encounters", "total_claim_cost", "payer_coverage")


def org_state_share(spark: SparkSession, root: str) -> DataFrame:
    """Each organization's share of its state's encounters and its rank."""
    per_org = (_with_org(spark, root, "STATE")
               .groupBy("STATE", F.col("ORGANIZATION").alias("organization_id"))
               .agg(F.count(F.lit(1)).alias("encounters")))
    state = Window.partitionBy("STATE")
    return per_org.select(
        "STATE", "organization_id", "encounters",
        (F.col("encounters") / F.sum("encounters").over(state)).alias("share"),
        F.row_number().over(state.orderBy(F.desc("encounters"), F.asc("organization_id")))
        .alias("rank"))


def org_top_patients(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each organization's ``k`` patients with the most encounters.

    Spark limits each organization to ``k`` rows per task before the shuffle
    (partial WindowGroupLimit), so the dominant hospital ships at most ``k``
    rows from every task.
    """
    counts = (_latest(spark, root, "ORGANIZATION", "PATIENT")
              .where(F.col("ORGANIZATION").isNotNull() & F.col("PATIENT").isNotNull())
              .groupBy(F.col("ORGANIZATION").alias("organization_id"),
                       F.col("PATIENT").alias("patient_id"))
              .agg(F.count(F.lit(1)).alias("encounters")))
    top = top_k_per_group(counts, ["organization_id"],
                          [F.desc("encounters"), F.asc("patient_id")], k)
    return top.select("organization_id", "rank", "patient_id", "encounters")


def approx_distinct_patients_per_org(spark: SparkSession, root: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Distinct patients per organization from HyperLogLog++ sketches,
    merged across tasks; relative standard deviation ``rsd``."""
    return (read_table(spark, root, "encounter_extract")
            .groupBy(F.col("ORGANIZATION").alias("organization_id"))
            .agg(F.approx_count_distinct("PATIENT", rsd).alias("patients_estimate")))


def _valid_spans(df: DataFrame) -> DataFrame:
    return df.where(F.col("STOP").isNotNull() & (F.col("STOP") >= F.col("START")))


def encounter_length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    """Length of stay in minutes per encounter class: count, mean, min, max
    and lower median (exact, without ranking a whole class in one task)."""
    stays = (_valid_spans(_latest(spark, root, "ENCOUNTERCLASS", "START", "STOP"))
             .select(F.col("ENCOUNTERCLASS").alias("encounter_class"),
                     minutes_between(F.col("START"), F.col("STOP")).alias("minutes")))
    stats = stays.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("encounters"), F.avg("minutes").alias("avg_minutes"),
        F.min("minutes").alias("min_minutes"), F.max("minutes").alias("max_minutes"))
    median = lower_quantile(stays, ["encounter_class"], "minutes", 0.5, out="median_minutes")
    return join_groups(stats, median, ["encounter_class"])


def _inpatient_stays(spark: SparkSession, root: str) -> DataFrame:
    return _valid_spans(_latest(spark, root, "ENCOUNTERCLASS", "START", "STOP", "PATIENT", "ORGANIZATION")
                        .where(F.col("ENCOUNTERCLASS") == "inpatient"))


def inpatient_readmissions_30d(spark: SparkSession, root: str) -> DataFrame:
    """Inpatient stays starting within 30 days after the previous discharge."""
    stays = _inpatient_stays(spark, root).where(F.col("PATIENT").isNotNull())
    return readmissions(stays, "PATIENT", "Id", "START", "STOP", within_hours=720)


def inpatient_daily_census(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Inpatient stays in progress per organization and day of ``year``."""
    stays = _inpatient_stays(spark, root).where(F.col("ORGANIZATION").isNotNull())
    census = daily_occupancy(stays, "ORGANIZATION", "START", "STOP",
                             dt.date(year, 1, 1), dt.date(year, 12, 31))
    return census.select(F.col("ORGANIZATION").alias("organization_id"), "day", "in_house")


def encounter_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a patient's current encounters whose time spans overlap."""
    spans = _valid_spans(_latest(spark, root, "PATIENT", "START", "STOP"))
    return overlapping_pairs(spans, key="PATIENT", id_col="Id", start="START", stop="STOP") \
        .withColumnRenamed("PATIENT", "patient_id")


def encounter_class_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Encounters per class and the patient's ten-year age band at the visit."""
    births = (latest_delivery(read_table(spark, root, "patient_extract"))
              .select("Id", strict_date("BIRTHDATE").alias("birth_date"))
              .where(F.col("Id").isNotNull() & F.col("birth_date").isNotNull())
              .groupBy("Id").agg(F.max("birth_date").alias("birth_date")))
    latest = _latest(spark, root, "ENCOUNTERCLASS", "PATIENT", "START")
    joined = latest.join(births.withColumnRenamed("Id", "pid"),
                         latest["PATIENT"] == F.col("pid"), "left")
    age = F.year(utc_date("START")) - F.year("birth_date")
    return (joined.groupBy(F.col("ENCOUNTERCLASS").alias("encounter_class"),
                           age_band(age, 10).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("encounters")))


def claim_cost_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of claim cost on duration in hours and encounter
    class (ambulatory is the baseline)."""
    rows = _valid_spans(_latest(spark, root, "START", "STOP", "ENCOUNTERCLASS")).where(
        F.col("TOTAL_CLAIM_COST").isNotNull())
    rows = rows.withColumn("hours", (F.unix_micros("STOP") - F.unix_micros("START")) / 3.6e9)
    coefficients = category_ols(rows, "TOTAL_CLAIM_COST", "hours", "ENCOUNTERCLASS", "ambulatory")
    return spark.createDataFrame(coefficients, "term string, coefficient double")
