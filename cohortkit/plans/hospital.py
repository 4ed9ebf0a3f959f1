"""Hospital stays: time to readmission, gaps in monitoring, and paths of disease."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import utc_date
from cohortkit.operators.intervals import MICROS_PER_DAY, next_start
from cohortkit.operators.versions import encounter_versions
from cohortkit.session import stored
from cohortkit.sources.tables import read_table

NO_GREATEST_LENGTH = 2**31 - 1


def _instant(year: int) -> F.Column:
    """Start of a year in UTC."""
    return F.lit(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc))


def readmission_survival(spark: SparkSession, root: str, end_year: int = 2025) -> DataFrame:
    """Kaplan-Meier curve per hospital: the share of discharged patients still out of hospital.

    Each inpatient stay that ended before ``end_year`` is followed from its discharge to the
    patient's next admission, to any hospital, or else to the start of ``end_year``.  One row
    per hospital and number of whole days after which someone was readmitted."""
    stays = (encounter_versions(read_table(spark, root, "encounter_extract"), "TOTAL_CLAIM_COST", "PAYER_COVERAGE",
                                "START", "STOP", "PATIENT", "ORGANIZATION", "ENCOUNTERCLASS")
             .where((F.col("ENCOUNTERCLASS") == "inpatient") & (F.col("START") < _instant(end_year)))
             # A stay without a patient is nobody's readmission.
             .select(F.coalesce("PATIENT", "Id").alias("patient"), "ORGANIZATION", "START", "STOP"))
    ended = (F.col("STOP") >= F.col("START")) & (F.col("STOP") < _instant(end_year))
    followed = next_start(stays, "patient", "START", "STOP", ended, ["ORGANIZATION"])
    until = F.coalesce("next_start", _instant(end_year))
    days = F.floor((F.unix_micros(until) - F.unix_micros("STOP")) / F.lit(MICROS_PER_DAY))
    lengths = followed.groupBy(F.col("ORGANIZATION").alias("organization_id"), days.alias("day")).agg(
        F.count(F.lit(1)).alias("stays"), F.count("next_start").alias("readmitted"))
    # One row per hospital and day from here on.
    hospital = Window.partitionBy("organization_id")
    at_least = hospital.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to = hospital.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lengths.withColumn("at_risk", F.sum("stays").over(at_least)).where("readmitted > 0")
            .select("organization_id", "day", "at_risk", "readmitted",
                    F.product(1 - F.col("readmitted") / F.col("at_risk")).over(up_to).alias("share_out")))


def inpatient_monitoring_gaps(spark: SparkSession, root: str, year: int = 2024, hours: int = 24) -> DataFrame:
    """Periods of more than ``hours`` (24 at least) without any reading of a patient in hospital.

    Readings meet stays by patient and day.  No gap this long lies within one day, so the first
    and last reading of each day of a stay are enough: the rest never leaves its task."""
    if hours < 24:
        raise ValueError("gaps shorter than a day aren't looked for")
    stays = (encounter_versions(read_table(spark, root, "encounter_extract"), "TOTAL_CLAIM_COST", "PAYER_COVERAGE",
                                "START", "STOP", "PATIENT", "ENCOUNTERCLASS")
             .where((F.col("ENCOUNTERCLASS") == "inpatient") & (F.col("START") >= _instant(year))
                    & (F.col("START") < _instant(year + 1)) & (F.col("STOP") >= F.col("START")))
             .select(F.col("Id").alias("encounter_id"), F.col("PATIENT").alias("patient_id"), "START", "STOP"))
    days = stays.withColumn("day", F.explode(F.sequence(utc_date("START"), utc_date("STOP"))))
    read = (read_table(spark, root, "observation_stream").where(F.col("DATE") >= _instant(year))
            .select(F.col("PATIENT").alias("patient_id"), "DATE", utc_date("DATE").alias("day")))
    watched = (days.join(read, ["patient_id", "day"]).where("DATE between START and STOP")
               .groupBy("encounter_id", "patient_id", "day").agg(F.min("DATE").alias("first"), F.max("DATE").alias("last")))
    cuts = (stays.select("encounter_id", "patient_id", F.explode(F.array("START", "STOP")).alias("gap_end"))
            .union(watched.select("encounter_id", "patient_id", F.explode(F.array("first", "last")))))
    before = F.lag("gap_end").over(Window.partitionBy("encounter_id").orderBy("gap_end"))
    length = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 3.6e9
    return (cuts.withColumn("gap_start", before).withColumn("hours", length).where(F.col("hours") > hours)
            .select("encounter_id", "patient_id", "gap_start", "gap_end", "hours"))


def care_pathways(spark: SparkSession, root: str, least_patients: int = 5, least_share: float = 0.01) -> DataFrame:
    """Orders in which patients' health problems follow one another, of any length.

    A problem begins with the patient's first encounter for it.  Problems that begin at the
    same moment form one set of a patient's sequence, so neither follows the other.  Frequent
    sequences are grown from shorter frequent ones (PrefixSpan)."""
    visits = (encounter_versions(read_table(spark, root, "encounter_extract"), "TOTAL_CLAIM_COST", "PAYER_COVERAGE",
                                 "START", "PATIENT", "REASONCODE")
              .where("REASONCODE is not null and PATIENT is not null and START is not null"))
    onsets = visits.groupBy("PATIENT", "REASONCODE").agg(F.min("START").alias("onset"))
    steps = onsets.groupBy("PATIENT", "onset").agg(F.sort_array(F.collect_list("REASONCODE")).alias("codes"))
    sequences = stored(steps.groupBy("PATIENT").agg(F.sort_array(F.collect_list(F.struct("onset", "codes"))).alias("s"))
                       .select(F.col("s.codes").alias("sequence")), "onset-sequences")
    patients = sequences.count()
    least = max(least_patients, math.ceil(patients * Decimal(str(least_share))))
    # Half a patient less keeps rounding from asking for one more.
    found = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(patients, 1)), maxPatternLength=NO_GREATEST_LENGTH
                       ).findFrequentSequentialPatterns(sequences)
    return (found.where((F.size("sequence") > 1) & F.forall("sequence", lambda codes: F.size(codes) == 1)
                        & (F.col("freq") >= least))
            .select(F.array_join(F.flatten("sequence"), " > ").alias("pathway"),
                    F.size("sequence").alias("length"), F.col("freq").alias("patients")))
