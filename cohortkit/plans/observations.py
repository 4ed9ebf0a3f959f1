"""Observation stream reports.

Readings are the observation messages with redelivered and exact copies
collapsed: one row per message_id, the first copy to arrive (ties: smallest
VALUE, NULL first).  A VALUE is numeric only as clean decimal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import utc_date
from cohortkit.functions.numbers import clean_number
from cohortkit.operators.joins import broadcast_if_small
from cohortkit.operators.sessions import session_starts
from cohortkit.operators.versions import first_copies, latest_encounters, pick_per_key
from cohortkit.session import fresh_lake
from cohortkit.sources.lake import table_scan, table_write
from cohortkit.sources.tables import read_table

# Safe ranges of vital signs by observation code: (low, high), bounds safe.
VITAL_RANGES = {
    "VS-001": (40.0, 130.0),   # heart rate
    "VS-002": (80.0, 180.0),   # systolic blood pressure
    "VS-004": (35.0, 39.5),    # body temperature
    "VS-005": (88.0, 100.0),   # oxygen saturation
}
HOUR_MICROS = 3_600_000_000
ALLOWED_LATENESS = "INTERVAL 2 HOURS"


def _stream(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observation_stream")


def readings(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Deduplicated readings carrying ``columns`` (all when none given)."""
    return first_copies(_stream(spark, root), list(columns) if columns else None)


def observation_latest_value(spark: SparkSession, root: str) -> DataFrame:
    """The most recent reading of every code for every patient."""
    r = readings(spark, root, "PATIENT", "CODE", "DATE", "UNITS").select(
        "PATIENT", "CODE", "DATE", "message_id", "VALUE", "UNITS")
    picked = pick_per_key(r, ["PATIENT", "CODE"], ["DATE", "message_id"], greatest=True)
    return picked.select("PATIENT", "CODE", "DATE", "VALUE", "UNITS", "message_id")


def observation_daily_code_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, mean and sample standard deviation per code."""
    r = readings(spark, root, "CODE", "DATE").withColumn("value", clean_number("VALUE"))
    return (r.groupBy("CODE", utc_date("DATE").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("value").alias("numeric_readings"),
                 F.avg("value").alias("avg_value"),
                 F.stddev_samp("value").alias("stddev_value")))


def observation_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: readings, late (>1 h) and very late (>24 h) arrivals,
    the longest delay and how many messages were delivered more than once."""
    r = pick_per_key(_stream(spark, root).select("message_id", "arrived_at", "VALUE", "DATE"),
                     ["message_id"], ["arrived_at", "VALUE"], greatest=False, count_as="copies")
    delay = F.unix_micros("arrived_at") - F.unix_micros("DATE")
    return (r.withColumn("delay", delay)
            .groupBy(utc_date("DATE").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("delay") > HOUR_MICROS, 1)).alias("late"),
                 F.count(F.when(F.col("delay") > 24 * HOUR_MICROS, 1)).alias("very_late"),
                 (F.max("delay") / 1e6).alias("max_delay_seconds"),
                 F.count(F.when(F.col("copies") >= 2, 1)).alias("redelivered")))


def observation_value_quarantine(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Numeric-type readings with a missing or unclean value, written to a
    side table."""
    lake = lake or fresh_lake(spark)
    reason = (F.when(F.col("VALUE").isNull(), "null_value")
              .when(clean_number("VALUE").isNull(), "not_numeric"))
    bad = (readings(spark, root, "TYPE", "CODE").where(F.col("TYPE") == "numeric")
           .select("message_id", "CODE", "VALUE", reason.alias("reason"))
           .where(F.col("reason").isNotNull()))
    table_write(bad, f"{lake}/observations_quarantine")
    return table_scan(spark, f"{lake}/observations_quarantine")


def vital_threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per numeric vital reading outside its code's safe range."""
    low = F.create_map(*[x for code, (lo, _) in VITAL_RANGES.items() for x in (F.lit(code), F.lit(lo))])
    high = F.create_map(*[x for code, (_, hi) in VITAL_RANGES.items() for x in (F.lit(code), F.lit(hi))])
    r = (readings(spark, root, "PATIENT", "CODE", "DATE").where(F.col("CODE").isin(*VITAL_RANGES))
         .withColumn("value", clean_number("VALUE"))
         .withColumn("lo", low[F.col("CODE")]).withColumn("hi", high[F.col("CODE")]))
    alert = (F.when(F.col("value") < F.col("lo"), "low")
             .when(F.col("value") > F.col("hi"), "high"))
    return (r.withColumn("alert", alert).where(F.col("alert").isNotNull())
            .select("message_id", "PATIENT", "CODE", "DATE", "value", "alert"))


def vitals_enriched_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its encounter's class and organization and the
    organization's state.

    Readings without an encounter bypass the join (NULL keys would all land
    in one shuffle partition); a hot encounter is split by AQE's skew join.
    """
    r = readings(spark, root, "PATIENT", "CODE", "DATE", "ENCOUNTER").select(
        "message_id", "PATIENT", "CODE", "DATE", "ENCOUNTER")
    enc = latest_encounters(read_table(spark, root, "encounter_extract"),
                            columns=["ENCOUNTERCLASS", "ORGANIZATION"]).select(
        F.col("Id").alias("ENCOUNTER"), F.col("ENCOUNTERCLASS").alias("encounter_class"),
        F.col("ORGANIZATION").alias("organization_id"))
    orgs = broadcast_if_small(read_table(spark, root, "organizations")
                              .select(F.col("Id").alias("organization_id"), "STATE"))
    matched = (r.where(F.col("ENCOUNTER").isNotNull()).join(enc, "ENCOUNTER", "left")
               .join(orgs, "organization_id", "left"))
    unmatched = (r.where(F.col("ENCOUNTER").isNull())
                 .select("*", F.lit(None).cast("string").alias("encounter_class"),
                         F.lit(None).cast("string").alias("organization_id"),
                         F.lit(None).cast("string").alias("STATE")))
    cols = ["message_id", "PATIENT", "CODE", "DATE", "ENCOUNTER", "encounter_class",
            "organization_id", "STATE"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def approx_vital_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of each numeric vital-sign code from
    mergeable quantile sketches (rank error at most n / ``accuracy``)."""
    r = (readings(spark, root, "CATEGORY", "CODE").where(F.col("CATEGORY") == "vital-signs")
         .withColumn("value", clean_number("VALUE")).where(F.col("value").isNotNull()))
    return (r.groupBy("CODE").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.95], accuracy).alias("q"))
        .select("CODE", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def approx_top_patients_by_readings(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` patients sending the most messages, copies included.

    Counts are exact: a grouped count combines on the map side, so even a
    patient with a third of all messages costs one partial row per task, and
    exact counts meet any error bound.  The top ``k`` is taken without a
    global sort (``TakeOrderedAndProject``).
    """
    counts = (_stream(spark, root).groupBy(F.col("PATIENT").alias("patient_id"))
              .agg(F.count(F.lit(1)).alias("readings_estimate")))
    top = counts.orderBy(F.desc("readings_estimate"), F.asc("patient_id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("readings_estimate"), F.asc("patient_id")))
        .alias("rank"), "patient_id", "readings_estimate")


def _numeric_vitals(spark: SparkSession, root: str) -> DataFrame:
    return (readings(spark, root, "PATIENT", "CODE", "CATEGORY", "DATE")
            .withColumn("value", clean_number("VALUE")).where(F.col("value").isNotNull()))


def vitals_hourly_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly tumbling windows of numeric vital signs per patient and code.

    A reading counts only if it arrived no later than two hours after its
    window closed.  This is the batch form over a whole table; the streaming
    job in ``cohortkit.streaming.vitals`` produces the same rows window by
    window as data arrives.
    """
    r = (_numeric_vitals(spark, root).where(F.col("CATEGORY") == "vital-signs")
         .withColumn("w", F.window("DATE", "1 hour"))
         .where(F.col("arrived_at") <= F.col("w.end") + F.expr(ALLOWED_LATENESS)))
    return (r.groupBy("PATIENT", "CODE", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("avg_value")))


def vitals_sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    """One-hour heart-rate averages per patient every fifteen minutes."""
    r = (_numeric_vitals(spark, root).where(F.col("CODE") == "VS-001")
         .withColumn("w", F.window("DATE", "60 minutes", "15 minutes"))
         .where(F.col("arrived_at") <= F.col("w.end") + F.expr(ALLOWED_LATENESS)))
    return (r.groupBy("PATIENT", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("avg_value")))


def observation_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each patient's readings grouped into sessions split by gaps of more
    than ``gap_minutes``."""
    r = readings(spark, root, "PATIENT", "DATE", "CODE").select("PATIENT", "DATE", "CODE")
    with_start = session_starts(r, "PATIENT", "DATE", gap_minutes * 60)
    return (with_start.groupBy("PATIENT", "session_start")
            .agg((F.max("DATE") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                 F.count(F.lit(1)).alias("n"), F.countDistinct("CODE").alias("codes")))


def observation_outside_encounter(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose event time lies outside the span of the encounter they
    name: before its START, or after its STOP when it has one.

    Readings without an encounter never enter the join; a hot encounter (one
    monitored stay sending a large share of readings) is split by AQE's skew
    join handling.
    """
    r = (readings(spark, root, "PATIENT", "ENCOUNTER", "CODE", "DATE")
         .where(F.col("ENCOUNTER").isNotNull()))
    enc = latest_encounters(read_table(spark, root, "encounter_extract"),
                            columns=["START", "STOP"]).select(
        F.col("Id").alias("ENCOUNTER"), F.col("START").alias("start_ts"),
        F.col("STOP").alias("stop_ts"))
    joined = r.join(enc, "ENCOUNTER")
    before = F.col("DATE") < F.col("start_ts")
    after = F.col("stop_ts").isNotNull() & (F.col("DATE") > F.col("stop_ts"))
    minutes = F.when(before, F.unix_micros("start_ts") - F.unix_micros("DATE")) \
        .otherwise(F.unix_micros("DATE") - F.unix_micros("stop_ts")) / 6e7
    return (joined.where(before | after)
            .select("message_id", "PATIENT", "ENCOUNTER", "CODE", "DATE", "start_ts", "stop_ts",
                    F.when(before, "before_start").otherwise("after_stop").alias("problem"),
                    minutes.alias("minutes_outside")))
