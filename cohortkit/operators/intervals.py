"""Time-span operators: overlapping pairs, daily occupancy, readmissions.

None of them compares every pair of a patient's encounters.  Overlaps are
found by joining each span to the day buckets it covers, occupancy is a
running sum of +1/-1 events per organization and day, and readmissions look
one stay back along the patient's ordered stays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import utc_date

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def minutes_between(start: Column, stop: Column) -> Column:
    return (F.unix_micros(stop) - F.unix_micros(start)) / float(MICROS_PER_MINUTE)


def _day_number(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("long")


def overlapping_pairs(spans: DataFrame, key: str = "patient_id", id_col: str = "id",
                      start: str = "start_ts", stop: str = "stop_ts") -> DataFrame:
    """Unordered pairs of spans with the same ``key`` whose half-open spans
    overlap (zero-length spans overlap nothing).

    Each span is replicated into the UTC day buckets it covers; every other
    span is keyed only by the bucket of its start.  A pair overlaps exactly
    when the later-starting span starts inside the earlier one, so it meets
    the earlier span in exactly one bucket: the join emits each pair once,
    and only pairs that share a day are ever compared.
    """
    s = spans.where((F.col(stop) > F.col(start)) & F.col(key).isNotNull()).select(
        F.col(key).alias("k"), F.col(id_col).alias("id"),
        F.col(start).alias("s"), F.col(stop).alias("e"))
    cover = s.select(
        "k", F.col("id").alias("id_a"), F.col("s").alias("s_a"), F.col("e").alias("e_a"),
        F.explode(F.sequence(_day_number(F.col("s")),
                             _day_number(F.col("e") - F.expr("INTERVAL 1 MICROSECOND"))))
        .alias("bucket"))
    starts = s.select("k", F.col("id").alias("id_b"), F.col("s").alias("s_b"),
                      F.col("e").alias("e_b"), _day_number(F.col("s")).alias("bucket"))
    pairs = cover.join(starts, ["k", "bucket"]).where(
        ((F.col("s_a") < F.col("s_b"))
         | ((F.col("s_a") == F.col("s_b")) & (F.col("id_a") < F.col("id_b"))))
        & (F.col("s_b") < F.col("e_a")))
    return pairs.select(
        F.col("k").alias(key),
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        minutes_between(F.greatest("s_a", "s_b"), F.least("e_a", "e_b")).alias("overlap_minutes"))


def daily_occupancy(stays: DataFrame, group: str, start: str, stop: str,
                    first_day: dt.date, last_day: dt.date, out: str = "in_house") -> DataFrame:
    """Stays in progress per ``group`` and calendar day (UTC) between
    ``first_day`` and ``last_day``; a stay counts on every day from the date
    of its start through the date of its stop.  Days with none are omitted.

    Each stay contributes a +1 and a -1 event; events are summed per group
    and day before a running sum per group, whose window holds at most one
    row per day of the period.
    """
    lo, hi = F.lit(first_day), F.lit(last_day)
    clipped = (stays.select(F.col(group).alias("g"),
                            F.greatest(utc_date(start), lo).alias("d0"),
                            F.least(utc_date(stop), hi).alias("d1"))
               .where(F.col("d0") <= F.col("d1")))
    events = (clipped.select("g", F.col("d0").alias("day"), F.lit(1).alias("delta"))
              .unionByName(clipped.select("g", F.date_add("d1", 1).alias("day"),
                                          F.lit(-1).alias("delta")))
              .groupBy("g", "day").agg(F.sum("delta").alias("delta")))
    days = (events.groupBy("g").agg(F.min("day").alias("lo"))
            .select("g", F.explode(F.sequence("lo", hi)).alias("day")))
    running = (days.join(events, ["g", "day"], "left")
               .withColumn(out, F.sum(F.coalesce("delta", F.lit(0))).over(
                   Window.partitionBy("g").orderBy("day")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (running.where(F.col(out) > 0)
            .select(F.col("g").alias(group), "day", F.col(out).cast("long").alias(out)))


def readmissions(stays: DataFrame, key: str, id_col: str, start: str, stop: str,
                 within_hours: int = 720) -> DataFrame:
    """Stays starting at or after the previous stay's end, at most
    ``within_hours`` later; stays ordered by start, then id.  The previous
    stay is found per (patient, month) with a carry-over between months
    (``previous_row``), so a patient with very many stays is not ranked in
    one task."""
    from cohortkit.operators.sessions import previous_row
    prev = previous_row(stays.select(key, id_col, start, stop), key, [start, id_col],
                        [id_col, stop], chunk_ts=start)
    prev = prev.withColumnRenamed(f"prev_{id_col}", "prev_id").withColumnRenamed(f"prev_{stop}", "prev_stop")
    gap = F.unix_micros(F.col(start)) - F.unix_micros(F.col("prev_stop"))
    return (prev.where(F.col("prev_stop").isNotNull() & (gap >= 0)
                       & (gap <= F.lit(within_hours * 3_600_000_000)))
            .select(F.col(key).alias("patient_id"), F.col(id_col).alias("encounter_id"),
                    F.col("prev_id").alias("previous_encounter_id"),
                    (gap / float(MICROS_PER_DAY)).alias("days_between")))


def next_start(stays: DataFrame, key: str, start: str, stop: str, ended: Column, keep: list[str]) -> DataFrame:
    """For each stay that has ``ended``, the first start of another stay of the same ``key`` at or
    after its stop: ``stop``, ``keep`` and ``next_start`` (NULL if there is none).

    Starts and stops are put in order per key and month.  Where a month holds no later start,
    the key's next one comes from a table with one row per key and month, so no task holds
    all stays of a hot key."""
    begins = stays.groupBy(key, F.col(start).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    ends = stays.where(ended).select(key, F.col(stop).alias("at"), (F.col(start) == F.col(stop)).alias("empty"), *keep)
    events = (begins.withColumn("begins", F.col("at")).unionByName(ends, allowMissingColumns=True)
              .withColumn("month", F.date_trunc("month", "at")).withColumn("back", -F.unix_micros("at")))
    later = Window.partitionBy(key).orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = (events.groupBy(key, "month").agg(F.min("begins").alias("first"))
              .select(key, "month", F.min("first").over(later).alias("beyond")))
    backwards = Window.partitionBy(key, "month").orderBy("back")
    here = F.min("begins").over(backwards.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min("begins").over(backwards.rangeBetween(Window.unboundedPreceding, -1))
    together = F.sum("n").over(backwards.rangeBetween(Window.currentRow, Window.currentRow))
    # A stay that stops as it starts must not follow itself.
    found = events.withColumn("found", F.when(F.col("empty") & (together == 1), after).otherwise(here))
    return (found.where("empty is not null").join(months, [key, "month"])
            .select(F.col("at").alias(stop), *keep, F.coalesce("found", "beyond").alias("next_start")))
