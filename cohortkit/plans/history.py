"""Patient deliveries over time: differences, change history, current table.

Each delivery is a full extract.  Per Id and delivery one row is chosen:
when an Id has differing rows in one delivery, the one whose attribute tuple
(BIRTHDATE, DEATHDATE, FIRST, LAST, GENDER, RACE, ETHNICITY, ZIP) sorts
greatest, NULL lowest.  Tuples compare NULL-safe and exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.versions import PATIENT_TUPLE, chosen_patient_rows
from cohortkit.session import fresh_lake
from cohortkit.sources.lake import list_loads, table_scan, table_write
from cohortkit.sources.tables import read_table


def _tuple() -> Column:
    return F.struct(*[F.col(c) for c in PATIENT_TUPLE])


def _deliveries(extract: DataFrame) -> DataFrame:
    """Distinct deliveries numbered in order, with the previous and next one.
    One row per delivery, so the unpartitioned window is tiny."""
    order = Window.orderBy("delivery")
    return (extract.select("delivery").distinct()
            .select("delivery", F.row_number().over(order).alias("seq"),
                    F.lag("delivery").over(order).alias("previous_delivery"),
                    F.lead("delivery").over(order).alias("next_delivery")))


def patient_delivery_diff(spark: SparkSession, root: str) -> DataFrame:
    """Patients added, removed, changed and unchanged per delivery."""
    extract = read_table(spark, root, "patient_extract")
    deliveries = _deliveries(extract)
    chosen = chosen_patient_rows(extract).select("Id", "delivery", _tuple().alias("t"))
    current = chosen.select("Id", "delivery", F.col("t").alias("cur"))
    carried = (chosen.join(deliveries.select("delivery", "next_delivery"), "delivery")
               .where(F.col("next_delivery").isNotNull())
               .select("Id", F.col("next_delivery").alias("delivery"), F.col("t").alias("prev")))
    both = current.join(carried, ["Id", "delivery"], "full")
    counts = both.groupBy("delivery").agg(
        F.count(F.when(F.col("prev").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("cur").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("cur").isNotNull() & F.col("prev").isNotNull()
                       & ~F.col("cur").eqNullSafe(F.col("prev")), 1)).alias("changed"),
        F.count(F.when(F.col("cur").isNotNull() & F.col("prev").isNotNull()
                       & F.col("cur").eqNullSafe(F.col("prev")), 1)).alias("unchanged"))
    out = deliveries.join(counts, "delivery", "left")
    return out.select("delivery", "previous_delivery",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("added", "removed", "changed", "unchanged")])


def _versions(extract: DataFrame) -> DataFrame:
    """Maximal runs of consecutive deliveries with an equal tuple per Id:
    ``Id, first_seq, last_seq, valid_from`` plus the tuple."""
    deliveries = _deliveries(extract)
    chosen = chosen_patient_rows(extract).join(deliveries.select("delivery", "seq"), "delivery")
    per_id = Window.partitionBy("Id").orderBy("seq")
    prev_seq = F.lag("seq").over(per_id)
    prev_t = F.lag(_tuple()).over(per_id)
    starts = chosen.withColumn(
        "new_run", prev_seq.isNull() | (prev_seq != F.col("seq") - 1) | ~prev_t.eqNullSafe(_tuple()))
    runs = starts.withColumn("run", F.sum(F.col("new_run").cast("int")).over(
        per_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (runs.groupBy("Id", "run", *PATIENT_TUPLE)
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.min("delivery").alias("valid_from")))


def patient_change_history(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Validity ranges of each patient's unchanged attribute versions,
    written to the history lake table."""
    lake = lake or fresh_lake(spark)
    extract = read_table(spark, root, "patient_extract")
    deliveries = _deliveries(extract)
    versions = _versions(extract)
    ends = deliveries.select(F.col("seq").alias("end_seq"), F.col("delivery").alias("valid_to"))
    history = (versions.join(ends, F.col("last_seq") + 1 == F.col("end_seq"), "left")
               .select(F.col("Id").alias("patient_id"), "valid_from", "valid_to",
                       F.col("valid_to").isNull().alias("is_current"), *PATIENT_TUPLE))
    table_write(history, f"{lake}/patient_history")
    return table_scan(spark, f"{lake}/patient_history")


STATE_COLUMNS = ("Id", *PATIENT_TUPLE, "first_delivery", "changed_delivery", "last_delivery", "active")


def merge_delivery(state: DataFrame | None, rows: DataFrame, delivery: str) -> DataFrame:
    """Apply one full delivery to the merge state.

    ``rows`` holds the delivery's chosen rows (Id and tuple).  Ids present
    are inserted or updated (``changed_delivery`` moves only when the tuple
    changes or the Id comes back after a gap); Ids absent become inactive,
    which deletes them from the published table while keeping when they
    were first seen.  A delivery not newer than the state's latest is
    ignored, so reapplying one changes nothing.
    """
    new = rows.select("Id", _tuple().alias("t"))
    if state is None:
        return new.select("Id", *[F.col(f"t.{c}").alias(c) for c in PATIENT_TUPLE],
                          F.lit(delivery).alias("first_delivery"),
                          F.lit(delivery).alias("changed_delivery"),
                          F.lit(delivery).alias("last_delivery"), F.lit(True).alias("active"))
    old = state.select("Id", _tuple().alias("old_t"), "first_delivery", "changed_delivery",
                       "last_delivery", "active")
    j = old.join(new, "Id", "full")
    present = F.col("t").isNotNull()
    kept = F.col("active") & F.col("old_t").eqNullSafe(F.col("t"))
    tuple_col = F.when(present, F.col("t")).otherwise(F.col("old_t"))
    return j.select(
        "Id", *[tuple_col[c].alias(c) for c in PATIENT_TUPLE],
        F.coalesce("first_delivery", F.lit(delivery)).alias("first_delivery"),
        F.when(present & F.coalesce(kept, F.lit(False)), F.col("changed_delivery"))
        .when(present, F.lit(delivery)).otherwise(F.col("changed_delivery")).alias("changed_delivery"),
        F.when(present, F.lit(delivery)).otherwise(F.col("last_delivery")).alias("last_delivery"),
        present.alias("active"))


def patient_current_merge(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Apply every delivery in order to the current patients table.

    Deliveries arrive one at a time in practice, so each is merged as its own
    step and the state is written as a new load of the merge table.  Every run starts
    from the first delivery, so a file that lands late takes effect.  The list of delivery
    values is small (one per extract), and each step is a distributed join.
    """
    lake = lake or fresh_lake(spark)
    location = f"{lake}/patient_merge_state"
    extract = read_table(spark, root, "patient_extract")
    state = None
    for (delivery,) in extract.select("delivery").distinct().orderBy("delivery").collect():
        rows = chosen_patient_rows(extract.where(F.col("delivery") == delivery))
        table_write(merge_delivery(state, rows, delivery), location)
        state = table_scan(spark, location)
    current = state.where(F.col("active"))
    return current.select(F.col("Id").alias("patient_id"), *PATIENT_TUPLE,
                          "first_delivery", "changed_delivery")
