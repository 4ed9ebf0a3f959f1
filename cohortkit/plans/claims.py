"""Claim cost reports: who pays, how costs develop and what is still to come.

Encounters are loaded late and corrected later, so the cost of a month of care
keeps changing after it ends.  ``cost_development`` follows it from one month
end to the next without keeping a copy of the table per month end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import utc_date
from cohortkit.operators.versions import encounter_versions, pick_per_key
from cohortkit.sources.tables import read_table


def month_number(ts: Column | str) -> Column:
    """Months since year 0 of a timestamp's UTC day."""
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def month_name(number: Column) -> Column:
    """``yyyy-MM`` of a month number."""
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), F.pmod(number, F.lit(12)) + 1)


def encounter_cost_by_payer(spark: SparkSession, root: str) -> DataFrame:
    """Encounters, claim cost and payer coverage per payer and calendar year.

    Payers are named after the sums are made, so the join sees one row per payer
    and year.  Encounters without a payer, or with an unknown one, keep their rows."""
    current = encounter_versions(read_table(spark, root, "encounter_extract"),
                                 "TOTAL_CLAIM_COST", "PAYER_COVERAGE", "PAYER", "START")
    sums = (current.groupBy(F.col("PAYER").alias("payer_id"), F.year(utc_date("START")).alias("year"))
            .agg(F.count(F.lit(1)).alias("encounters"), F.sum("TOTAL_CLAIM_COST").alias("total_claim_cost"),
                 F.sum("PAYER_COVERAGE").alias("payer_coverage")))
    names = read_table(spark, root, "payers").select(F.col("Id").alias("payer_id"), F.col("NAME").alias("payer_name"))
    return sums.join(names, "payer_id", "left").select(
        "payer_id", "payer_name", "year", "encounters", "total_claim_cost", "payer_coverage")


def cost_development(rows: DataFrame, last_month: Column) -> DataFrame:
    """Encounters and cost of each month of care as known at every month end up to ``last_month``.

    Returns ``month, age, encounters, total_claim_cost``; month is a month number, age the
    months since its end.  ``last_month`` is an aggregate over ``rows`` or a literal.

    Of each encounter and load month only the newest version matters.  It counts from that
    month's end until the encounter's next version, so it adds its cost in one month and
    takes it back in another.  Summed by month of care and load month this is a small
    table, whose running totals are the answer."""
    loaded = rows.where("Id is not null").select(
        "Id", month_number("ingested_at").alias("loaded"), "ingested_at", "TOTAL_CLAIM_COST", "START")
    versions = pick_per_key(loaded, ["Id", "loaded"], ["ingested_at", "TOTAL_CLAIM_COST", "START"])
    following = F.lead("loaded").over(Window.partitionBy("Id").orderBy("loaded"))
    changes = (versions.select(month_number("START").alias("month"), "loaded", following.alias("replaced"),
                               F.coalesce("TOTAL_CLAIM_COST", F.lit(0.0)).alias("cost"))
               .select("month", F.explode(F.array(
                   F.struct(F.col("loaded").alias("at"), F.lit(1).alias("n"), F.col("cost")),
                   F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("n"), (-F.col("cost")).alias("cost")))).alias("c"))
               .where("c.at is not null")
               # What is loaded before the month ends is known at its end.
               .groupBy("month", F.greatest(F.col("c.at") - F.col("month"), F.lit(0)).alias("age"))
               .agg(F.sum("c.n").alias("n"), F.sum("c.cost").alias("cost")))
    months = (rows.groupBy(month_number("START").alias("month")).agg(last_month.alias("last"))
              .withColumn("last", F.max("last").over(Window.partitionBy())))
    ages = (months.where("month <= last")
            .select("month", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("month"))).alias("age")))
    so_far = Window.partitionBy("month").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (ages.join(changes, ["month", "age"], "left")
              .select("month", "age", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("encounters"),
                      F.sum("cost").over(so_far).alias("cost")))
    return totals.select("month", "age", "encounters",
                         F.when(F.col("encounters") > 0, F.col("cost")).otherwise(0.0).alias("total_claim_cost"))


def claim_cost_development(spark: SparkSession, root: str) -> DataFrame:
    """How encounters and claim cost of each month of care grow from month end to month end."""
    rows = read_table(spark, root, "encounter_extract").select("Id", "START", "TOTAL_CLAIM_COST", "ingested_at")
    return cost_development(rows, month_number(F.max("ingested_at"))).select(
        month_name(F.col("month")).alias("care_month"), F.col("age").alias("age_months"),
        "encounters", "total_claim_cost")


def claim_cost_reserve(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Reported and expected final cost of each month of care before ``year``.

    Chain ladder: growth at an age is the cost a month later over the cost at that age,
    summed over the months of care that are old enough to show both.  A month's reported
    cost is multiplied by the growth of all ages it has still to reach."""
    start = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
    rows = (read_table(spark, root, "encounter_extract").select("Id", "START", "TOTAL_CLAIM_COST", "ingested_at")
            .where(F.col("ingested_at") < F.lit(start)))
    last = year * 12 - 1
    known = cost_development(rows, F.max(F.lit(last))).select("month", "age", "total_claim_cost")
    # All tables from here on hold one row per month, or per month and age.
    later = F.lead("total_claim_cost").over(Window.partitionBy("month").orderBy("age"))
    growth = (known.withColumn("later", later).where("later is not null").groupBy("age")
              .agg(F.sum("later").alias("later"), F.sum("total_claim_cost").alias("sooner"))
              .select("age", F.when(F.col("sooner") == 0, 1.0).otherwise(F.try_divide("later", "sooner")).alias("growth")))
    to_come = F.product("growth").over(Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    factors = growth.select("age", to_come.alias("factor"))
    return (known.where(F.col("age") == last - F.col("month")).join(factors, "age", "left")
            .select(month_name(F.col("month")).alias("care_month"), F.col("total_claim_cost").alias("reported_cost"),
                    (F.col("total_claim_cost") * F.coalesce("factor", F.lit(1.0))).alias("expected_cost")))
