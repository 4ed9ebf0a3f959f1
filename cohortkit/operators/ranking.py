"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_on: Sequence[str] = (),
                    salt_buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order),
    numbered from 1.

    Spark keeps at most ``k`` rows per group in every task before the shuffle
    (a partial WindowGroupLimit), so even a group holding a large share of
    the rows ships only ``k`` rows per task.  With ``salt_on``, a first pass keeps the top ``k`` within each
    (group, hash bucket) so that a group holding a large share of the rows
    is ranked by many tasks; the second pass ranks at most
    ``k * salt_buckets`` survivors per group.
    """
    group = list(group)
    if salt_on:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_on]), F.lit(salt_buckets))
        df = (df.withColumn("_salt", salt)
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy(*group, "_salt").orderBy(*order)))
              .where(F.col("_r") <= k).drop("_r", "_salt"))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def position_per_key(df: DataFrame, key: str, order: Sequence[str], chunk_ts: str, out: str = "position") -> DataFrame:
    """Add ``out``: the position, from 1, of each row of its ``key`` in ``order``, which starts with
    the timestamp ``chunk_ts``.

    Rows are numbered per key and month; the rows of earlier months come from a table with one
    row per key and month, so no task holds all rows of a hot key."""
    rows = df.withColumn("_month", F.date_trunc("month", chunk_ts))
    earlier = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(key, "_month").agg(F.count(F.lit(1)).alias("_n"))
              .select(key, "_month", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    here = F.row_number().over(Window.partitionBy(key, "_month").orderBy(*order))
    return (rows.join(before, [key, "_month"]).withColumn(out, F.col("_before") + here).drop("_month", "_before"))
