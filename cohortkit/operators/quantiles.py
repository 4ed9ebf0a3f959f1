"""Exact quantiles without gathering a group's values in one place.

``percentile_disc`` keeps every distinct value of a group in its buffer, so a
group holding a third of all rows is ranked in one task.  Here a mergeable
quantile sketch first brackets the wanted rank; values below the bracket are
only counted, and just the distinct values inside the bracket (a small band
of ranks) are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.joins import join_groups

SKETCH_ACCURACY = 10000
BAND = 0.005


def lower_quantile(df: DataFrame, group: Sequence[str], value: str, q: float,
                   out: str = "quantile") -> DataFrame:
    """Per group, the smallest value m with at least ``q`` of the group's
    non-NULL values <= m (for q = 0.5 the lower median).  NULL is a group, too.

    The sketch's rank error is n / 10000, far inside the +-0.5% band around
    ``q``, so the bracket always holds the answer; small groups are held by
    the sketch exactly.  A failed bracket raises instead of answering.
    """
    group = list(group)
    v = F.col(value)
    rows = df.where(v.isNotNull()).select(*group, v.alias("_v"))
    bounds = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, q - BAND), min(1.0, q + BAND)], SKETCH_ACCURACY)
        .alias("_b"))
    bounds = bounds.select(*group, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
                           F.greatest(F.ceil(F.col("_n") * q), F.lit(1)).cast("long").alias("_k"))
    tagged = join_groups(rows, bounds, group)
    below = tagged.groupBy(*group).agg(
        F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"))
    band = (tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
            .groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ranked = (join_groups(join_groups(band, below, group), bounds.select(*group, "_k"), group)
              .withColumn("_cum", F.col("_below") + F.sum("_c").over(
                  Window.partitionBy(*group).orderBy("_v")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    picked = (ranked.where(F.col("_cum") >= F.col("_k"))
              .groupBy(*group).agg(F.min("_v").alias(out)))
    checked = join_groups(bounds.select(*group), picked, group, "left")
    return checked.select(
        *group,
        F.when(F.col(out).isNull(), F.raise_error(F.lit("quantile bracket missed")).cast("double"))
        .otherwise(F.col(out)).alias(out))

