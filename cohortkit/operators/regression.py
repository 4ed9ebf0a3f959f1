"""Ordinary least squares with one numeric feature and indicators of one category.

Within a category the best line has the common slope and passes through the category's
means.  So the fit needs only each category's count, means, variance and covariance: one
grouped aggregation, partial on the map side.  Centred sums keep a category of a few
rows exact beside one of very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_ols(df: DataFrame, y: str, x: str, category: str, baseline: str,
                 x_name: str | None = None) -> list[tuple[str, float]]:
    """Coefficients of y ~ 1 + x + sum_c [category == c] for every category
    with rows except ``baseline``, to which rows without a category belong; minimises the plain
    sum of squares.

    Where several fits are equally good, the slope is 0 if ``x`` never varies within a
    category, and without baseline rows the other coefficients have the least sum of squares."""
    stats = (df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
             .groupBy(F.coalesce(category, F.lit(baseline)).alias(category)).agg(
                 F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"),
                 F.var_pop(x).alias("spread"), F.covar_pop(x, y).alias("joint"))
             .orderBy(category).collect())
    if not stats:
        return []
    spread = sum(r.n * r.spread for r in stats)
    slope = sum(r.n * r.joint for r in stats) / spread if spread else 0.0
    level = {r[category]: float(r.mean_y) - slope * float(r.mean_x) for r in stats}
    intercept = level.pop(baseline) if baseline in level else sum(level.values()) / (len(level) + 1)
    return [("intercept", intercept), (x_name or x, slope), *((c, v - intercept) for c, v in level.items())]
