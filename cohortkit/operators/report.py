"""Dashboard numbers: totals, average age, distributions and histograms.

Everything stays distributed; only the aggregated rows are ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import age_years

# Candidate bin widths: 1, 2 and 5 times each power of ten that fits a long.
BIN_WIDTHS = [m * 10 ** k for k in range(18) for m in (1, 2, 5)]


def total_patients(df: DataFrame) -> DataFrame:
    """Row count, NULL and repeated ids included."""
    return df.agg(F.count(F.lit(1)).alias("total_patients"))


def average_age_expr(col: str = "birth_date", as_of_year: int = 2024) -> Column:
    """Reference year minus the mean birth year; NULL when no dates."""
    return F.lit(float(as_of_year)) - F.avg(F.year(col))


def average_age(df: DataFrame, col: str = "birth_date", as_of_year: int = 2024) -> DataFrame:
    """One row: reference year minus the mean birth year (unrounded)."""
    return df.agg(average_age_expr(col, as_of_year).alias("average_age"))


def dashboard_metrics(df: DataFrame, col: str = "birth_date", as_of_year: int = 2024) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_patients"),
                  average_age_expr(col, as_of_year).alias("average_age"))


def distribution(df: DataFrame, col: str = "GENDER") -> DataFrame:
    """Count and share per value (NULL is its own group); shares sum to 1.

    The share window has no partition key, but it runs over the grouped rows
    only, one per distinct value.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def gender_distribution(df: DataFrame, col: str = "GENDER") -> DataFrame:
    """Count and share per gender value: the data behind the pie chart."""
    return distribution(df, col)


def bin_width(min_col: Column, max_col: Column, max_bins: int = 20) -> Column:
    """Smallest width w in 1, 2, 5, 10, 20, ... with
    floor(max/w) - floor(min/w) + 1 <= max_bins."""
    if max_bins < 2:
        raise ValueError("max_bins must be at least 2")
    widths = F.array(*[F.lit(w).cast("long") for w in BIN_WIDTHS])

    def floor_div(x: Column, w: Column) -> Column:
        return ((x - F.pmod(x, w)) / w).cast("long")

    fits = F.filter(widths, lambda w: floor_div(max_col, w) - floor_div(min_col, w) + 1 <= max_bins)
    return F.try_element_at(fits, F.lit(1))


def value_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Non-NULL values of ``col`` with their counts: a small pre-aggregate
    (one row per distinct value) that histograms are built from."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(*by, col).agg(F.count(F.lit(1)).alias("n")))


def histogram(df: DataFrame, col: str = "age", max_bins: int = 20, width: int | None = None,
              by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins ``[k*w, (k+1)*w)`` over non-NULL values of ``col``.

    The width is chosen once over all values (shared by every ``by`` group).
    Values are counted first, so the data is read once and the width search
    runs on the distinct values only.  Empty bins are not emitted.
    """
    counts = value_counts(df, col, by)
    if width is None:
        w = (counts.agg(bin_width(F.min(col), F.max(col), max_bins).alias("w"))
             .scalar())
    else:
        w = F.lit(width).cast("long")
    v = F.col(col).cast("long")
    start = v - F.pmod(v, w)
    return (counts.groupBy(*by, start.alias("bin_start"))
            .agg(F.sum("n").cast("long").alias("n"))
            .select(*by, "bin_start", (F.col("bin_start") + w).alias("bin_end"), "n"))


def age_histogram(df: DataFrame, col: str = "age", max_bins: int = 20,
                  width: int | None = None) -> DataFrame:
    """Equal-width age bins ``bin_start, bin_end, n``: the age chart's data."""
    return histogram(df, col, max_bins, width)


def preview(df: DataFrame, n: int = 100, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows in a repeatable order (ascending, NULLs last)."""
    order = order_by if order_by is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def age_by_group(df: DataFrame, group: str = "GENDER", col: str = "birth_date",
                 as_of_year: int = 2024) -> DataFrame:
    age = age_years(col, as_of_year)
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(col).alias("dated"),
        F.avg(age).alias("average_age"))
