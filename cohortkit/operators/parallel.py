"""Parallelism for CPU-heavy row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work (JSON
    parsing) when the input has fewer splits than the cluster has cores.

    A small file with one row group is read by one task; without this, one
    core would parse every bundle.  Inputs that already have enough splits
    (any large table) are returned unchanged, so nothing is shuffled there.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
