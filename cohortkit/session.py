"""Session construction and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or publish lake tables
write below the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting names a shared file system; it is read from the session and never
invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortkit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Time zone UTC and ANSI mode matter for correctness: timestamps are UTC
    instants and malformed dates must raise instead of turning into NULL.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lake tables of this session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not path and sc_dir:
        path = sc_dir
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the workspace, unique to this call."""
    return f"{workspace(spark)}/cohortkit/_runs/{name}-{uuid.uuid4().hex[:12]}"


def fresh_lake(spark: SparkSession) -> str:
    """An empty lake folder, for a run that isn't told where to continue: it covers the
    whole source table and can't meet results of another data set or an earlier state."""
    return scratch_dir(spark, "lake")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it to a fresh shared folder and read it back.

    Cuts lineage like a checkpoint: executors can be lost afterwards without
    repeating the work.  Schema and rows are kept, row order is not."""
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
