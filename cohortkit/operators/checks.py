"""Data-quality checks.  A check returns its violations and passes when it
returns no rows; checks never drop or repair rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark type names written the way a model declares column types.
TYPE_NAMES = {"string": "string", "date": "date", "timestamp": "timestamp",
              "bigint": "bigint", "int": "int", "double": "double", "boolean": "boolean"}


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with counts."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def declared_type(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


def check_column_type(df: DataFrame, col: str, expected: str) -> DataFrame:
    """One row when the declared type of ``col`` differs from ``expected``.

    Only the schema is read, never the values: date-like text still fails.
    """
    spark: SparkSession = df.sparkSession
    actual = declared_type(df, col)
    rows = [] if actual == expected else [(col, expected, actual)]
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string")


def check_summary(df: DataFrame, col: str, type_col: str, expected_type: str) -> DataFrame:
    """The staging model's three declared tests in one pass over the rows:
    unique and not-null on ``col``, declared type of ``type_col``."""
    type_failures = 0 if declared_type(df, type_col) == expected_type else 1
    ids = df.groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    failures = ids.agg(F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).alias("unique"),
                       F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("not_null"))
    tests = [("unique", col, F.col("unique")), ("not_null", col, F.col("not_null")),
             ("column_type", type_col, F.lit(type_failures).cast("long"))]
    out = failures.select(F.inline(F.array(*[
        F.struct(F.lit(test).alias("test_name"), F.lit(column).alias("column_name"), n.alias("failures"))
        for test, column, n in tests])))
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
