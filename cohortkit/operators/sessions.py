"""Gap-based sessions that stay parallel when one key is very hot.

A plain window ``partitionBy(key).orderBy(ts)`` sends every reading of a key
to one task, which fails when one monitored patient sends a third of all
messages.  Here readings are cut into fixed time chunks per key: gaps are
found inside each (key, chunk) with a window, chunk boundaries are resolved
on one row per chunk, and the session start is carried forward across
chunks on that small chunk table only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.joins import join_groups


def session_starts(df: DataFrame, key: str, ts: str, gap_seconds: int,
                   chunk: str = "hour", out: str = "session_start") -> DataFrame:
    """Add ``out``: the time of the first reading of the session holding each
    row, where a session ends when the next reading of the key comes more
    than ``gap_seconds`` later.  Rows without a key are one group."""
    gap = F.lit(gap_seconds * 1_000_000)

    def micros(c: Column) -> Column:
        return F.unix_micros(c)

    rows = df.withColumn("_chunk", F.date_trunc(chunk, F.col(ts)))
    bounds = rows.groupBy(key, "_chunk").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(per_key)
    opens = prev_last.isNull() | (micros(F.col("_first")) - micros(prev_last) > gap)
    bounds = bounds.select(key, "_chunk", opens.alias("_opens"))

    in_chunk = Window.partitionBy(key, "_chunk").orderBy(ts)
    prev = F.lag(ts).over(in_chunk)
    rows = join_groups(rows, bounds, [key, "_chunk"])
    rows = rows.withColumn("_is_start", F.when(prev.isNull(), F.col("_opens"))
                           .otherwise(micros(F.col(ts)) - micros(prev) > gap))
    rows = rows.withColumn("_local", F.last(F.when(F.col("_is_start"), F.col(ts)), ignorenulls=True)
                           .over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    last_start = rows.groupBy(key, "_chunk").agg(
        F.max(F.when(F.col("_is_start"), F.col(ts))).alias("_chunk_last_start"))
    carried = last_start.select(
        key, "_chunk",
        F.last("_chunk_last_start", ignorenulls=True)
        .over(per_key.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    rows = join_groups(rows, carried, [key, "_chunk"])
    return (rows.withColumn(out, F.coalesce("_local", "_carried"))
            .drop("_chunk", "_opens", "_is_start", "_local", "_carried"))


def previous_row(df: DataFrame, key: str, order: list[str], carry: list[str],
                 chunk_ts: str, chunk: str = "month", prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value on the row
    just before, per ``key`` in ``order`` (a total order whose first column is
    the timestamp ``chunk_ts``); NULL on a key's first row.

    Rows look back inside their (key, time chunk); the first row of a chunk
    takes the last row of the key's previous non-empty chunk from a table with
    one row per chunk, so no task holds all rows of a hot key.
    """
    rows = df.withColumn("_chunk", F.date_trunc(chunk, F.col(chunk_ts)))
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)])
    per_chunk = rows.groupBy(key, "_chunk").agg(F.max(packed).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_chunk")
    per_chunk = per_chunk.select(key, "_chunk", F.lag("_last").over(per_key).alias("_before"))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    rows = rows.join(per_chunk, [key, "_chunk"])
    first = F.row_number().over(in_chunk) == 1
    for i, c in enumerate(carry):
        rows = rows.withColumn(prefix + c, F.when(first, F.col(f"_before._c{i}"))
                               .otherwise(F.lag(c).over(in_chunk)))
    return rows.drop("_chunk", "_before")
