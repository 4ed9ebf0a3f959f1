"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast to every task, in rows.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``.

    Beyond the bound the side is left to the planner, which shuffles both
    sides (and AQE may still switch to broadcast from runtime sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` as ``groupBy`` sees them: rows whose key is NULL belong together."""
    own = {k: f"_right_{k}" for k in keys}
    matched = [F.col(k).eqNullSafe(F.col(o)) for k, o in own.items()]
    return left.join(right.withColumnsRenamed(own), matched, how).drop(*own.values())
