"""Running a Python function over columns of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cohortkit
from cohortkit.operators.parallel import spread_for_cpu


def share_package(df: DataFrame) -> None:
    """Let Python workers import this package from where the session's own process found it.

    This serves sessions started without the package on PYTHONPATH.  Where executors run on other
    machines, install the package there or pass it with ``--py-files``."""
    folder = os.path.dirname(os.path.dirname(os.path.abspath(cohortkit.__file__)))
    workers = df.sparkSession.sparkContext.environment
    path = workers.get("PYTHONPATH", "")
    if folder not in [*path.split(os.pathsep), *os.environ.get("PYTHONPATH", "").split(os.pathsep)]:
        workers["PYTHONPATH"] = os.pathsep.join(filter(None, [path, folder]))


def source_columns(df: DataFrame, *columns: Column) -> DataFrame:
    """Columns of an input table, spread over all cores if it comes in fewer pieces."""
    share_package(df)
    return spread_for_cpu(df.select(*columns))


def utf8(text: Column | str) -> Column:
    """The UTF-8 bytes of a text column, NULL counting as empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


# Rows turned into Python objects at once.
SLICE_ROWS = 512


def map_columns(df: DataFrame, function: Callable[..., dict], schema: str, setup: Callable | None = None) -> DataFrame:
    """Apply ``function`` to the rows of ``df``, a few hundred at a time.

    It gets one list per column, in order (after the value of ``setup()``, which runs
    once per task, if given) and returns a dict of equally long columns named as in
    ``schema``; their length may differ from the input's."""
    share_package(df)
    out = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(out)
        first = (setup(),) if setup else ()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                made = function(*first, *(c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns))
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, out)
