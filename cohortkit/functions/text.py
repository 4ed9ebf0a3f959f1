"""Name expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def concat_name(first: Column | str, last: Column | str) -> Column:
    """``first || ' ' || last``: NULL when either part is NULL, nothing trimmed.

    ``concat`` propagates NULL; ``concat_ws`` would silently skip it.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def _normalizer():
    """The pandas UDF, built from a local function so that it is shipped to
    the Python workers by value: they need not have this package installed."""

    def normalize(values: pd.Series) -> pd.Series:
        import unicodedata as ud
        return values.map(lambda s: ud.normalize("NFC", s).strip().lower(), na_action="ignore")

    return F.pandas_udf(normalize, StringType())


_normalize_udf = _normalizer()


def normalize_name(c: Column | str) -> Column:
    """Matching form of a name: Unicode NFC, outer white space trimmed, full
    Unicode lower case.  Accents are kept.

    Spark has no NFC function, so this one step runs as an Arrow-batched
    pandas UDF; everything around it stays in the JVM.
    """
    c = F.col(c) if isinstance(c, str) else c
    return _normalize_udf(c)
