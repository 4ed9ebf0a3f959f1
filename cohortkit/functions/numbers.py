"""Numeric text.

A reading is clean numeric text when it is an optional minus sign, digits,
and optionally a point followed by digits; nothing else, not even spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clean decimal text: optional '-', digits, optional '.digits'.
NUMERIC_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def is_clean_number(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(NUMERIC_PATTERN)


def clean_number(c: Column | str) -> Column:
    """The value of clean numeric text as a double, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(NUMERIC_PATTERN), c.cast("double"))
