"""Date and age expressions.

Valid birth-date text is exactly ten characters ``yyyy-MM-dd`` naming a real
calendar day.  Spark's ``cast('date')`` is too lenient for that (``1980``
becomes 1980-01-01), so the layout is checked with a pattern first and the
calendar with ``try_to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a calendar date, ASCII digits only.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An ISO-8601 instant with a zone: 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                       r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: Column | str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int"))


def strict_date(c: Column | str) -> Column:
    """The date named by exact ``yyyy-MM-dd`` text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_bad_date_text(c: Column | str) -> Column:
    """True for non-NULL text that is not a valid ``yyyy-MM-dd`` date."""
    c = _col(c)
    return c.isNotNull() & strict_date(c).isNull()


def cast_date(c: Column | str, strict: bool = True) -> Column:
    """Text to DATE.  NULL stays NULL; bad text raises when ``strict``.

    Raising inside the expression fails the whole job, which is what a load
    that must be all-or-nothing needs: nothing gets written.
    """
    c = _col(c)
    parsed = strict_date(c)
    if not strict:
        return parsed
    return (F.when(c.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit("malformed birth date: "), c))
                       .cast("date")))


def age_years(c: Column | str, as_of_year: int = 2024) -> Column:
    """Calendar-year difference: reference year minus the year of the date."""
    return (F.lit(as_of_year) - F.year(_col(c))).cast("long")


def age_band(age: Column | str, width: int = 10) -> Column:
    """Lower edge of the ``width``-year band holding ``age`` (floor division)."""
    age = _col(age).cast("long")
    return age - F.pmod(age, F.lit(width).cast("long"))


def iso_instant(c: Column | str) -> Column:
    """ISO-8601 text with 'Z' or an offset as a timestamp; other text is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")))
