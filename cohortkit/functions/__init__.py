"""Column expressions shared by the jobs; all are built-in Spark expressions
except name normalisation, which needs Unicode NFC."""

from cohortkit.functions.dates import (age_band, age_years, cast_date,
                                       is_bad_date_text, iso_instant,
                                       strict_date)
from cohortkit.functions.json import (json_element, json_subdoc, json_text,
                                      json_type, strip_reference)
from cohortkit.functions.numbers import clean_number, is_clean_number
from cohortkit.functions.text import concat_name, normalize_name

__all__ = [
    "age_band", "age_years", "cast_date", "is_bad_date_text", "iso_instant",
    "strict_date", "json_element", "json_subdoc", "json_text", "json_type",
    "strip_reference", "clean_number", "is_clean_number", "concat_name",
    "normalize_name",
]
