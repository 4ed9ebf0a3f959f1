"""JSON access over VARIANT values.

Text access follows SQL JSON conventions: a string gives its value, a number
its digits, an array or object its JSON text, and a missing key, an index out
of range or a JSON null gives NULL.  Keys are case-sensitive.

A VARIANT keeps a number's value, not its spelling: ``98.60`` becomes 98.6.  Where digits matter, parse
with ``spelled=True``: numbers with a fraction or exponent are then held as marked text, from which
:func:`json_text` and :func:`json_number_text` give the digits as written, and :func:`json_number` the value.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Bytes from which valid text may not fit into a VARIANT, and from which none does.
LARGE_TEXT, LARGEST_TEXT = 16 << 20, 128 << 20


# Marks a string that holds a number's digits.
SPELLED = "\x01"
# Anything up to a number with a fraction or exponent, strings being skipped whole; then that number.
FRACTION = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![0-9.eE]))*+)'
            r'(-?[0-9]++(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++))')
SPELLED_NUMBER = r"^\x01(-?[0-9][0-9.eE+-]*)$"


def parsed_json(df: DataFrame, text: str, strict: bool = False, spelled: bool = False) -> Column:
    """The JSON text in a column of ``df`` as a VARIANT.  Malformed text fails the job when ``strict``, else gives NULL.

    Of a repeated key the last value counts.  Text too large for a VARIANT
    always fails the job: it must not pass for malformed."""
    # Sessions made elsewhere may not have it.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spelled:
        text = F.regexp_replace(text, FRACTION, r'$1"\\u0001$2"')
    if strict:
        return F.parse_json(text)
    size = F.octet_length(text)
    too_large = (size > LARGEST_TEXT) | (size > LARGE_TEXT) & F.get_json_object(text, "$").isNotNull()
    return F.coalesce(F.try_parse_json(text),
                      F.when(too_large, F.raise_error(F.lit("JSON document too large to parse"))))


def json_text(v: Column | str, path: str) -> Column:
    """The value at ``path`` as text (``->>``)."""
    text = F.try_variant_get(_col(v), path, "string")
    # Within an array or object the marked numbers are strings of its JSON text.
    return (F.when(~F.contains(text, F.lit(SPELLED)) & ~F.contains(text, F.lit(r"\u0001")), text)
            .otherwise(F.regexp_replace(F.regexp_replace(text, SPELLED_NUMBER, "$1"), r'"\\u0001(-?[0-9][0-9.eE+-]*)"', "$1")))


def json_subdoc(v: Column | str, path: str) -> Column:
    """The value at ``path`` kept as a VARIANT (``->``)."""
    return F.try_variant_get(_col(v), path, "variant")


def json_element(v: Column | str, path: str, index: int, as_text: bool = False) -> Column:
    """Zero-based element ``index`` of the array at ``path``."""
    return F.try_variant_get(_col(v), f"{path}[{index}]", "string" if as_text else "variant")


def json_type(v: Column | str) -> Column:
    """Top-level JSON type of a variant: OBJECT, ARRAY, STRING, ..., VOID for
    JSON null; NULL for SQL NULL."""
    return F.regexp_extract(F.schema_of_variant(_col(v)), r"^([A-Z]+)", 1)


def strip_reference(c: Column | str, *prefixes: str) -> Column:
    """Remove one leading occurrence of any of ``prefixes`` from reference text,
    e.g. ``urn:uuid:`` or ``Patient/`` in a FHIR subject reference."""
    alternatives = "|".join(re.escape(p) for p in prefixes)
    return F.regexp_replace(_col(c), f"^(?:{alternatives})", "")


INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FRACTION_TYPES = ("DECIMAL", "DOUBLE", "FLOAT")


def json_number_text(v: Column | str, path: str) -> Column:
    """A JSON number at ``path`` as its digits; NULL for anything else.  Of a VARIANT parsed with
    ``spelled=True`` they are the digits as written.  Otherwise zeros at the end of a fraction are lost, but
    for one, and numbers with an exponent are printed as a double."""
    raw = F.try_variant_get(_col(v), path, "variant")
    text, kind = F.try_variant_get(raw, "$", "string"), json_type(raw)
    return (F.when(kind == "DECIMAL", F.regexp_replace(text, r"^(-?[0-9]+)$", "$1.0"))
            .when(kind.isin(*INTEGER_TYPES, *FRACTION_TYPES), text)
            .when(F.rlike(text, F.lit(SPELLED_NUMBER)), F.substring(text, 2, 2**31 - 1)))


def json_number(v: Column | str, path: str) -> Column:
    """A JSON number at ``path`` as a double; NULL for anything else."""
    return json_number_text(v, path).cast("double")
