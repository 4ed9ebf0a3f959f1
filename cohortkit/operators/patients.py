"""Patient extract to the ``patients`` table.

The patients table has one row per delivered row, nothing filtered or
deduplicated: ``patient_id``, ``birth_date`` (DATE), ``full_name``
(FIRST, a space, LAST), and ``GENDER`` and ``RACE`` as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import age_years, cast_date, is_bad_date_text, strict_date
from cohortkit.functions.text import concat_name

PATIENT_COLUMNS = ("patient_id", "birth_date", "full_name", "GENDER", "RACE")


def latest_delivery_value(extract: DataFrame) -> str | None:
    """The greatest delivery value (text order is date order).

    Only this one scalar comes back to the driver.  Using it as a literal
    lets the delivery filter reach the Parquet scan, where row groups of
    other deliveries are skipped by their statistics.
    """
    row = extract.select(F.max("delivery").alias("d")).first()
    return row["d"] if row else None


def latest_delivery(extract: DataFrame) -> DataFrame:
    """Rows of the greatest delivery."""
    latest = latest_delivery_value(extract)
    return extract.where(F.col("delivery") == F.lit(latest))


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep, order and rename columns; drop the rest."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def patients_from_csv(rows: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ingest transform: one patients row per delivered row.

    With ``strict`` a malformed birth date fails the job; otherwise such rows
    must have been set aside first (see ``split_bad_birth_dates``).
    """
    return rows.select(
        F.col("Id").alias("patient_id"),
        cast_date("BIRTHDATE", strict=strict).alias("birth_date"),
        concat_name("FIRST", "LAST").alias("full_name"),
        F.col("GENDER"),
        F.col("RACE"),
        *[F.col(c) for c in keep],
    )


def split_bad_birth_dates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with ``reason='bad_birth_date'``)."""
    bad = is_bad_date_text("BIRTHDATE")
    return (rows.where(~bad),
            rows.where(bad).withColumn("reason", F.lit("bad_birth_date")))


def loaded_patients(extract: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The patients table as published from the latest delivery, with rows
    whose birth date is malformed left out.  ``extra`` source columns ride
    along for reports that need them."""
    rows = latest_delivery(extract).where(~is_bad_date_text("BIRTHDATE"))
    return rows.select(
        F.col("Id").alias("patient_id"),
        strict_date("BIRTHDATE").alias("birth_date"),
        concat_name("FIRST", "LAST").alias("full_name"),
        F.col("GENDER"),
        F.col("RACE"),
        *[F.col(c) for c in extra],
    )


def with_age(patients: DataFrame, col: str = "birth_date", as_of_year: int = 2024) -> DataFrame:
    return patients.withColumn("age", age_years(col, as_of_year))
