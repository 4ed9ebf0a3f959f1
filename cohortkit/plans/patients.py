"""Dashboard and quality reports over patient deliveries.

"Loaded patients" are the rows of the greatest delivery whose birth date is
NULL or valid ``yyyy-MM-dd`` text, as published by the ingest job; repeated
rows and NULL or repeated ids all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import age_band, age_years, is_bad_date_text
from cohortkit.operators import report
from cohortkit.operators.checks import check_not_null, check_unique
from cohortkit.operators.patients import latest_delivery, loaded_patients, with_age
from cohortkit.operators.versions import PATIENT_TUPLE
from cohortkit.sources.tables import read_table

AS_OF_YEAR = 2024


def _loaded(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return loaded_patients(read_table(spark, root, "patient_extract"), extra)


def patient_dashboard_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Total patient rows and average age against the reference year."""
    return report.dashboard_metrics(_loaded(spark, root), as_of_year=AS_OF_YEAR)


def patient_gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share per raw GENDER value: the pie chart's data."""
    return report.distribution(_loaded(spark, root), "GENDER")


def patient_age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width age histogram with at most 20 bins: the age chart's data."""
    patients = with_age(_loaded(spark, root), as_of_year=AS_OF_YEAR)
    return report.histogram(patients, "age", max_bins=20)


def age_histogram_by_race(spark: SparkSession, root: str) -> DataFrame:
    """Age histogram per RACE with one bin width shared by all races."""
    patients = with_age(_loaded(spark, root), as_of_year=AS_OF_YEAR)
    return report.histogram(patients, "age", max_bins=20, by=["RACE"])


def patient_preview(spark: SparkSession, root: str) -> DataFrame:
    """The 100-row preview with age, in a repeatable order."""
    patients = with_age(_loaded(spark, root), as_of_year=AS_OF_YEAR)
    return report.preview(patients, 100,
                          ["patient_id", "birth_date", "full_name", "GENDER", "RACE"])


def age_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Patient count, dated count and average age per raw GENDER value."""
    return report.age_by_group(_loaded(spark, root), "GENDER", as_of_year=AS_OF_YEAR)


def demographics_cube(spark: SparkSession, root: str) -> DataFrame:
    """Counts by GENDER, RACE and ten-year age band with all subtotals.

    ``cube`` expands each row to the 8 grouping sets inside one aggregation
    (Expand + partial HashAggregate), so the input is read once.
    """
    patients = _loaded(spark, root).withColumn(
        "age_band", age_band(age_years("birth_date", AS_OF_YEAR), 10))
    return (patients.cube("GENDER", "RACE", "age_band")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.grouping("GENDER").alias("g"), F.grouping("RACE").alias("r"),
                 F.grouping("age_band").alias("b"))
            .select("GENDER", "RACE", "age_band",
                    (F.col("g") == 1).alias("gender_all"),
                    (F.col("r") == 1).alias("race_all"),
                    (F.col("b") == 1).alias("band_all"), "n"))


def zip_top_patients(spark: SparkSession, root: str) -> DataFrame:
    """The ten ZIP codes with the most distinct patients in the latest delivery."""
    rows = latest_delivery(read_table(spark, root, "patient_extract"))
    counts = (rows.where(F.col("Id").isNotNull() & F.col("ZIP").isNotNull())
              .groupBy("ZIP").agg(F.countDistinct("Id").alias("patients")))
    top = counts.orderBy(F.desc("patients"), F.asc("ZIP")).limit(10)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("patients"), F.asc("ZIP"))).alias("rank"),
        "ZIP", "patients")


def approx_age_quantiles(spark: SparkSession, root: str,
                         quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9),
                         accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of age from a mergeable quantile sketch.

    ``percentile_approx`` returns input values with rank error at most
    n / ``accuracy``; 10000 keeps it far inside 1% of n.
    """
    ages = with_age(_loaded(spark, root), as_of_year=AS_OF_YEAR)
    sketch = ages.agg(F.percentile_approx("age", list(quantiles), accuracy).alias("qs"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (sketch.where(F.col("qs").isNotNull())
            .select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("qs").alias("age")))
                    .alias("z"))
            .select(F.col("z.quantile").alias("quantile"), F.col("z.age").cast("long").alias("age")))


def patient_id_unique_check(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids occurring more than once in the loaded patients."""
    return check_unique(_loaded(spark, root), "patient_id")


def patient_id_not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Loaded patient rows whose id is NULL, with their source file."""
    return check_not_null(_loaded(spark, root, ("source_file",)), "patient_id")


def birth_date_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every extract row whose birth date text is not a valid date."""
    extract = read_table(spark, root, "patient_extract")
    return (extract.where(is_bad_date_text("BIRTHDATE"))
            .select(F.col("Id").alias("patient_id"), "delivery", "source_file", "BIRTHDATE"))


def patient_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows repeated with identical values in every column."""
    extract = read_table(spark, root, "patient_extract")
    return (extract.groupBy(*extract.columns).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def patient_conflicting_versions(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered twice or more in one delivery with differing attributes."""
    extract = read_table(spark, root, "patient_extract").where(F.col("Id").isNotNull())
    tuples = extract.groupBy("Id", "delivery", *PATIENT_TUPLE).agg(F.count(F.lit(1)).alias("k"))
    return (tuples.groupBy("Id", "delivery")
            .agg(F.sum("k").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") >= 2)
            .select(F.col("Id").alias("patient_id"), "delivery", "n_rows", "n_versions"))


def patient_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks, distinct values and text lengths of every source column.

    The columns are unpivoted into (column_name, value) and counted per value
    first, so exact distinct counts take one shuffle of pre-aggregated rows.
    """
    columns = ["Id", *PATIENT_TUPLE]
    extract = read_table(spark, root, "patient_extract").select(*columns)
    long = extract.unpivot([], columns, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("k"))
    v = F.col("value")
    return (per_value.groupBy("column_name").agg(
        F.sum("k").cast("long").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("k")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(v.isNotNull() & v.rlike(r"^\s*$"), F.col("k")).otherwise(0))
        .cast("long").alias("blanks"),
        F.count(v).alias("distinct_values"),
        F.min(F.length(v)).alias("min_length"),
        F.max(F.length(v)).alias("max_length")))


def delivery_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Completeness and validity of each delivery before it is published.

    Row-level counts come from one aggregation per delivery, which also gives
    the delivery list that the next-delivery lookup runs over; per-id and
    per-file counts are two further pre-aggregations.
    """
    extract = read_table(spark, root, "patient_extract")
    rows = extract.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("Id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(F.col("BIRTHDATE").isNull(), 1)).alias("null_birth_dates"),
        F.count(F.when(is_bad_date_text("BIRTHDATE"), 1)).alias("bad_birth_dates"),
        F.max("arrived_at").alias("last_arrival"))
    rows = rows.withColumn(
        "next_start",
        F.to_timestamp(F.concat(F.lead("delivery").over(Window.orderBy("delivery")),
                                F.lit("T00:00:00Z")), "yyyy-MM-dd'T'HH:mm:ssXXX"))
    ids = (extract.where(F.col("Id").isNotNull()).groupBy("delivery", "Id")
           .agg(F.count(F.lit(1)).alias("k"))
           .groupBy("delivery").agg(F.count(F.lit(1)).alias("distinct_ids"),
                                    F.count(F.when(F.col("k") >= 2, 1)).alias("repeated_ids")))
    files = (extract.groupBy("delivery", "source_file").agg(F.max("arrived_at").alias("arrived"))
             .join(rows.select("delivery", "next_start"), "delivery")
             .groupBy("delivery").agg(
                 F.count(F.lit(1)).alias("files"),
                 F.count(F.when(F.col("next_start").isNotNull()
                                & (F.col("arrived") >= F.col("next_start")), 1)).alias("late_files")))
    out = rows.join(files, "delivery").join(ids, "delivery", "left")
    return out.select(
        "delivery", "rows", "files", "null_ids",
        F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
        F.coalesce("repeated_ids", F.lit(0)).alias("repeated_ids"),
        "null_birth_dates", "bad_birth_dates", "late_files", "last_arrival")
