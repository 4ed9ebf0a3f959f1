"""Patient identity across deliveries and sources.

Names match after Unicode NFC, trimming outer white space and full lower
casing (accents still count); birth dates match only as exact calendar
dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import strict_date
from cohortkit.functions.text import normalize_name
from cohortkit.operators import fhir
from cohortkit.operators.graph import connected_components
from cohortkit.operators.patients import latest_delivery, loaded_patients
from cohortkit.operators.versions import pick_per_key
from cohortkit.session import fresh_lake
from cohortkit.sources.lake import table_scan, table_write
from cohortkit.sources.tables import read_table


# Fields of a person's master record and the columns that they come from.
GOLDEN_FIELDS = {"BIRTHDATE": "birth_date", "DEATHDATE": "death_date", "FIRST": "first_name", "LAST": "last_name",
                 "GENDER": "gender", "RACE": "race", "ETHNICITY": "ethnicity", "ZIP": "zip"}


def _keyed(df: DataFrame) -> DataFrame:
    """Distinct rows ``id, first, last, birth`` with all parts present, names
    normalised.  Repeats, as in each delivery, are dropped before that."""
    parts = df.select("id", "first", "last", "birth").dropna().distinct()
    return parts.select("id", normalize_name("first").alias("first"), normalize_name("last").alias("last"), "birth")


def patient_candidate_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct ids in the latest delivery sharing normalised first
    and last name and birth date.  Each pair is reported once, with the
    smallest key it shares; the pairs are the output itself, one per pair
    of ids that share a key."""
    extract = read_table(spark, root, "patient_extract")
    rows = loaded_patients(extract, extra=("FIRST", "LAST")).select(
        F.col("patient_id").alias("id"), F.col("FIRST").alias("first"),
        F.col("LAST").alias("last"), F.col("birth_date").alias("birth"))
    keys = _keyed(rows).distinct()
    a = keys.select(F.col("id").alias("id_a"), "first", "last", "birth")
    b = keys.select(F.col("id").alias("id_b"), "first", "last", "birth")
    pairs = a.join(b, ["first", "last", "birth"]).where(F.col("id_a") < F.col("id_b"))
    best = pairs.groupBy("id_a", "id_b").agg(
        F.min(F.struct("birth", "first", "last")).alias("k"))
    return best.select("id_a", "id_b", F.col("k.birth").alias("birth_date"),
                       F.col("k.first").alias("first_name"), F.col("k.last").alias("last_name"))


def _patient_resources(spark: SparkSession, root: str, keep=("bundle_id",)) -> DataFrame:
    return fhir.filter_resource_type(
        fhir.bundle_entries(read_table(spark, root, "fhir_bundles"), keep=keep), "Patient")


def patient_record_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Person clusters over all CSV deliveries and FHIR Patient resources,
    by transitive matching on normalised name and birth date."""
    extract = read_table(spark, root, "patient_extract")
    csv_rows = extract.select(F.col("Id").alias("id"), F.col("FIRST").alias("first"),
                              F.col("LAST").alias("last"),
                              strict_date("BIRTHDATE").alias("birth"))
    fhir_rows = _patient_resources(spark, root).select(
        F.col("resource_id").alias("id"),
        F.try_variant_get("resource", "$.name[0].given[0]", "string").alias("first"),
        F.try_variant_get("resource", "$.name[0].family", "string").alias("last"),
        strict_date(F.try_variant_get("resource", "$.birthDate", "string")).alias("birth"))
    records = csv_rows.unionByName(fhir_rows)
    nodes = records.where(F.col("id").isNotNull()).select("id").distinct()
    links = _keyed(records).select(
        "id", F.xxhash64("first", "last", "birth").alias("h"), "first", "last", "birth")
    links = links.select("id", F.struct("h", "first", "last", "birth").alias("key"))
    components = connected_components(nodes, links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component")
            .select(F.col("id").alias("patient_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))


def patient_golden_record(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """One master record per person over all deliveries.

    Ids that share normalised names and birth date are one person, also through other ids.  Each
    field is the value of the newest delivery that has one (the smallest, if it has several).
    Writes which person each patient id belongs to to the lake table ``patient_persons``."""
    lake = lake or fresh_lake(spark)
    rows = (read_table(spark, root, "patient_extract").where(F.col("Id").isNotNull())
            .withColumn("BIRTHDATE", strict_date("BIRTHDATE")))
    keys = _keyed(rows.select(F.col("Id").alias("id"), F.col("FIRST").alias("first"), F.col("LAST").alias("last"),
                              F.col("BIRTHDATE").alias("birth")))
    persons = connected_components(rows.select(F.col("Id").alias("id")),
                                   keys.select("id", F.struct("first", "last", "birth").alias("key")))
    table_write(persons.select(F.col("id").alias("patient_id"), F.col("component").alias("person_id")),
                f"{lake}/patient_persons")
    persons = table_scan(spark, f"{lake}/patient_persons")

    # Smallest value per delivery first, then the newest delivery that has one.
    smallest = (rows.join(persons, rows["Id"] == persons["patient_id"]).groupBy("person_id", "delivery")
                .agg(*[F.min(c).alias(c) for c in GOLDEN_FIELDS]))
    newest = smallest.groupBy("person_id").agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct("delivery", F.col(c).alias("value")))).alias(c) for c in GOLDEN_FIELDS])
    ids = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids"))
    return newest.join(ids, "person_id").select(
        "person_id", "ids", *[F.col(f"{c}.value").alias(name) for c, name in GOLDEN_FIELDS.items()])


def patient_source_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Presence and field agreement per patient id between the latest CSV
    delivery and the latest FHIR Patient versions."""
    extract = latest_delivery(read_table(spark, root, "patient_extract"))
    csv_side = pick_per_key(
        extract.where(F.col("Id").isNotNull()).select("Id", "BIRTHDATE", "FIRST", "LAST", "GENDER"),
        ["Id"], ["BIRTHDATE", "FIRST", "LAST", "GENDER"], payload=[])
    rows = (_patient_resources(spark, root, keep=("bundle_id", "received_at"))
            .where(F.col("resource_id").isNotNull())
            .select(F.col("resource_id").alias("Id"), "received_at", "bundle_id",
                    (-F.col("entry_index")).alias("neg_index"),
                    F.try_variant_get("resource", "$.birthDate", "string").alias("f_birth"),
                    F.try_variant_get("resource", "$.gender", "string").alias("f_gender"),
                    F.try_variant_get("resource", "$.name[0].given[0]", "string").alias("f_first"),
                    F.try_variant_get("resource", "$.name[0].family", "string").alias("f_last")))
    fhir_side = pick_per_key(rows, ["Id"], ["received_at", "bundle_id", "neg_index"])
    j = (csv_side.withColumn("in_csv", F.lit(True))
         .join(fhir_side.withColumn("in_fhir", F.lit(True)), "Id", "full"))

    def both(*cols: str) -> F.Column:
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return cond

    gender_pairs = (((F.col("GENDER") == "F") & (F.col("f_gender") == "female"))
                    | ((F.col("GENDER") == "M") & (F.col("f_gender") == "male")))
    return j.select(
        F.col("Id").alias("patient_id"),
        F.coalesce("in_csv", F.lit(False)).alias("in_csv"),
        F.coalesce("in_fhir", F.lit(False)).alias("in_fhir"),
        F.when(both("BIRTHDATE", "f_birth"), F.col("BIRTHDATE") == F.col("f_birth"))
        .alias("birth_date_match"),
        F.when(both("GENDER", "f_gender"), gender_pairs).alias("gender_match"),
        F.when(both("FIRST", "LAST", "f_first", "f_last"),
               (F.col("FIRST") == F.col("f_first")) & (F.col("LAST") == F.col("f_last")))
        .alias("name_match"))
