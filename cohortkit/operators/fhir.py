"""FHIR bundles to relational rows.

A bundle is parsed once into a VARIANT; its top-level ``entry`` array is
exploded into one row per element with the element's zero-based position.
A missing, NULL, empty or non-array ``entry`` gives no rows.  Resources of
different types share one VARIANT column, because one key can change shape
between types (``name`` is an array on Patient and text on Organization).

Parsing is strict when asked: one malformed bundle then fails the job, the
way an all-or-nothing SQL engine does.  Otherwise malformed bundles are left
out here and listed by ``bundle_parse_failures``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import iso_instant, strict_date
from cohortkit.operators.parallel import spread_for_cpu
from cohortkit.functions.json import (json_number, json_number_text, json_text, json_type, parsed_json,
                                      strip_reference)

# Prefixes a subject reference may carry before the patient id.
PATIENT_REF_PREFIXES = ("urn:uuid:", "Patient/")


def parse_bundles(bundles: DataFrame, json_col: str = "raw_json_data",
                  strict: bool = False, spelled: bool = False) -> DataFrame:
    """Add ``doc``, the parsed bundle.  Non-strict parsing drops bundles that
    are not valid JSON (and rows without text).  ``spelled`` keeps the digits of numbers as written."""
    bundles = spread_for_cpu(bundles)
    parsed = bundles.withColumn("doc", parsed_json(bundles, json_col, strict, spelled))
    return parsed if strict else parsed.where(F.col("doc").isNotNull())


def explode_entries(parsed: DataFrame, keep: Sequence[str] = ("bundle_id",)) -> DataFrame:
    """One row per element of each bundle's top-level ``entry`` array:
    ``keep`` columns, ``entry_index``, ``entry`` and ``resource`` (VARIANT),
    ``resource_type`` and ``resource_id`` (text)."""
    entries = parsed.select(
        *keep,
        F.posexplode(F.try_variant_get("doc", "$.entry", "array<variant>"))
        .alias("entry_index", "entry"))
    return entries.select(
        *keep, "entry_index", "entry",
        F.try_variant_get("entry", "$.resource", "variant").alias("resource"),
        json_text("entry", "$.resource.resourceType").alias("resource_type"),
        json_text("entry", "$.resource.id").alias("resource_id"))


def json_explode(df: DataFrame, col: str, path: str = "$.entry", strict: bool = False,
                 out: str = "element", index: str = "position") -> DataFrame:
    """One row per element of the JSON array at ``path`` of the text column
    ``col``, with its zero-based position.  A missing, NULL or non-array
    value gives no rows; malformed text fails the job when ``strict``,
    otherwise gives no rows."""
    return (spread_for_cpu(df)
            .select("*", F.posexplode(F.try_variant_get(parsed_json(df, col, strict), path, "array<variant>"))
                    .alias(index, out)))


def bundle_entries(bundles: DataFrame, json_col: str = "raw_json_data",
                   keep: Sequence[str] = ("bundle_id",), strict: bool = False, spelled: bool = False) -> DataFrame:
    """Parse and explode in one go; see ``parse_bundles`` and ``explode_entries``."""
    return explode_entries(parse_bundles(bundles, json_col, strict, spelled), keep)


def has_resource(entry: Column | str = "entry") -> Column:
    """The element is an object holding a non-null ``resource`` object."""
    resource = F.try_variant_get(entry if isinstance(entry, Column) else F.col(entry),
                                 "$.resource", "variant")
    return F.coalesce(json_type(resource) == "OBJECT", F.lit(False))


def filter_resource_type(entries: DataFrame, resource_type: str) -> DataFrame:
    """Entries whose resource type equals ``resource_type`` exactly; entries
    without a type are dropped."""
    return entries.where(F.col("resource_type") == F.lit(resource_type))


def unnest_resources(bundles: DataFrame, json_col: str = "raw_json_data",
                     resource_type: str = "Patient", keep: Sequence[str] = (),
                     strict: bool = True) -> DataFrame:
    """Bundles to ``(resource_id, resource_content)`` for one resource type:
    the flattening table function every staging model is built on."""
    entries = filter_resource_type(bundle_entries(bundles, json_col, keep, strict), resource_type)
    return entries.select(*keep, "entry_index", "resource_id",
                          F.col("resource").alias("resource_content"))


def patient_fields(resource: str = "resource_content") -> list[Column]:
    """Staging columns of a Patient: first ``name`` entry whatever its use,
    its first given name (NULL when ``given`` is not an array)."""
    r = F.col(resource)
    return [json_text(r, "$.birthDate").alias("birth_date"),
            json_text(r, "$.name[0].family").alias("last_name"),
            json_text(r, "$.name[0].given[0]").alias("first_name"),
            json_text(r, "$.gender").alias("gender")]


def patients_from_fhir(bundles: DataFrame, json_col: str = "raw_json_data",
                       typed: bool = False, strict: bool = True,
                       keep: Sequence[str] = ()) -> DataFrame:
    """The patient staging model: ``patient_id, birth_date, last_name,
    first_name, gender``.  ``birth_date`` is text unless ``typed``, which
    turns exact ``yyyy-MM-dd`` dates into DATE and anything else into NULL."""
    rows = unnest_resources(bundles, json_col, "Patient", keep, strict)
    out = rows.select(*keep, F.col("resource_id").alias("patient_id"), *patient_fields())
    if typed:
        out = out.withColumn("birth_date", strict_date("birth_date"))
    return out


def subject_patient(resource: str = "resource") -> Column:
    """Patient id of a clinical resource's subject reference."""
    return strip_reference(json_text(resource, "$.subject.reference"), *PATIENT_REF_PREFIXES)


def encounter_fields(resource: str = "resource") -> list[Column]:
    r = F.col(resource)
    return [F.col("resource_id").alias("encounter_id"),
            subject_patient(resource).alias("patient_id"),
            json_text(r, "$.status").alias("status"),
            json_text(r, "$.class.code").alias("class_code"),
            json_text(r, "$.type[0].coding[0].code").alias("type_code"),
            iso_instant(json_text(r, "$.period.start")).alias("period_start"),
            iso_instant(json_text(r, "$.period.end")).alias("period_end"),
            strip_reference(json_text(r, "$.serviceProvider.reference"), "Organization/")
            .alias("organization_id")]


def condition_fields(resource: str = "resource") -> list[Column]:
    r = F.col(resource)
    return [F.col("resource_id").alias("condition_id"),
            subject_patient(resource).alias("patient_id"),
            strip_reference(json_text(r, "$.encounter.reference"), "urn:uuid:", "Encounter/")
            .alias("encounter_id"),
            json_text(r, "$.code.coding[0].code").alias("code"),
            json_text(r, "$.code.coding[0].display").alias("display"),
            json_text(r, "$.clinicalStatus.coding[0].code").alias("clinical_status"),
            iso_instant(json_text(r, "$.onsetDateTime")).alias("onset")]


def observation_fields(resource: str = "resource") -> list[Column]:
    """Observation columns; ``value`` only for a JSON number (a quoted number
    stays NULL), ``value_text`` its digits."""
    r = F.col(resource)
    return [F.col("resource_id").alias("observation_id"),
            subject_patient(resource).alias("patient_id"),
            json_text(r, "$.code.coding[0].code").alias("code"),
            json_text(r, "$.category[0].coding[0].code").alias("category"),
            iso_instant(json_text(r, "$.effectiveDateTime")).alias("effective"),
            json_number(r, "$.valueQuantity.value").alias("value"),
            json_number_text(r, "$.valueQuantity.value").alias("value_text"),
            json_text(r, "$.valueQuantity.unit").alias("unit")]


def bundle_parse_failures(bundles: DataFrame, json_col: str = "raw_json_data",
                          keep: Sequence[str] = ("bundle_id", "source_file", "received_at")) -> DataFrame:
    """Bundles that cannot be flattened, with a reason: ``malformed_json``,
    or ``no_entry_array`` when the document is not an object or its ``entry``
    is missing, NULL or not an array.  An empty array is fine."""
    bundles = spread_for_cpu(bundles)
    reason = parse_failure_reason(parsed_json(bundles, json_col))
    return (bundles.select(*keep, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def parse_failure_reason(doc: Column) -> Column:
    """Why a parsed bundle (NULL: not valid JSON) cannot be flattened,
    or NULL when it can."""
    return (F.when(doc.isNull(), F.lit("malformed_json"))
            .when(F.try_variant_get(doc, "$.entry", "array<variant>").isNull(), F.lit("no_entry_array")))
