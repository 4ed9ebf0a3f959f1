"""Hand-written bundle edge cases for the FHIR flattening."""

from __future__ import annotations

import pytest

from cohortkit.operators import fhir
from cohortkit.operators.checks import check_column_type, check_not_null, check_unique
from cohortkit.sources.bundles import bundle_scan

# Made-up bundles, written for these tests.
BUNDLES = [
    '{"entry":[{"resource":{"resourceType":"Patient","id":"a","birthDate":"1980-07-04","gender":"female",'
    '"name":[{"family":"Ruiz","given":["Ana","Maria"]},{"family":"Soto"}]}},'
    '{"resource":{"resourceType":"Organization","id":"o1","name":"Clinic"}}]}',
    '{"entry":[{"resource":{"resourceType":"Patient","id":"b","birthDate":"1975","gender":null,"name":[]}},'
    '{"request":{}},null]}',
    '{"entry":[{"resource":{"resourceType":"Patient","id":"a","name":[{"family":"Ng","given":"Al"}]}},'
    '{"resource":{"resourceType":"patient","id":"x"}}]}',
    '{"entry":[{"resource":{"resourceType":"Patient","gender":"male"}}]}',
    '{"entry":[]}',
    '{"entry":{"resource":{"resourceType":"Patient","id":"y"}}}',
    '{}',
]
EXPECTED = [
    ("a", "1980-07-04", "Ruiz", "Ana", "female"),
    ("b", "1975", None, None, None),
    ("a", None, "Ng", None, None),
    (None, None, None, None, "male"),
]


def bundles(spark, extra=()):
    rows = [(i, text) for i, text in enumerate([*BUNDLES, *extra])]
    return spark.createDataFrame(rows, "bundle_id bigint, raw_json_data string")


def test_patient_staging(spark):
    staging = fhir.patients_from_fhir(bundles(spark))
    assert sorted(map(tuple, staging.collect()), key=str) == sorted(EXPECTED, key=str)
    assert [tuple(r) for r in check_unique(staging, "patient_id").collect()] == [("a", 2)]
    assert check_not_null(staging, "patient_id").first()["gender"] == "male"
    assert check_column_type(staging, "birth_date", "date").count() == 1
    typed = fhir.patients_from_fhir(bundles(spark), typed=True)
    assert check_column_type(typed, "birth_date", "date").count() == 0
    assert typed.where("patient_id = 'b'").first()["birth_date"] is None


def test_malformed_bundle_fails_unless_lenient(spark):
    with pytest.raises(Exception):
        fhir.patients_from_fhir(bundles(spark, ["{bad"])).collect()
    lenient = fhir.patients_from_fhir(bundles(spark, ["{bad"]), strict=False)
    assert lenient.count() == 4
    failures = fhir.bundle_parse_failures(bundles(spark, ["{bad", "[1]"]), keep=("bundle_id",))
    reasons = {r.bundle_id: r.reason for r in failures.collect()}
    assert reasons == {5: "no_entry_array", 6: "no_entry_array", 7: "malformed_json",
                       8: "no_entry_array"}


def test_entries_keep_positions_and_nulls(spark):
    entries = fhir.bundle_entries(bundles(spark)).where("bundle_id = 1").orderBy("entry_index")
    rows = entries.select("entry_index", "resource_type", fhir.has_resource("entry").alias("h")).collect()
    assert [tuple(r) for r in rows] == [(0, "Patient", True), (1, None, False), (2, None, False)]


def test_indented_bundle_file(spark, scratch):
    import json
    path = f"{scratch}/bundle.json"
    with open(path, "w") as f:
        json.dump(json.loads(BUNDLES[0]), f, indent=2)
    staging = fhir.patients_from_fhir(bundle_scan(spark, path))
    assert [tuple(r) for r in staging.collect()] == [EXPECTED[0]]


def test_single_parse_per_bundle(spark):
    plan = fhir.patients_from_fhir(bundles(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parse_json") <= 1


def test_condition_onset_before_birth(spark, scratch):
    import datetime as dt
    import json
    import os

    from cohortkit.plans.fhir import condition_onset_before_birth

    def bundle(bid, received, entries):
        return (bid, json.dumps({"entry": [{"resource": e} for e in entries]}), "f", received)

    # Made-up patients and conditions, written for this test.
    rows = [
        bundle(1, dt.datetime(2024, 1, 1), [
            {"resourceType": "Patient", "id": "p1", "birthDate": "1990-05-01"},
            {"resourceType": "Condition", "id": "c1", "subject": {"reference": "urn:uuid:p1"},
             "code": {"coding": [{"code": "X"}]}, "onsetDateTime": "1990-04-30T23:00:00Z"},
            {"resourceType": "Condition", "id": "c2", "subject": {"reference": "Patient/p1"},
             "onsetDateTime": "1990-05-01T00:00:00Z"}]),
        bundle(2, dt.datetime(2024, 6, 1), [
            {"resourceType": "Patient", "id": "p1", "birthDate": "1991-01-01"},
            {"resourceType": "Condition", "id": "c3", "subject": {"reference": "urn:uuid:p2"},
             "onsetDateTime": "1900-01-01T00:00:00Z"}]),
    ]
    folder = f"{scratch}/data"
    os.makedirs(folder)
    spark.createDataFrame(rows, "bundle_id bigint, raw_json_data string, source_file string, "
                                "received_at timestamp").coalesce(1).write.parquet(f"{folder}/fhir_bundles.parquet")
    got = sorted((r.condition_id, r.birth_date) for r in condition_onset_before_birth(spark, folder).collect())
    assert got == [("c1", dt.date(1991, 1, 1)), ("c2", dt.date(1991, 1, 1))]


def test_document_with_repeated_key_is_not_malformed(spark):
    # Made up for this test: of the repeated key, the last value counts.
    twice = spark.createDataFrame([(1, '{"entry":[],"entry":[{"resource":{"resourceType":"Patient","id":"z"}}]}')],
                                  "bundle_id bigint, raw_json_data string")
    assert fhir.bundle_parse_failures(twice, keep=["bundle_id"]).count() == 0
    assert [r.patient_id for r in fhir.patients_from_fhir(twice, strict=False).collect()] == ["z"]


@pytest.mark.parametrize("number", ["20", "20.0", "0.0005", "12345678.9", "-3.25"])
def test_observation_value_keeps_its_digits(spark, number):
    from cohortkit.functions.json import json_number_text
    from pyspark.sql import functions as F
    doc = spark.range(1).select(F.parse_json(F.lit('{"v": %s}' % number)).alias("doc"))
    assert doc.select(json_number_text("doc", "$.v")).first()[0] == number


def test_numbers_keep_their_spelling(spark):
    from cohortkit.functions.json import json_number, json_number_text, json_text, parsed_json
    numbers = ["20.0", "98.60", "1.50e2", "-0.10", "7", "2E5", "0.0", "-12"]
    texts = [f'{{"v": {n}, "in text: 1.50": "a \\" 2.50, [3.0]", "all": [{n},{{"k":{n}}}]}}' for n in numbers]
    df = spark.createDataFrame(list(enumerate(texts)) + [(90, '{"v": "98.60"}'), (91, '{"v": 1.}'), (92, None), (93, '{"v": null}')], "i int, t string")
    found = df.select("i", parsed_json(df, "t", spelled=True).alias("doc")).select(
        "i", json_text("doc", "$.v").alias("text"), json_number_text("doc", "$.v").alias("digits"), json_number("doc", "$.v").alias("value"),
        json_text("doc", "$.all").alias("array"), json_text("doc", "$['in text: 1.50']").alias("quoted")).orderBy("i").collect()
    for r, n in zip(found, numbers):
        assert (r.text, r.digits, r.value, r.array, r.quoted) == (n, n, float(n), f'[{n},{{"k":{n}}}]', 'a " 2.50, [3.0]')
    assert [(r.text, r.digits, r.value) for r in found[len(numbers):]] == [("98.60", None, None), (None, None, None), (None, None, None), (None, None, None)]
