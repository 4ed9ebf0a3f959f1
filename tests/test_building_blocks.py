"""Sources, sinks and column functions used by every job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.functions import (age_years, concat_name, iso_instant, json_element,
                                 json_subdoc, json_text, strip_reference)
from cohortkit.functions.numbers import clean_number
from cohortkit.operators import report
from cohortkit.operators.fhir import json_explode
from cohortkit.operators.patients import project_rename
from cohortkit.sources.lake import model_view, table_replace


def test_json_access(spark):
    df = spark.createDataFrame([('{"name":[{"family":"R","given":["A","B"]}],"n":1.5,"z":null}',)], "j string")
    v = df.select(F.parse_json("j").alias("v"))
    row = v.select(json_text("v", "$.name[0].family").alias("family"),
                   json_element("v", "$.name[0].given", 1, as_text=True).alias("second"),
                   json_text("v", "$.name[0].given").alias("given_text"),
                   json_text("v", "$.n").alias("n"), json_text("v", "$.z").alias("z"),
                   json_text("v", "$.name[3]").alias("missing"),
                   F.to_json(json_subdoc("v", "$.name[0]")).alias("sub")).first()
    assert (row.family, row.second, row.given_text, row.n, row.z, row.missing) == \
        ("R", "B", '["A","B"]', "1.5", None, None)
    assert row.sub == '{"family":"R","given":["A","B"]}'


def test_json_explode(spark):
    df = spark.createDataFrame([(1, '{"entry":[1,{"a":2},null]}'), (2, '{"entry":{}}'), (3, "{bad")],
                               "id int, j string")
    rows = json_explode(df, "j").select("id", "position").collect()
    assert [tuple(r) for r in rows] == [(1, 0), (1, 1), (1, 2)]


def test_scalar_functions(spark):
    df = spark.createDataFrame([("Ana", None, dt.date(1980, 7, 4), "Patient/p1", "2024-01-02T03:04:05Z",
                                 " 98.6")], "f string, l string, d date, r string, t string, v string")
    row = df.select(concat_name("f", "l").alias("name"), age_years("d").alias("age"),
                    strip_reference("r", "urn:uuid:", "Patient/").alias("ref"),
                    iso_instant("t").alias("t"), iso_instant(F.lit("2024-01-02")).alias("bad_t"),
                    clean_number("v").alias("v"), clean_number(F.lit("-1.5")).alias("w")).first()
    assert row.name is None and row.age == 44 and row.ref == "p1"
    assert row.t == dt.datetime(2024, 1, 2, 3, 4, 5) and row.bad_t is None
    assert row.v is None and row.w == -1.5


def test_named_relations_and_projection(spark):
    df = spark.createDataFrame([("1", "x", 3)], "Id string, GENDER string, extra int")
    view = model_view(project_rename(df, {"Id": "patient_id", "GENDER": "gender"}), "stg_test_view")
    assert spark.sql("SELECT patient_id, gender FROM stg_test_view").collect()[0] == ("1", "x")
    assert view.columns == ["patient_id", "gender"]
    table_replace(df, "patients_work")
    assert table_replace(df, "patients_work").count() == 1


def test_report_building_blocks(spark):
    df = spark.createDataFrame([(dt.date(1980, 1, 1), "F"), (None, "M"), (dt.date(2000, 6, 1), "F")],
                               "birth_date date, GENDER string")
    assert report.total_patients(df).first()[0] == 3
    assert report.average_age(df).first()[0] == 34.0
    shares = {r.GENDER: (r.n, r.share) for r in report.gender_distribution(df).collect()}
    assert shares == {"F": (2, 2 / 3), "M": (1, 1 / 3)}
    ages = df.withColumn("age", age_years("birth_date"))
    assert [(r.bin_start, r.n) for r in report.age_histogram(ages).orderBy("bin_start").collect()] == \
        [(24, 1), (44, 1)]
    assert [r.GENDER for r in report.preview(df, 2, ["GENDER", "birth_date"]).collect()] == ["F", "F"]
