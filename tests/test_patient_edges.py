"""Hand-written CSV edge cases for the ingest transform and the report."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import report
from cohortkit.operators.patients import patients_from_csv
from cohortkit.sources.lake import table_scan, table_write

# Made-up patients, written for these tests.
EDGE_CSV = '''Id,BIRTHDATE,ZIP,FIRST,LAST,RACE,GENDER
001,1980-07-04,02134,Ana,Ruiz,white,F
002,2000-02-29,02135,"Jo ""JJ""","Lee, Jr",asian,M
003,2023-12-31,02136,,Ng,asian,F
004,,02137,Zoë,O'Neil,black,F
005,2025-01-01,02138,Sam,Ito,,
'''


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_moved_table_still_reads(spark, scratch):
    table_write(spark.range(3), f"{scratch}/t")
    os.rename(f"{scratch}/t", f"{scratch}/moved")
    assert table_scan(spark, f"{scratch}/moved").count() == 3


def test_report_invariants(spark, data_dir):
    from cohortkit.plans import patients
    folder = f"{data_dir}/sf0.001"
    total = patients.patient_dashboard_metrics(spark, folder).first()["total_patients"]
    shares = patients.patient_gender_distribution(spark, folder).agg(F.sum("n"), F.sum("share")).first()
    assert shares[0] == total and shares[1] == pytest.approx(1.0)
    hist = patients.patient_age_histogram(spark, folder)
    assert hist.count() <= 20
    dated = patients.age_by_gender(spark, folder).agg(F.sum("dated")).first()[0]
    assert hist.agg(F.sum("n")).first()[0] == dated
