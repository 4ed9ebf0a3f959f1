"""Next admissions and care pathways on small made-up tables."""

from __future__ import annotations

import datetime as dt

from cohortkit.operators.intervals import next_start
from cohortkit.plans import hospital
from pyspark.sql import functions as F


def day(n: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_next_start_skips_the_stay_itself(spark):
    stays = spark.createDataFrame(
        [("a", 1, day(0), day(2)),     # followed at its very stop
         ("a", 2, day(2), day(2)),     # empty: the next one months later
         ("a", 3, day(100), None),
         ("b", 4, day(5), day(5)),     # two empty stays at one moment follow each other
         ("b", 5, day(5), day(5)),
         ("c", 6, day(1), day(9))],
        "patient string, id int, start timestamp, stop timestamp")
    found = next_start(stays, "patient", "start", "stop", F.col("stop").isNotNull(), ["id"])
    assert {r.id: r.next_start for r in found.collect()} == {1: day(2), 2: day(100), 4: day(5), 5: day(5), 6: None}


def _encounters(spark, folder, visits):
    rows = [(f"e{i}", patient, code, day(n), day(n), 1.0, 0.0) for i, (patient, code, n) in enumerate(visits)]
    spark.createDataFrame(rows, "Id string, PATIENT string, REASONCODE string, START timestamp, ingested_at timestamp, "
                                "TOTAL_CLAIM_COST double, PAYER_COVERAGE double").write.parquet(f"{folder}/encounter_extract.parquet")


def test_pathways_of_any_length_without_simultaneous_problems(spark, scratch):
    chain = [f"c{i:02}" for i in range(12)]
    visits = [(f"p{p}", code, n) for p in range(5) for n, code in enumerate(chain)]
    visits += [(f"p{p}", "same", 11) for p in range(5)]
    _encounters(spark, scratch, visits)
    found = {r.pathway: r.patients for r in hospital.care_pathways(spark, scratch).collect()}
    assert found[" > ".join(chain)] == 5 and found["c00 > same"] == 5
    assert not any("c11 > same" in p or "same > " in p for p in found)
    # Every choice of two or more of the twelve; "same" can only end one of the first eleven.
    assert len(found) == (2**12 - 12 - 1) + (2**11 - 1)


def test_no_pathways_without_problems(spark, scratch):
    _encounters(spark, scratch, [("p", None, 0)])
    assert hospital.care_pathways(spark, scratch).count() == 0
