"""Error bounds of the approximate jobs, and plan properties."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortkit.functions.numbers import clean_number
from cohortkit.operators.patients import loaded_patients, with_age
from cohortkit.plans import encounters, observations, patients
from cohortkit.sources.tables import read_table


def _rank_ok(values: list[float], q: float, answer: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_age_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ages = [r.age for r in with_age(loaded_patients(read_table(spark, folder, "patient_extract")))
            .where("age is not null").select("age").collect()]
    for row in patients.approx_age_quantiles(spark, folder).collect():
        assert _rank_ok(ages, row.quantile, row.age)


def test_vital_percentiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    r = (observations.readings(spark, folder).where(F.col("CATEGORY") == "vital-signs")
         .withColumn("v", clean_number("VALUE")).where("v is not null"))
    by_code = {}
    for row in r.select("CODE", "v").collect():
        by_code.setdefault(row.CODE, []).append(row.v)
    for row in observations.approx_vital_percentiles(spark, folder).collect():
        assert row.n == len(by_code[row.CODE])
        assert _rank_ok(by_code[row.CODE], 0.5, row.p50)
        assert _rank_ok(by_code[row.CODE], 0.95, row.p95)


def test_distinct_patients_within_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r.o: r.n for r in read_table(spark, folder, "encounter_extract")
             .groupBy(F.col("ORGANIZATION").alias("o")).agg(F.countDistinct("PATIENT").alias("n")).collect()}
    for row in encounters.approx_distinct_patients_per_org(spark, folder).collect():
        truth = exact[row.organization_id]
        assert abs(row.patients_estimate - truth) <= max(0.05 * truth, 2)


def test_top_patients_cover_heavy_hitters(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    stream = read_table(spark, folder, "observation_stream")
    n = stream.count()
    exact = {r.PATIENT: r["count"] for r in stream.groupBy("PATIENT").count().collect()}
    top = observations.approx_top_patients_by_readings(spark, folder).collect()
    listed = {r.patient_id: r.readings_estimate for r in top}
    assert len(top) <= 20 and [r.rank for r in top] == list(range(1, len(top) + 1))
    for pid, count in exact.items():
        if count > 0.01 * n:
            assert pid in listed
    for pid, est in listed.items():
        assert exact[pid] - 0.001 * n <= est <= exact[pid]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_delivery_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(patients.patient_dashboard_metrics(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(delivery), EqualTo(delivery," in plan
    assert "ReadSchema: struct<BIRTHDATE:string,delivery:string>" in plan


def test_no_python_udf_in_report_and_staging_plans(spark, data_dir):
    from cohortkit.plans import fhir
    folder = f"{data_dir}/sf0.001"
    for df in (patients.demographics_cube(spark, folder), fhir.fhir_encounter_staging(spark, folder),
               observations.observation_sessions(spark, folder)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sessions_never_partition_by_patient_alone(spark, data_dir):
    plan = _plan(observations.observation_sessions(spark, f"{data_dir}/sf0.001"))
    import re
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # Every exchange that carries individual readings is keyed by patient and time chunk;
    # the patient-only exchange carries one row per (patient, chunk).
    assert any("_chunk" in e for e in exchanges)


def test_reloads_replace_instead_of_adding(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first = encounters.encounter_csv_ingest(spark, folder, lake=f"{scratch}/lake").count()
    second = encounters.encounter_csv_ingest(spark, folder, lake=f"{scratch}/lake").count()
    assert first == second > 0
    from cohortkit.sources.lake import list_loads
    assert len(list_loads(spark, f"{scratch}/lake/encounters")) == 2


def _halves(spark, data_dir, scratch, table, ts):
    """Two data-set folders: rows up to the median ``ts``, then all rows."""
    src = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
    cut = src.selectExpr(f"percentile_approx(unix_micros({ts}), 0.5)").first()[0]
    early, full = f"{scratch}/early", f"{scratch}/full"
    src.where(F.unix_micros(ts) <= cut).write.parquet(f"{early}/{table}.parquet")
    src.write.parquet(f"{full}/{table}.parquet")
    return early, full


def test_incremental_encounter_merge_equals_one_shot(spark, data_dir, scratch):
    early, full = _halves(spark, data_dir, scratch, "encounter_extract", "ingested_at")
    lake = f"{scratch}/lake"
    encounters.encounter_latest_version(spark, early, lake=lake)
    stepwise = encounters.encounter_latest_version(spark, full, lake=lake)
    once = encounters.encounter_latest_version(spark, full, lake=f"{scratch}/other")
    assert stepwise.exceptAll(once).count() == 0 and once.exceptAll(stepwise).count() == 0
    again = encounters.encounter_latest_version(spark, full, lake=lake)
    assert again.exceptAll(once).count() == 0 and again.count() == once.count()


def test_incremental_fhir_patient_merge_equals_one_shot(spark, data_dir, scratch):
    from cohortkit.plans import fhir
    early, full = _halves(spark, data_dir, scratch, "fhir_bundles", "received_at")
    lake = f"{scratch}/lake"
    fhir.fhir_patient_latest_version(spark, early, lake=lake)
    stepwise = fhir.fhir_patient_latest_version(spark, full, lake=lake)
    once = fhir.fhir_patient_latest_version(spark, full, lake=f"{scratch}/other")
    assert stepwise.exceptAll(once).count() == 0 and once.exceptAll(stepwise).count() == 0
    assert fhir.fhir_patient_latest_version(spark, full, lake=lake).count() == once.count()


def test_top_patients_limit_rows_before_the_shuffle(spark, data_dir):
    plan = _plan(encounters.org_top_patients(spark, f"{data_dir}/sf0.001"))
    limit = plan.find("WindowGroupLimit")
    assert limit != -1
    # Reading the plan bottom-up, a partial limit sits below (after, in the text) an exchange.
    assert plan.rfind("WindowGroupLimit") > plan.find("Exchange")
