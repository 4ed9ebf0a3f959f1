"""The command line finds every job and runs one."""

from __future__ import annotations

from cohortkit.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    for job in ("patient_dashboard_metrics", "fhir_encounter_staging", "vitals_hourly_windows",
                "encounter_stream_upsert", "json_explode", "patient_record_linkage"):
        assert job in names
    assert len(names) >= 95


def test_runs_a_job_to_parquet(spark, data_dir, scratch):
    assert main(["patient_gender_distribution", f"{data_dir}/sf0.001", "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
