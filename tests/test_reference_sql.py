"""Every job with reference SQL returns exactly the reference result."""

from __future__ import annotations

import pytest

from cohortkit.plans import blocks, claims, encounters, fhir, history, hospital, linkage, observations, patients, vitals as vital_plans
from cohortkit.plans.sql import reference_sql
from cohortkit.streaming import bundles, encounters as encounter_stream, observations as obs_stream
from cohortkit.streaming import vitals
from compare import diff, duckdb_connection, duckdb_rows, spark_rows

MODULES = (vitals, vital_plans, blocks, claims, hospital, patients, encounters, fhir, history, linkage, observations, bundles,
           encounter_stream, obs_stream)
SQL = reference_sql()


def job(name: str):
    for module in MODULES:
        found = getattr(module, name, None)
        if found and found.__module__ == module.__name__:
            return found
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference(spark, data_dir, scratch, name, scale):
    folder = f"{data_dir}/{scale}"
    fn = job(name)
    kwargs = {"lake": f"{scratch}/lake"} if "lake" in fn.__code__.co_varnames else {}
    df = fn(spark, folder, **kwargs)
    columns, expected = duckdb_rows(duckdb_connection(folder), SQL[name])
    got = spark_rows(df)
    assert list(df.columns) == list(columns)
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("name", ["vitals_hourly_windows", "vitals_sliding_windows"])
def test_batch_windows_match_reference(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    df = getattr(observations, name)(spark, folder)
    columns, expected = duckdb_rows(duckdb_connection(folder), SQL[name])
    assert spark_rows(df) == expected
