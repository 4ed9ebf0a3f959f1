"""Streaming jobs over landing folders built here: several micro-batches,
redeliveries across batches, and restarts that must add nothing."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from cohortkit.streaming.bundles import fhir_bundle_stream_flatten, flatten_bundles
from cohortkit.streaming.encounters import encounter_stream_upsert, upsert_encounters
from cohortkit.streaming.observations import ingest_observations, observation_stream_ingest
from cohortkit.streaming.vitals import hourly_vital_windows, vitals_hourly_windows, vitals_sliding_windows

T0 = dt.datetime(2024, 5, 1, 8, 0)


def land(spark, df, folder, name, mtime):
    """Write ``df`` as one Parquet file ``name.parquet`` directly in ``folder``."""
    staging = f"{folder}_staging/{name}"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
    target = f"{folder}/{name}.parquet"
    os.rename(os.path.join(staging, part), target)
    os.utime(target, (mtime, mtime))
    return target


# All rows below are made up for these tests.
def obs_rows(items):
    return [(mid, T0, "p1", None, "vital-signs", "VS-001", "Heart rate", value, "/min", "numeric",
             T0 + dt.timedelta(minutes=minutes)) for mid, value, minutes in items]


SCHEMA = ("message_id bigint, DATE timestamp, PATIENT string, ENCOUNTER string, CATEGORY string, "
          "CODE string, DESCRIPTION string, VALUE string, UNITS string, TYPE string, arrived_at timestamp")


def test_observation_ingest_exactly_once(spark, scratch):
    landing = f"{scratch}/landing"
    now = time.time()
    first = spark.createDataFrame(obs_rows([(1, "70", 1), (1, "70", 1), (2, None, 2), (2, "71", 2)]), SCHEMA)
    land(spark, first, landing, "a", now - 100)
    out = ingest_observations(spark, landing, f"{scratch}/lake", f"{scratch}/ck", max_files=1)
    assert sorted((r.message_id, r.VALUE) for r in out.collect()) == [(1, "70"), (2, None)]
    redelivered = spark.createDataFrame(obs_rows([(2, "72", 90), (3, "73", 91)]), SCHEMA)
    land(spark, redelivered, landing, "b", now - 50)
    out = ingest_observations(spark, landing, f"{scratch}/lake", f"{scratch}/ck", max_files=1)
    assert sorted((r.message_id, r.VALUE) for r in out.collect()) == [(1, "70"), (2, None), (3, "73")]
    again = ingest_observations(spark, landing, f"{scratch}/lake", f"{scratch}/ck", max_files=1)
    assert again.count() == 3


def test_observation_redelivered_days_later(spark, scratch):
    landing = f"{scratch}/landing"
    now = time.time()
    land(spark, spark.createDataFrame(obs_rows([(1, "70", 1), (2, "71", 2)]), SCHEMA), landing, "a", now - 100)
    land(spark, spark.createDataFrame(obs_rows([(2, "72", 60 * 24 * 3), (3, "73", 60 * 24 * 3)]), SCHEMA),
         landing, "b", now - 50)
    exact = ingest_observations(spark, landing, f"{scratch}/lake", f"{scratch}/ck", max_files=1)
    assert sorted((r.message_id, r.VALUE) for r in exact.collect()) == [(1, "70"), (2, "71"), (3, "73")]


ENC = ("Id string, START timestamp, STOP timestamp, PATIENT string, ORGANIZATION string, "
       "PROVIDER string, PAYER string, ENCOUNTERCLASS string, CODE string, DESCRIPTION string, "
       "BASE_ENCOUNTER_COST double, TOTAL_CLAIM_COST double, PAYER_COVERAGE double, "
       "REASONCODE string, REASONDESCRIPTION string, ingested_at timestamp")


def enc(i, cost, cover, ingested):
    return (i, T0, T0, "p", "o", None, None, "ambulatory", "c", "d", 1.0, cost, cover, None, None,
            T0 + dt.timedelta(days=ingested))


def test_encounter_upsert_late_corrections(spark, scratch):
    landing = f"{scratch}/landing"
    now = time.time()
    land(spark, spark.createDataFrame([enc("e1", 10.0, 1.0, 0), enc(None, 1.0, 1.0, 0)], ENC),
         landing, "a", now - 100)
    land(spark, spark.createDataFrame([enc("e1", 20.0, 1.0, 5), enc("e2", 5.0, 1.0, 1)], ENC),
         landing, "b", now - 50)
    out = upsert_encounters(spark, landing, f"{scratch}/lake", f"{scratch}/ck", max_files=1)
    assert sorted((r.encounter_id, r.total_claim_cost) for r in out.collect()) == [("e1", 20.0), ("e2", 5.0)]
    land(spark, spark.createDataFrame([enc("e1", 30.0, 1.0, 2), enc("e2", 5.0, 2.0, 1), enc("e3", 1.0, 1.0, 9)],
                                      ENC), landing, "c", now - 10)
    out = upsert_encounters(spark, landing, f"{scratch}/lake", f"{scratch}/ck", max_files=1)
    assert sorted((r.encounter_id, r.total_claim_cost, r.ingested_at.day) for r in out.collect()) == [
        ("e1", 20.0, 6), ("e2", 5.0, 2), ("e3", 1.0, 10)]
    again = upsert_encounters(spark, landing, f"{scratch}/lake", f"{scratch}/ck", max_files=1)
    assert again.count() == 3
    quarantined = spark.read.parquet(f"{scratch}/lake/encounters_stream_quarantine")
    assert quarantined.count() == 1


def test_bundle_stream_tables_per_type(spark, scratch):
    landing = f"{scratch}/landing"
    rows = [(1, '{"entry":[{"resource":{"resourceType":"Patient","id":"a"}},{"resource":{"resourceType":"patient"}}]}',
             "f1", T0), (2, "{bad", "f2", T0)]
    land(spark, spark.createDataFrame(rows, "bundle_id bigint, raw_json_data string, source_file string, "
                                            "received_at timestamp"), landing, "a", time.time() - 10)
    out = flatten_bundles(spark, landing, f"{scratch}/lake", f"{scratch}/ck")
    assert sorted((r.entry_index, r.resource_type, r.resource_id) for r in out.collect()) == [
        (0, "Patient", "a"), (1, "patient", None)]
    assert spark.read.parquet(f"{scratch}/lake/fhir_stream_quarantine").count() == 1
    patients = spark.read.parquet(f"{scratch}/lake/fhir_resources/resource_type=Patient")
    assert [r.resource_id for r in patients.collect()] == ["a"]
    assert flatten_bundles(spark, landing, f"{scratch}/lake", f"{scratch}/ck").count() == 2


def test_hourly_windows_across_batches(spark, scratch):
    landing = f"{scratch}/landing"
    now = time.time()

    def reading(mid, hour, minute, value, arrive_hour, arrive_minute):
        event = T0.replace(hour=hour, minute=minute)
        arrived = T0.replace(hour=arrive_hour, minute=arrive_minute)
        return (mid, event, "p1", None, "vital-signs", "VS-001", "Heart rate", value, "/min", "numeric", arrived)

    first = [reading(1, 10, 5, "70", 10, 6), reading(2, 10, 50, "80", 10, 51), reading(3, 9, 10, "60", 9, 11)]
    second = [reading(4, 10, 30, "90", 12, 30),   # window 10-11 closed at 11:00, 1.5 h late: kept
              reading(5, 9, 40, "99", 12, 30),    # window 9-10 closed at 10:00, 2.5 h late: dropped
              reading(2, 10, 50, "85", 12, 31),   # redelivered copy: ignored
              reading(6, 13, 0, "75", 13, 1)]
    land(spark, spark.createDataFrame(first, SCHEMA), landing, "a", now - 100)
    out = hourly_vital_windows(spark, landing, f"{scratch}/lake")
    assert sorted((r.window_start.hour, r.n) for r in out.collect()) == [(9, 1), (10, 2)]
    land(spark, spark.createDataFrame(second, SCHEMA), landing, "b", now - 50)
    out = hourly_vital_windows(spark, landing, f"{scratch}/lake")
    got = sorted((r.window_start.hour, r.n, r.min_value, r.max_value) for r in out.collect())
    assert got == [(9, 1, 60.0, 60.0), (10, 3, 70.0, 90.0), (13, 1, 75.0, 75.0)]
    closed = sorted(r.window_start.hour for r in spark.read.parquet(f"{scratch}/lake/vitals_hourly").collect())
    assert closed == [9, 10]
    assert hourly_vital_windows(spark, landing, f"{scratch}/lake").count() == 3


def test_windows_survive_text_and_future_readings(spark, scratch):
    landing, now = f"{scratch}/landing", time.time()

    def reading(mid, hour, value, day=1):
        event = T0.replace(day=day, hour=hour)
        return (mid, event, "p1", None, "vital-signs", "VS-001", "Heart rate", value, "/min", "numeric",
                T0.replace(hour=min(hour, 20), minute=5))

    land(spark, spark.createDataFrame([reading(1, 8, "70"), reading(2, 20, "n/a"), reading(3, 20, "71", day=9)], SCHEMA),
         landing, "a", now - 100)
    out = hourly_vital_windows(spark, landing, f"{scratch}/lake")
    assert sorted((r.window_start.day, r.window_start.hour) for r in out.collect()) == [(1, 8), (9, 20)]
    land(spark, spark.createDataFrame([reading(4, 20, "72"), reading(5, 19, "73")], SCHEMA), landing, "b", now - 50)
    out = hourly_vital_windows(spark, landing, f"{scratch}/lake")
    assert sorted((r.window_start.day, r.window_start.hour) for r in out.collect()) == [(1, 8), (1, 19), (1, 20), (9, 20)]


@pytest.mark.parametrize("job", [observation_stream_ingest, encounter_stream_upsert, fhir_bundle_stream_flatten,
                                 vitals_hourly_windows, vitals_sliding_windows])
def test_table_in_one_file_or_a_folder_gives_the_same(spark, scratch, data_dir, job):
    parts = f"{scratch}/parts"
    for table in ("observation_stream", "encounter_extract", "fhir_bundles"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{parts}/{table}.parquet")
    whole, split = job(spark, f"{data_dir}/sf0.001"), job(spark, parts)
    assert whole.count() == split.count() > 0
    keys = [c for c, kind in whole.dtypes if kind in ("string", "bigint", "timestamp")]
    assert whole.select(keys).exceptAll(split.select(keys)).count() == 0
