"""More jobs without reference SQL, against plain-Python versions."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from brute import entries, get, instant, resource_type, rows, strict_date, strip, text
from cohortkit.plans import encounters, fhir, linkage, vitals
from cohortkit.sources.lake import table_scan
from test_brute_force import same

SCALES = ["sf0.001", "odd"]


def _latest_encounters(folder):
    best = {}
    for r in rows(folder, "encounter_extract"):
        if r["Id"] is None:
            continue
        rank = (r["ingested_at"], r["TOTAL_CLAIM_COST"], r["PAYER_COVERAGE"])
        if r["Id"] not in best or rank > best[r["Id"]][0]:
            best[r["Id"]] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def _conditions(folder):
    out = set()
    for _, _, e in entries(folder):
        if resource_type(e) == "Condition":
            code = text(get(e, "resource", "code", "coding", 0, "code"))
            pid = strip(text(get(e, "resource", "subject", "reference")), "urn:uuid:", "Patient/")
            if code is not None and pid is not None:
                out.add((pid, code))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_condition_reports(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    births = {}
    for _, _, e in entries(folder):
        if resource_type(e) == "Patient":
            pid, born = text(get(e, "resource", "id")), strict_date(text(get(e, "resource", "birthDate")))
            if pid is not None and born is not None:
                births[pid] = max(births.get(pid, born), born)
    band = {p: (2024 - b.year) // 10 * 10 for p, b in births.items()}
    in_band = Counter(band.values())
    conditions = _conditions(folder)
    holders = defaultdict(set)
    for pid, code in conditions:
        if pid in band:
            holders[(band[pid], code)].add(pid)
    same(fhir.condition_prevalence_by_age_band(spark, folder).collect(),
         [(b, c, len(p), in_band[b], len(p) / in_band[b]) for (b, c), p in holders.items()])

    codes = defaultdict(set)
    for pid, code in conditions:
        codes[pid].add(code)
    per_code, per_pair = Counter(), Counter()
    for cs in codes.values():
        per_code.update(cs)
        per_pair.update(combinations(sorted(cs), 2))
    same(fhir.condition_cooccurrence(spark, folder).collect(),
         [(a, b, n, per_code[a], per_code[b], n / (per_code[a] + per_code[b] - n))
          for (a, b), n in per_pair.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_fhir_dashboard_and_checks(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    patients = [get(e, "resource") for _, _, e in entries(folder) if resource_type(e) == "Patient"]
    genders = Counter(text(get(p, "gender")) for p in patients)
    years = defaultdict(list)
    for p in patients:
        born = strict_date(text(get(p, "birthDate")))
        if born is not None:
            years[text(get(p, "gender"))].append(born.year)
    all_years = [y for ys in years.values() for y in ys]
    overall = 2024 - sum(all_years) / len(all_years) if all_years else None
    same(fhir.fhir_dashboard_metrics(spark, folder).collect(),
         [(g, n, len(patients), overall, (2024 - sum(years[g]) / len(years[g])) if years[g] else None)
          for g, n in genders.items()])

    ids = Counter(text(get(p, "id")) for p in patients)
    repeated = sum(1 for i, n in ids.items() if i is not None and n > 1)
    nulls = ids[None]
    same(fhir.fhir_staging_checks(spark, folder).collect(),
         [("unique", "patient_id", repeated, "pass" if repeated == 0 else "fail"),
          ("not_null", "patient_id", nulls, "pass" if nulls == 0 else "fail"),
          ("column_type", "birth_date", 1, "fail")])
    assert [tuple(r) for r in fhir.birth_date_type_check(spark, folder).collect()] == \
        [("birth_date", "date", "string")]

    unnested = [(b["bundle_id"], i, text(get(e, "resource", "id")),
                 json.dumps(get(e, "resource"), sort_keys=True))
                for b, i, e in entries(folder) if resource_type(e) == "Encounter"]
    got = [(r.bundle_id, r.entry_index, r.resource_id, json.dumps(json.loads(r.resource_content), sort_keys=True))
           for r in fhir.fhir_resource_unnest(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(unnested, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_source_reconciliations(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    extract = _latest_encounters(folder)
    best = {}
    for b, i, e in entries(folder):
        rid = text(get(e, "resource", "id"))
        if resource_type(e) == "Encounter" and rid is not None:
            rank = (b["received_at"], b["bundle_id"], -i)
            if rid not in best or rank > best[rid][0]:
                best[rid] = (rank, get(e, "resource"))
    expected = []
    for eid in set(extract) | set(best):
        x, f = extract.get(eid), best.get(eid, (None, None))[1]
        f_start = instant(text(get(f, "period", "start"))) if f else None
        f_class = text(get(f, "class", "code")) if f else None
        x_start = x["START"].replace(tzinfo=None) if x and x["START"] else None
        x_class = x["ENCOUNTERCLASS"] if x else None
        expected.append((eid, x is not None, f is not None,
                         (x_start == f_start) if x_start is not None and f_start is not None else None,
                         (x_class == f_class) if x_class is not None and f_class is not None else None))
    same(fhir.encounter_source_reconcile(spark, folder).collect(), expected)

    records = rows(folder, "patient_extract")
    latest = max(r["delivery"] for r in records)

    def key(r):
        return tuple((r[c] is not None, r[c] or "") for c in ("BIRTHDATE", "FIRST", "LAST", "GENDER"))

    csv = {}
    for r in records:
        if r["delivery"] == latest and r["Id"] is not None:
            if r["Id"] not in csv or key(r) > key(csv[r["Id"]]):
                csv[r["Id"]] = r
    fh = {}
    for b, i, e in entries(folder):
        rid = text(get(e, "resource", "id"))
        if resource_type(e) == "Patient" and rid is not None:
            rank = (b["received_at"], b["bundle_id"], -i)
            if rid not in fh or rank > fh[rid][0]:
                fh[rid] = (rank, get(e, "resource"))
    expected = []
    for pid in set(csv) | set(fh):
        c, f = csv.get(pid), fh.get(pid, (None, None))[1]
        fb = text(get(f, "birthDate")) if f else None
        fg = text(get(f, "gender")) if f else None
        ff, fl = (text(get(f, "name", 0, "given", 0)), text(get(f, "name", 0, "family"))) if f else (None, None)
        cb, cg, cf, cl = (c["BIRTHDATE"], c["GENDER"], c["FIRST"], c["LAST"]) if c else (None,) * 4
        expected.append((pid, c is not None, f is not None,
                         (cb == fb) if cb is not None and fb is not None else None,
                         ((cg, fg) in (("F", "female"), ("M", "male"))) if cg is not None and fg is not None else None,
                         (cf == ff and cl == fl) if None not in (cf, cl, ff, fl) else None))
    same(linkage.patient_source_reconcile(spark, folder).collect(), expected)


def test_claim_cost_model_matches_numpy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    train = [r for r in _latest_encounters(folder).values()
             if r["TOTAL_CLAIM_COST"] is not None and r["STOP"] is not None and r["STOP"] >= r["START"]]
    classes = sorted({r["ENCOUNTERCLASS"] for r in train} - {"ambulatory"})
    x = np.array([[1.0, (r["STOP"] - r["START"]).total_seconds() / 3600]
                  + [1.0 if r["ENCOUNTERCLASS"] == c else 0.0 for c in classes] for r in train])
    y = np.array([r["TOTAL_CLAIM_COST"] for r in train])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.term: r.coefficient for r in encounters.claim_cost_model(spark, folder).collect()}
    want = dict(zip(["intercept", "hours", *classes], beta))
    assert set(got) == set(want)
    for term, value in want.items():
        assert math.isclose(got[term], value, rel_tol=1e-6, abs_tol=1e-6), term


def _first_copies(folder):
    best = {}
    for r in rows(folder, "observation_stream"):
        rank = (r["arrived_at"], r["VALUE"] is not None, r["VALUE"] or "", r["CODE"], r["DATE"], r["PATIENT"])
        if r["message_id"] not in best or rank < best[r["message_id"]][0]:
            best[r["message_id"]] = (rank, r)
    return [r for _, r in best.values()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hypertension_control(spark, data_dir, scratch, scale):
    folder = f"{data_dir}/{scale}"
    latest = {}
    for r in _first_copies(folder):
        if r["DATE"].year == 2024 and r["VALUE"] and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", r["VALUE"]):
            key = r["PATIENT"], r["CODE"]
            latest[key] = max(latest.get(key, ()), (r["DATE"], r["message_id"], float(r["VALUE"])))
    expected = {}
    for _, _, e in entries(folder):
        resource = get(e, "resource")
        patient = strip(text(get(resource, "subject", "reference")), "urn:uuid:", "Patient/")
        if (resource_type(e), text(get(resource, "code", "coding", 0, "code")),
                text(get(resource, "clinicalStatus", "coding", 0, "code"))) == ("Condition", "C0102", "active") and patient is not None:
            high, low = (latest.get((patient, c), (None,))[-1] for c in ("VS-002", "VS-003"))
            status = ("high" if (high or 0) >= 140 or (low or 0) >= 90 else
                      "unknown" if high is None or low is None else "controlled")
            expected[patient] = (patient, high, low, status)
    got = vitals.hypertension_control(spark, folder, lake=scratch).collect()
    same(got, expected.values())
    share = table_scan(spark, f"{scratch}/hypertension_control_share").first()
    assert (share.patients, share.controlled) == (len(got), sum(r.status == "controlled" for r in got))


def test_encounter_repair_writes_every_reading(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    repaired = {r.message_id: r.encounter_id for r in vitals.observation_encounter_repair(spark, folder, lake=scratch).collect()}
    written = {r.message_id: r.ENCOUNTER for r in table_scan(spark, f"{scratch}/observations_completed").collect()}
    assert written == {r["message_id"]: r["ENCOUNTER"] or repaired[r["message_id"]] for r in _first_copies(folder)}
    assert any(repaired.values())
