"""Jobs without reference SQL against plain-Python versions of the same rules."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from brute import (entries, get, instant, normalize, parse, resource_type, rows, strict_date,
                   strip, text)
from cohortkit.plans import fhir, history, linkage

SCALES = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, float):
        return round(v, 6)
    return v


def same(df_rows, expected):
    got = sorted((tuple(_norm(x) for x in r) for r in df_rows), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_entry_explode(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    expected = [(b["bundle_id"], i, resource_type(e), text(get(e, "resource", "id")),
                 isinstance(get(e, "resource"), dict)) for b, i, e in entries(folder)]
    same(fhir.fhir_entry_explode(spark, folder).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_type_counts_and_failures(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    counts, bundles = Counter(), defaultdict(set)
    for b, _, e in entries(folder):
        counts[resource_type(e)] += 1
        bundles[resource_type(e)].add(b["bundle_id"])
    same(fhir.fhir_resource_type_counts(spark, folder).collect(),
         [(t, n, len(bundles[t])) for t, n in counts.items()])
    failures = []
    for b in rows(folder, "fhir_bundles"):
        doc = parse(b["raw_json_data"])
        if doc is None:
            failures.append((b["bundle_id"], "malformed_json"))
        elif not isinstance(get(doc, "entry"), list):
            failures.append((b["bundle_id"], "no_entry_array"))
    got = [(r.bundle_id, r.reason) for r in fhir.fhir_bundle_parse_failures(spark, folder).collect()]
    assert sorted(got) == sorted(failures)


@pytest.mark.parametrize("scale", SCALES)
def test_resource_staging(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    enc, cond, obs, pat = [], [], [], []
    for b, _, e in entries(folder):
        r, t, bid = get(e, "resource"), resource_type(e), b["bundle_id"]
        subject = strip(text(get(r, "subject", "reference")), "urn:uuid:", "Patient/")
        if t == "Encounter":
            enc.append((bid, text(get(r, "id")), subject, text(get(r, "status")),
                        text(get(r, "class", "code")), text(get(r, "type", 0, "coding", 0, "code")),
                        instant(text(get(r, "period", "start"))), instant(text(get(r, "period", "end"))),
                        strip(text(get(r, "serviceProvider", "reference")), "Organization/")))
        elif t == "Condition":
            cond.append((bid, text(get(r, "id")), subject,
                         strip(text(get(r, "encounter", "reference")), "urn:uuid:", "Encounter/"),
                         text(get(r, "code", "coding", 0, "code")),
                         text(get(r, "code", "coding", 0, "display")),
                         text(get(r, "clinicalStatus", "coding", 0, "code")),
                         instant(text(get(r, "onsetDateTime")))))
        elif t == "Observation":
            v = get(r, "valueQuantity", "value")
            number = isinstance(v, (int, float)) and not isinstance(v, bool)
            obs.append((bid, text(get(r, "id")), subject, text(get(r, "code", "coding", 0, "code")),
                        text(get(r, "category", 0, "coding", 0, "code")),
                        instant(text(get(r, "effectiveDateTime"))), float(v) if number else None,
                        text(v) if number else None, text(get(r, "valueQuantity", "unit"))))
        elif t == "Patient":
            given = get(r, "name", 0, "given")
            pat.append((bid, text(get(r, "id")), strict_date(text(get(r, "birthDate"))),
                        text(get(r, "name", 0, "family")),
                        text(get(given, 0)) if isinstance(given, list) else None, text(get(r, "gender"))))
    same(fhir.fhir_encounter_staging(spark, folder).collect(), enc)
    same(fhir.fhir_condition_staging(spark, folder).collect(), cond)
    same(fhir.fhir_observation_staging(spark, folder).collect(), obs)
    same(fhir.fhir_patient_staging_typed(spark, folder).collect(), pat)


@pytest.mark.parametrize("scale", SCALES)
def test_reference_integrity_and_latest_patient(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    all_entries = list(entries(folder))
    known = {text(get(e, "resource", "id")) for _, _, e in all_entries if resource_type(e) == "Patient"}
    dangling = []
    for b, i, e in all_entries:
        if resource_type(e) in ("Encounter", "Condition", "Observation"):
            ref = strip(text(get(e, "resource", "subject", "reference")), "urn:uuid:", "Patient/")
            if ref is None or ref not in known:
                dangling.append((b["bundle_id"], i, resource_type(e), text(get(e, "resource", "id")), ref))
    same(fhir.fhir_reference_integrity(spark, folder).collect(), dangling)

    best, versions = {}, Counter()
    for b, i, e in all_entries:
        pid = text(get(e, "resource", "id"))
        if resource_type(e) != "Patient" or pid is None:
            continue
        versions[pid] += 1
        rank = (b["received_at"], b["bundle_id"], -i)
        if pid not in best or rank > best[pid][0]:
            best[pid] = (rank, b, get(e, "resource"))
    expected = []
    for pid, (_, b, r) in best.items():
        given = get(r, "name", 0, "given")
        expected.append((pid, b["bundle_id"], versions[pid], text(get(r, "birthDate")),
                         text(get(r, "name", 0, "family")),
                         text(get(given, 0)) if isinstance(given, list) else None, text(get(r, "gender"))))
    got = [(r.patient_id, r.bundle_id, r.versions, r.birth_date, r.last_name, r.first_name, r.gender)
           for r in fhir.fhir_patient_latest_version(spark, folder).collect()]
    same(got, expected)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("scale", SCALES)
def test_record_linkage_and_candidates(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    records = [(r["Id"], r["FIRST"], r["LAST"], strict_date(r["BIRTHDATE"]))
               for r in rows(folder, "patient_extract")]
    for _, _, e in entries(folder):
        if resource_type(e) == "Patient":
            r = get(e, "resource")
            records.append((text(get(r, "id")), text(get(r, "name", 0, "given", 0)),
                            text(get(r, "name", 0, "family")), strict_date(text(get(r, "birthDate")))))
    nodes = {r[0] for r in records if r[0] is not None}
    by_key = defaultdict(set)
    for pid, first, last, birth in records:
        if pid is not None and first is not None and last is not None and birth is not None:
            by_key[(normalize(first), normalize(last), birth)].add(pid)
    pairs = [(min(ids), i) for ids in by_key.values() for i in ids]
    comp = _union_find(pairs, nodes)
    size = Counter(comp.values())
    same(linkage.patient_record_linkage(spark, folder).collect(),
         [(n, c, size[c]) for n, c in comp.items()])

    extract = rows(folder, "patient_extract")
    latest = max(r["delivery"] for r in extract)
    keys = defaultdict(set)
    for r in extract:
        birth = strict_date(r["BIRTHDATE"])
        if r["delivery"] != latest or r["BIRTHDATE"] is not None and birth is None:
            continue
        if None in (r["Id"], r["FIRST"], r["LAST"], birth):
            continue
        keys[(birth, normalize(r["FIRST"]), normalize(r["LAST"]))].add(r["Id"])
    best = {}
    for key, ids in keys.items():
        for a in ids:
            for b in ids:
                if a < b and ((a, b) not in best or key < best[(a, b)]):
                    best[(a, b)] = key
    same(linkage.patient_candidate_duplicates(spark, folder).collect(),
         [(a, b, *k) for (a, b), k in best.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_current_merge_replays_deliveries(spark, data_dir, scale, scratch):
    folder = f"{data_dir}/{scale}"
    cols = ("BIRTHDATE", "DEATHDATE", "FIRST", "LAST", "GENDER", "RACE", "ETHNICITY", "ZIP")

    def sort_key(t):
        return tuple((v is not None, v or "") for v in t)

    chosen = defaultdict(dict)
    for r in rows(folder, "patient_extract"):
        if r["Id"] is None:
            continue
        t = tuple(r[c] for c in cols)
        cur = chosen[r["delivery"]].get(r["Id"])
        if cur is None or sort_key(t) > sort_key(cur):
            chosen[r["delivery"]][r["Id"]] = t
    state = {}
    for d in sorted(chosen):
        present = chosen[d]
        new_state = {}
        for pid, t in present.items():
            old = state.get(pid)
            first = old["first"] if old else d
            kept = old is not None and old["active"] and old["t"] == t
            new_state[pid] = {"t": t, "first": first, "changed": old["changed"] if kept else d, "active": True}
        for pid, old in state.items():
            if pid not in present:
                new_state[pid] = {**old, "active": False}
        state = new_state
    expected = [(pid, *s["t"], s["first"], s["changed"]) for pid, s in state.items() if s["active"]]
    lake = f"{scratch}/lake"
    same(history.patient_current_merge(spark, folder, lake=lake).collect(), expected)
    same(history.patient_current_merge(spark, folder, lake=lake).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_bundle_stream_flatten(spark, data_dir, scale, scratch):
    from cohortkit.streaming.bundles import fhir_bundle_stream_flatten
    folder = f"{data_dir}/{scale}"
    expected = [(b["bundle_id"], i, resource_type(e), text(get(e, "resource", "id")),
                 b["received_at"].replace(tzinfo=None))
                for b, i, e in entries(folder) if resource_type(e) is not None]
    got = fhir_bundle_stream_flatten(spark, folder, lake=f"{scratch}/lake").collect()
    same(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_typed_staging_quarantine_lists_failures(spark, data_dir, scale, scratch):
    from cohortkit.sources.lake import table_scan
    folder = f"{data_dir}/{scale}"
    fhir.fhir_patient_staging_typed(spark, folder, lake=f"{scratch}/lake").count()
    quarantined = sorted((r.bundle_id, r.reason) for r in table_scan(spark, f"{scratch}/lake/fhir_quarantine").collect())
    expected = sorted((r.bundle_id, r.reason) for r in fhir.fhir_bundle_parse_failures(spark, folder).collect())
    assert quarantined == expected
