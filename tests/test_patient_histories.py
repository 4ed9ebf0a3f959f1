"""Patient timeline and master records against plain-Python versions."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import pytest

from brute import entries, get, instant, normalize, resource_type, rows, strict_date, strip, text
from cohortkit.plans import linkage, timeline
from cohortkit.sources.lake import table_scan
from test_brute_force_reports import _first_copies, _latest_encounters


def _naive(t):
    return t.replace(tzinfo=None) if t is not None else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_timeline(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    events = [(r["PATIENT"], _naive(r["START"]), "encounter", r["Id"], r["CODE"], None)
              for r in _latest_encounters(folder).values()]
    events += [(r["PATIENT"], _naive(r["DATE"]), "observation", str(r["message_id"]), r["CODE"], r["VALUE"])
               for r in _first_copies(folder)]
    conditions = {}
    for b, i, e in entries(folder):
        resource = get(e, "resource")
        rank = b["received_at"], b["bundle_id"], -i
        key = text(get(resource, "id"))
        if resource_type(e) == "Condition" and key is not None and (key not in conditions or rank > conditions[key][0]):
            conditions[key] = rank, (strip(text(get(resource, "subject", "reference")), "urn:uuid:", "Patient/"),
                                     instant(text(get(resource, "onsetDateTime"))), "condition", key,
                                     text(get(resource, "code", "coding", 0, "code")), None)
    events += [c for _, c in conditions.values()]
    events = sorted((e for e in events if e[0] is not None and e[1] is not None), key=lambda e: e[:4])
    expected = {(p, n, *e[1:]) for p, own in groupby(events, key=lambda e: e[0]) for n, e in enumerate(own, 1)}
    got = [tuple(r) for r in timeline.patient_timeline(spark, folder).collect()]
    assert set(got) == expected and len(got) == len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_golden_record(spark, data_dir, scratch, scale):
    folder = f"{data_dir}/{scale}"
    registrations = [r for r in rows(folder, "patient_extract") if r["Id"] is not None]
    person, shared = {r["Id"]: r["Id"] for r in registrations}, defaultdict(set)
    for r in registrations:
        r["BIRTHDATE"] = strict_date(r["BIRTHDATE"])
        if None not in (r["FIRST"], r["LAST"], r["BIRTHDATE"]):
            shared[normalize(r["FIRST"]), normalize(r["LAST"]), r["BIRTHDATE"]].add(r["Id"])
    changed = True
    while changed:
        before = dict(person)
        for ids in shared.values():
            least = min(person[i] for i in ids)
            person.update(dict.fromkeys(ids, least))
        changed = person != before
    expected = set()
    for p in set(person.values()):
        own, fields = [r for r in registrations if person[r["Id"]] == p], []
        for c in linkage.GOLDEN_FIELDS:
            known = [(r["delivery"], r[c]) for r in own if r[c] is not None]
            fields.append(min((v for d, v in known if d == max(known)[0]), default=None))
        expected.add((p, len({r["Id"] for r in own}), *fields))
    got = [tuple(r) for r in linkage.patient_golden_record(spark, folder, lake=scratch).collect()]
    assert set(got) == expected and len(got) == len(expected)
    assert {tuple(r) for r in table_scan(spark, f"{scratch}/patient_persons").collect()} == set(person.items())
