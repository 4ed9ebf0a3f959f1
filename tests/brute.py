"""Plain-Python versions of the FHIR and patient-identity jobs, row by row,
used as brute-force expectations on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata

import pyarrow.parquet as pq

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
INSTANT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse(text):
    try:
        return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return None


def get(doc, *path):
    for step in path:
        if isinstance(step, int):
            if not isinstance(doc, list) or step >= len(doc):
                return None
            doc = doc[step]
        else:
            if not isinstance(doc, dict) or step not in doc:
                return None
            doc = doc[step]
    return doc


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    return json.dumps(v, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def strict_date(s):
    if s is None or not DATE.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def instant(s):
    if s is None or not INSTANT.fullmatch(s):
        return None
    value = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def strip(ref, *prefixes):
    if ref is None:
        return None
    for p in prefixes:
        if ref.startswith(p):
            return ref[len(p):]
    return ref


def entries(folder: str):
    """(bundle row, entry_index, entry) for every entry of parsable bundles."""
    for b in rows(folder, "fhir_bundles"):
        doc = parse(b["raw_json_data"])
        if doc is None:
            continue
        items = get(doc, "entry")
        if not isinstance(items, list):
            continue
        for i, e in enumerate(items):
            yield b, i, e


def resource_type(e):
    return text(get(e, "resource", "resourceType"))


def normalize(name):
    return unicodedata.normalize("NFC", name).strip().lower()
