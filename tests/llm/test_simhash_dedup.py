"""Fingerprints and classes equal those of comparing every pair."""

from __future__ import annotations

import random
import re

import xxhash

from cohortkit.llm.simhash_dedup import near_duplicate_classes


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_equals_brute_force(spark):
    pick = random.Random(8)
    texts = [None, "", " \n", "ONE", "one", "a b c", "É a\xa0b c d"]
    for _ in range(60):
        words = [pick.choice("abcdefghijklmnopqrstuvwxyz") * pick.randint(1, 3) for _ in range(300)]
        texts.append(" ".join(words))
        for _ in range(4):
            for _ in range(pick.randint(0, 3)):
                words[pick.randrange(300)] = "changed"
            texts.append(" ".join(words))
    prints = {3 * i: simhash(t) for i, t in enumerate(texts)}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed |= least < component[i]
            component[i] = min(least, component[i])
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_classes(docs).collect()}
    assert got == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}
    assert 60 < len(set(component.values())) < 250


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
