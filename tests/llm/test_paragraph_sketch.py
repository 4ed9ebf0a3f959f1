from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortkit.llm import paragraph_sketch as ps


def words(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return "".join(f"{pick.choice('abcdefgh')}{pick.randrange(999)}{pick.choice(['. ', ' ', ' ', ' ', chr(10)])}" for _ in range(n))


def pairs(spark, rows):
    return spark.createDataFrame(rows, "id int, a string, b string").select(
        "id", "a", "b", ps.sketched("a").alias("x"), ps.sketched("b").alias("y"))


@pytest.mark.parametrize("length", [60, 990, 1010, 60_000])
def test_stored_fingerprints_give_the_differing_passages(spark, length):
    text = words(length // 3, length)[:length]
    middle = text.index(" ", length // 2)
    rows = [(1, text, text), (2, text, text[:middle] + " changed" + text[middle:]), (3, text, text + "\nAdded line.\nAnother one!")]
    stored = pairs(spark, rows).select("id", "x", "y", ps.fingerprint(F.col("x.cells")).alias("f"), ps.fingerprint(F.col("y.cells")).alias("g"))
    found = stored.withColumn("differ", ps.recovered(ps.cells_of(F.col("f")), ps.cells_of(F.col("g")))).collect()
    for r in found:
        assert set(r.differ) == set(r.x["items"]) ^ set(r.y["items"]) and len(set(r.differ)) == len(r.differ)
        assert (r.f == r.g) == (r.id == 1) == (not r.differ)


def test_larger_sketches_recover_all_differences(spark):
    rows = [(i, words(n, i), words(m, i + 1000)) for i, (n, m) in enumerate([(0, 0), (0, 9), (5, 5), (200, 3), (300, 300), (5000, 40), (9000, 9000)] * 5)]
    rows += [(100, None, "Some text."), (101, None, None), (102, "...", "?!"), (103, "Same. " * 5000, "Same.")]
    x, y = F.col("x"), F.col("y")
    found = pairs(spark, rows).withColumn("differ", ps.differing(x, y)).withColumn("alike", ps.likeness(x, y, F.col("differ"))).collect()
    for r in found:
        a, b = set(r.x["items"]), set(r.y["items"])
        assert sorted(r.differ) == sorted(a ^ b)
        assert r.alike == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
    assert len(found) == len(rows)
