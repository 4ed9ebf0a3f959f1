from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(level: list[str], at: int) -> tuple[str, list[str]]:
    """Top of the tree over ``level`` and the siblings met on the way from node ``at``."""
    met = []
    while len(level) > 1:
        start = at - at % 3
        met += [d for i, d in enumerate(level[start:start + 3], start) if i != at]
        level, at = [sha("".join(level[i:i + 3])) for i in range(0, len(level), 3)], at // 3
    return level[0], met


def expected(rows: list[tuple]) -> dict[str, tuple]:
    """Proof of each row, keyed by its leaf."""
    leaf = {r: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)) for r in rows}
    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    order = {g: [leaf[r] for r in sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0], leaf[r]))] for g in groups}
    tops = [climb(order[g], 0)[0] for g in groups]
    found = {}
    for i, g in enumerate(groups):
        root, outer = climb(tops, i)
        for at, own in enumerate(order[g]):
            found[own] = (tops[i], root, climb(order[g], at)[1] + outer)
    return found


def proofs(rows):
    met = F.array_join(F.transform("proof", lambda s: F.concat(s.left, s.right)), "")
    return merkle.manifest(rows, COLUMNS).withColumn("met", met).withColumn("again", merkle.folded("leaf", "proof"))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 1}, {"a": 4, "": 2, "ä": 9, "b": 10, None: 28},
                                   {"hot": 800, "z": 243, "y": 244, "x": 1}])
def test_equals_plain_tree(spark, sizes):
    rows = [(i * 7, source, random.Random(i).choice([None, "", "some\ntext", "größer"])) for source, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    wanted = expected(rows)
    found = proofs(spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root, r.met) == (wanted[r.leaf][0], wanted[r.leaf][1], "".join(wanted[r.leaf][2]))
        assert r.again == r.root


def test_tree_of_several_block_levels(spark):
    """More leaves than a block of blocks holds."""
    n = merkle.BLOCK ** 2 + 500
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(None).cast("string").alias("text"))
    leaves = [sha(f"{len(str(i))}:{i}1:s-") for i in range(n)]
    found = proofs(rows).where(f"doc_id in (0, 59049, {n - 1})").collect()
    for r in found:
        top, met = climb(leaves, r.doc_id)
        assert (r.leaf, r.root, r.met, r.again) == (leaves[r.doc_id], top, "".join(met), top)
    assert len(found) == 3


def test_repeated_rows_missing_ids_and_changed_rows(spark):
    rows = [(None, None, None), (5, "a", "x\ny"), (5, "a", "x\ny"), (5, "a", "z"), (6, "a", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("a clashing name"))
    changed = docs.withColumn("changed", merkle.row_digest("doc_id", "source", F.replace("text", F.lit("\n"), F.lit(""))))
    found = merkle.manifest(changed, COLUMNS, keep=("changed",)).withColumn("good", F.expr("root") == merkle.folded("changed", "proof")).collect()
    assert sorted((r.doc_id or 0, r.good) for r in found) == [(0, True), (5, False), (5, False), (5, True), (6, True)]
    assert len({r.root for r in found}) == 1


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], "doc_id long, source string, text string"), COLUMNS).collect() == []
