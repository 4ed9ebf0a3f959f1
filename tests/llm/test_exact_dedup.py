from __future__ import annotations

import hashlib
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import jobs
from cohortkit.llm.exact_dedup import deduplicate, sha256

ROWS = [(1, "a b"), (2, "a  b"), (3, "ab "), (4, "AB"), (5, "a\tb\n"), (6, None), (7, ""), (8, " \r\n "), (9, "long " * 50_000),
        (10, "long\n" * 50_000), (None, "a b c"), (11, "abc"), (None, "only"), (12, "twice x"), (12, "twice x"), (12, "twicex"), (None, "n"), (None, "n")]


def expected(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc, len(text or "")))
    found = []
    for text, members in groups.items():
        ranked = sorted(members, key=lambda m: (-m[1], m[0] is None, m[0] or 0))
        found += [(doc, ranked[0][0], len(members), i == 0, hashlib.sha256(text.encode()).hexdigest()) for i, (doc, _) in enumerate(ranked)]
    return sorted(found, key=str)


@pytest.mark.parametrize("digest", [sha256, lambda text: F.length(text)], ids=["sha256", "texts sharing digests"])
def test_equals_brute_force(spark, digest):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, digest string").repartition(4)
    wanted = expected(ROWS)
    found = deduplicate(docs, digest=digest).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found), key=str) == sorted((w[:4] for w in wanted), key=str)
    if digest is sha256:
        assert {r.digest.hex() for r in found} == {w[4] for w in wanted}


def test_empty_table(spark):
    assert deduplicate(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_hot_text_is_merged_before_it_is_shuffled(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("text"))
    found = deduplicate(docs)
    assert [tuple(r) for r in found.where("group_size > 1").select("keep_id", "group_size", F.col("kept").cast("int").alias("k")).groupBy("keep_id", "group_size").agg(F.sum("k")).collect()] == [(0, 10_000, 1)]


def test_job_equals_reference_sql(spark, data_dir):
    with duckdb.connect() as tables:
        tables.execute(f"create view documents as from '{data_dir}/sf0.001/documents.parquet'")
        wanted = tables.sql(jobs.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, jobs.exact_duplicates(spark, f"{data_dir}/sf0.001").collect())) == sorted(wanted)
