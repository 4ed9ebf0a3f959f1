"""Exact deduplication of texts that differ in white space only.

Equal texts are combined in three steps: each task first merges the copies that it has read, salted
digest groups then merge what the tasks are left with, and the few winners of the salts meet
last.  A text that makes up a third of all rows so reaches a task as at most one row for each salt.
Every step groups by the digest and the whole text, so texts that share a digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import broadcast_if_small
from cohortkit.session import stored

SALTS = 32
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without white space; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find the copies of every text and the one that stays: the longest with its white space, then
    the one with the smallest id.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the row that stays),
    ``group_size``, ``kept`` and ``digest`` (of the text without white space).  NULL, empty and blank
    texts are copies of each other.  A row without an id stays only if no copy of its length has one.  If
    rows repeat an id and a text, one of them stays.  Other columns are not read."""
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.length(F.coalesce(text, F.lit(""))).alias("size"),
                       normalised(text).alias("text"))
    same = [digest(F.col("text")).alias("digest"), "text"]
    # ~id falls as the id rises, and NULL is below all numbers.
    best = F.max(F.struct("size", F.bitwise_not("doc_id").alias("order"))).alias("best")
    salted = (rows.groupBy(*same, F.pmod(F.xxhash64("doc_id", "size"), F.lit(SALTS)).alias("salt"))
              .agg(best, F.count(F.lit(1)).alias("copies")))
    groups = (salted.groupBy("digest", "text").agg(F.max("best").alias("best"), F.sum("copies").alias("group_size"))
              .select("digest", "text", F.bitwise_not("best.order").alias("keep_id"), F.col("best.size").alias("keep_size"), "group_size"))
    # Without texts, unless some of them share a digest.
    slim = stored(groups.drop("text"), "text-groups")
    shared = stored(slim.groupBy("digest").count().where("count > 1").select("digest"), "shared-digests")
    known = rows.select("doc_id", "size", *same)
    if shared.isEmpty():
        found = known.drop("text").join(slim, "digest")
    else:
        alone = broadcast_if_small(shared)
        found = (known.join(alone, "digest", "left_anti").drop("text").join(slim, "digest")
                 .unionByName(known.join(alone, "digest", "left_semi").join(groups, ["digest", "text"]).drop("text")))
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "text-copies")
    # Where rows repeat the id that stays, the first of them does.
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("size") == F.col("keep_size"))
    repeated = (found.where(stays & (F.col("group_size") > 1)).groupBy("digest", "keep_id").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select(F.col("digest").alias("d"), F.col("keep_id").alias("k"), "first"))
    return (found.join(broadcast_if_small(repeated), (F.col("digest") == F.col("d")) & F.col("keep_id").eqNullSafe(F.col("k")), "left")
            .select("doc_id", "keep_id", "group_size", (stays & F.coalesce(F.col("row") == F.col("first"), F.lit(True))).alias("kept"), "digest"))
