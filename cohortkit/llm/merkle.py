"""Merkle manifest of a table: one root digest, and for each row a proof that leads to it.

Rows are ranked within their group.  A rank's digits in base ``ARITY`` are the row's path in the
tree.  Blocks of ``ARITY ** DIGITS`` neighbouring rows are rolled up in one task: the digits are
grouped away one after the other, each time nesting the child nodes in their parent.  The blocks'
top nodes are rolled up the same way until one node is left for a group, and so are the groups.
A block then learns the path above it, and one transform over its nested nodes emits the
proofs of all its rows.  Joins thus carry blocks, never single rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.joins import broadcast_if_small
from cohortkit.session import stored

ARITY = 3
DIGITS = 5
BLOCK = ARITY ** DIGITS


def row_digest(*values: Column | str) -> Column:
    """SHA-256 (lowercase hex) of the values in order, each as its UTF-8 byte count, a colon and its
    text, or as a dash if it is NULL."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _combined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _ranked(nodes: DataFrame) -> DataFrame:
    """Add ``rank`` (from 0, by ``order``) in each ``tree`` and the tree's size ``n``.  A large tree is
    sorted by many tasks, of which each only counts its rows."""
    dealt = stored(nodes.repartitionByRange("tree", "order").sortWithinPartitions("tree", "order")
                   .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "manifest-order")
    runs = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    parts = Window.partitionBy("tree")
    before = F.sum("rows").over(parts.orderBy("part")) - F.col("rows")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(parts).alias("n"))
    return (dealt.join(broadcast_if_small(runs), ["tree", "part"])
            .select("tree", (F.col("at") + F.col("shift")).alias("rank"), "n", "digest", "item"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Roll up ``tree, rank, n, digest, item`` to ``tree, block, n, node``, node nesting all nodes below it."""
    digit = [F.floor(F.col("rank") / ARITY ** k) % ARITY for k in range(DIGITS)]
    rows = nodes.select("tree", F.floor(F.col("rank") / BLOCK).alias("block"), "n",
                        *(d.cast("int").alias(f"d{k}") for k, d in enumerate(digit)),
                        F.struct("digest", "item").alias("node")).repartition("tree", "block")
    for k in range(DIGITS):
        rows = rows.groupBy("tree", "block", "n", *(f"d{i}" for i in range(k + 1, DIGITS))).agg(
            F.sort_array(F.collect_list(F.struct(f"d{k}", "node"))).alias("run"))
        # A tree ends where one node is left.
        digests = F.col("run.node.digest")
        rows = rows.withColumn("node", F.struct(
            F.when(F.col("n") > ARITY ** k, _combined(digests)).otherwise(digests[0]).alias("digest"),
            F.col("run.node").alias("below"))).drop("run")
    return rows


def _leaves(node: Column, height: int, above: Column) -> Column:
    """Every row below ``node`` with its path: the siblings' digests left and right of it at each level."""
    if height == 0:
        return F.array(F.struct(node.item.alias("item"), node.digest.alias("digest"), above.alias("path")))
    digests = node.below.digest

    def child(kid: Column, i: Column) -> Column:
        siblings = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
                            F.array_join(F.slice(digests, i + 2, F.lit(ARITY)), "").alias("right"))
        return _leaves(kid, height - 1, F.when(F.col("n") > ARITY ** (height - 1), F.concat(F.array(siblings), above)).otherwise(above))

    return F.flatten(F.transform(node.below, child))


def _opened(blocks: DataFrame, above: Column) -> DataFrame:
    """One row for each node that the blocks were made of: its ``item``, ``digest`` and ``path``."""
    kept = [c for c in blocks.columns if c not in ("block", "n", "node", "above")]
    return blocks.select(*kept, F.explode(_leaves(F.col("node"), DIGITS, above)).alias("leaf")).select(*kept, "leaf.*")


NO_PATH = "cast(array() as array<struct<left string, right string>>)"


def _with_tops(blocks: DataFrame) -> DataFrame:
    """Add to each block its path ``above`` to the top of its tree, and the ``top`` digest."""
    if (blocks.agg(F.max("n")).first()[0] or 0) <= BLOCK:
        return blocks.withColumn("above", F.expr(NO_PATH)).withColumn("top", F.col("node.digest"))
    tops = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("n") / BLOCK).alias("n"),
                         F.col("node.digest").alias("digest"), F.struct("block").alias("item"))
    upper = _with_tops(stored(_blocks(tops), "manifest-blocks"))
    paths = _opened(upper.select("tree", "block", "n", "node", "above", "top"), F.col("above")).select(
        "tree", F.col("item.block").alias("block"), F.col("path").alias("above"), "top")
    return blocks.join(paths, ["tree", "block"])


def manifest(rows: DataFrame, columns: list[str], group_col: str = "source", order_col: str = "doc_id",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Digests and proof of every row.

    A row's digest covers ``columns``.  The rows of a group, by ``order_col``, form one tree, and the
    groups' tops, by name, another.  Returns ``order_col``, the columns ``keep``, ``leaf``, ``subroot`` (the
    group's top), ``root`` and ``proof``, an array from the leaf to the root of the siblings' digests
    ``left`` and ``right`` of the path (see :func:`folded`).

    NULL is a group of its own, before all others, and a NULL in ``order_col`` comes first.  Rows
    equal in ``order_col`` are ordered by digest; repeated rows are leaves of their own.  An empty
    table has no rows and so no root.  Other columns are not read."""
    # A missing group sorts before "=", which starts all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), row_digest(*columns).alias("digest"),
                         F.struct(F.col(order_col).alias("key"), *(F.col(c).alias(f"kept{i}") for i, c in enumerate(keep))).alias("item"))
    # The last part keeps repeated rows apart, so that no range of keys is too large for a task.
    leaves = leaves.withColumn("order", F.struct("item.key", "digest", F.monotonically_increasing_id().alias("row")))
    blocks = _with_tops(stored(_blocks(_ranked(leaves)), "manifest-blocks"))
    groups = blocks.where("block = 0").select(F.lit("").alias("tree"), F.struct("tree").alias("order"),
                                              F.col("top").alias("digest"), F.struct("tree").alias("item"))
    over = _with_tops(stored(_blocks(_ranked(groups)), "manifest-groups"))
    roots = _opened(over.withColumnRenamed("top", "root"), F.col("above")).select(
        F.col("item.tree").alias("tree"), "root", F.col("path").alias("group_path"))
    whole = blocks.join(broadcast_if_small(roots), "tree")
    return _opened(whole.select("block", "n", "node", F.concat("above", "group_path").alias("above"), F.col("top").alias("subroot"), "root"),
                   F.col("above")).select(
        F.col("item.key").alias(order_col), *(F.col(f"item.kept{i}").alias(c) for i, c in enumerate(keep)),
        F.col("digest").alias("leaf"), "subroot", "root", F.col("path").alias("proof"))


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a row's digest leads to along its proof; a changed row misses the manifest's root."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.concat(step.left, digest, step.right), 256))
