"""Near-duplicate embeddings: every pair above a cosine threshold, by dual cover trees.

Equal vectors are merged first.  The rest is dealt into cells around pivot vectors, the
upper level of the tree, and cells into blocks of bounded size.  A vector also visits
those other cells that neither their covering radius nor the plane between the pivots
rules out.  For each pair of blocks that meet, one task builds a cover tree per block and
traverses both at once (see :mod:`cohortkit.llm.cover_tree`).

A task returns link counts and a few edges that keep its links connected, never the
pairs themselves, so thousands of copies of one vector cost one row each.  Embeddings
without any cluster structure can't be pruned: work then grows with the square of the
number of distinct vectors, in blocks, as for any exact search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import cover_tree
from cohortkit.llm.batches import map_columns, source_columns
from cohortkit.operators.graph import edge_components
from cohortkit.session import stored

BLOCK_ROWS = 2048
GUEST_ROWS = 4 * BLOCK_ROWS
# 32 MB of vectors with 1024 numbers.
MAX_PIVOTS = 4096
SLACK = 1e-9


def unit_vector(vector: list | None) -> bytes | None:
    """The vector scaled to length 1, as doubles; None if it has no direction."""
    if not vector or any(x is None for x in vector):
        return None
    v = np.array(vector, np.float64)
    top = np.abs(v).max()
    if not np.isfinite(top) or top == 0:
        return None
    v /= top
    return (v / np.sqrt(v @ v)).tobytes()


def _matrix(units: list[bytes], width: int) -> np.ndarray:
    """One row per vector; shorter ones are padded with zeros."""
    return np.frombuffer(b"".join(u.ljust(width, b"\0") for u in units), np.float64).reshape(len(units), -1)


def _spanning(i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One edge per linked vector, to the smallest id that the links (i, j) reach from it."""
    label = ids.copy()
    while True:
        least = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        if (label == before).all():
            moved = np.flatnonzero(label != ids)
            return ids[moved], label[moved]


def _placement(grid: np.ndarray, reach: float, width: int):
    """Each vector's cell, that of the nearest pivot, and the later cells that may hold a vector within ``reach``.

    A vector of another cell is nearer to that cell's pivot, so it lies beyond the plane halfway
    between both pivots: if that plane is farther than ``reach``, the cell holds no link."""
    between = np.sqrt(np.maximum(0, 2 - 2 * grid @ grid.T))

    def place(first: list, copies: list, unit: list) -> dict:
        cosine = _matrix(unit, width) @ grid.T
        home, rows = cosine.argmax(axis=1), np.arange(len(cosine))
        best = cosine[rows, home]
        visits = (best[:, None] - cosine <= reach * between[home] + SLACK) & (np.arange(len(grid)) > home[:, None])
        distance = np.sqrt(np.maximum(0, 2 - 2 * cosine))
        return {"first": first, "copies": copies, "unit": unit, "cell": home.tolist(), "apart": distance[rows, home].tolist(),
                "others": [np.flatnonzero(v).astype(np.int32) for v in visits],
                "others_apart": [d[v] for d, v in zip(distance, visits)]}

    return place


def _compare(least: float, width: int):
    """The work of one task: all rows of one block, or of a pair of blocks, the second a part at a time."""

    def run(table: pa.Table) -> pa.Table:
        side, ids, copies = (table[c].to_numpy() for c in ("side", "first", "copies"))
        unit = table["unit"].to_pylist()
        size, units = np.array([len(u) for u in unit]), _matrix(unit, width)
        a, b = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        if not len(a) or not len(b):
            i = j = np.zeros(0, np.int64)
        else:
            tree = cover_tree.build(units[a])
            if side[0] == 2:
                i, j = cover_tree.linked(units[a], tree, units[a], tree, least)
            else:
                parts = [(k, units[b[k:k + BLOCK_ROWS]]) for k in range(0, len(b), BLOCK_ROWS)]
                pairs = [(k, cover_tree.linked(units[a], tree, part, cover_tree.build(part), least)) for k, part in parts]
                i, j = np.concatenate([i for _, (i, _) in pairs]), np.concatenate([k + j for k, (_, j) in pairs])
            i, j = a[i], b[j]
            keep = (size[i] == size[j]) & (i != j)
            i, j = i[keep], j[keep]
        links = np.bincount(i, copies[j], len(ids))
        if len(side) and side[0] != 2:
            links += np.bincount(j, copies[i], len(ids))
        some = np.flatnonzero(links)
        start, end = _spanning(i, j, ids)
        out = {"first": [*ids[some].tolist(), *start.tolist()],
               "links": [*links[some].astype(np.int64).tolist(), *[0] * len(start)],
               "to": [*[None] * len(some), *end.tolist()]}
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    return run


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Links and components of all vectors with cosine >= ``least_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable, itself included) and ``kept``
    (true for that smallest id).  Vectors that are NULL, empty, zero or hold a NULL or
    non-finite number link with nothing, nor do vectors of different length.  A row
    without an id takes no part: 0 links, NULL component, kept.  Repeated ids must not
    occur.  Other columns are not read."""
    units = stored(map_columns(source_columns(vectors, F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")),
                               lambda ids, vs: {"id": ids, "unit": [unit_vector(v) for v in vs]},
                               "id long, unit binary"), "units")
    classes = (units.where("id is not null and unit is not null").groupBy("unit")
               .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    classes = stored(classes, "vector-classes")
    n, width = classes.agg(F.count(F.lit(1)), F.max(F.length("unit"))).first()
    if not n:
        return units.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                            F.lit(True).alias("kept"))
    pivots = [r.unit for r in classes.orderBy(F.xxhash64("unit"), "first")
              .limit(min(MAX_PIVOTS, max(1, -(-n // BLOCK_ROWS)))).select("unit").collect()]
    reach = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)))
    placed = stored(map_columns(classes.select("first", "copies", "unit"), _placement(_matrix(pivots, width), reach, width),
                                "first long, copies long, unit binary, cell int, apart double, others array<int>, "
                                "others_apart array<double>"), "vector-cells")

    # At most one row per pivot.
    cells = F.broadcast(placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"),
                                                   F.max("apart").alias("radius")))
    vector = ["first", "copies", "unit"]
    guests = (placed.select(*vector, F.explode(F.arrays_zip("others", "others_apart")).alias("o"))
              .select(*vector, F.col("o.others").alias("cell"), F.col("o.others_apart").alias("apart"))
              .join(cells, "cell").where(F.col("apart") <= F.col("radius") + reach + SLACK))
    guest_blocks = F.broadcast(guests.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / GUEST_ROWS).alias("guest_blocks")))

    # One task per pair of a cell's own blocks (side 2: a block with itself), and per pair of own and guest block.
    own = (placed.join(cells, "cell").join(guest_blocks, "cell", "left")
           .withColumn("b", F.pmod(F.xxhash64("first"), "blocks"))
           .select(*vector, "cell", F.explode(F.expr("""concat(
               transform(sequence(0, blocks - 1), x -> struct(
                   false as guests, least(b, x) as i, greatest(b, x) as j, if(b = x, 2, if(b < x, 0, 1)) as side)),
               if(guest_blocks > 0, transform(sequence(0, guest_blocks - 1), x -> struct(
                   true as guests, b as i, x as j, 0 as side)), array()))""")).alias("t")))
    visits = (guests.join(guest_blocks, "cell").withColumn("b", F.pmod(F.xxhash64("first"), "guest_blocks"))
              .select(*vector, "cell", F.explode(F.expr("""transform(sequence(0, blocks - 1), x -> struct(
                  true as guests, x as i, b as j, 1 as side))""")).alias("t")))
    found = stored(own.unionByName(visits).select("cell", "t.*", *vector).groupBy("cell", "guests", "i", "j")
                   .applyInArrow(_compare(least_cosine, width), "first long, links long, to long"), "vector-links")

    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    components = edge_components(found.where("to is not null").select(F.col("first").alias("a"), F.col("to").alias("b")))
    known = (classes.join(links, "first", "left").join(components.withColumnRenamed("id", "first"), "first", "left")
             .select("unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"),
                     F.coalesce("component", "first").alias("component")))
    return (units.join(known, (units.unit == known.unit) & units.id.isNotNull(), "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(True))))
