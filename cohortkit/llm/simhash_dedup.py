"""Near-duplicate documents by SimHash, found by pigeonring filtering.

A document's fingerprint has 64 bits, each set if it is set in over half of the
hashes of the document's word shingles.  Documents whose fingerprints differ in few
bits are near-copies.

Pigeonring filtering finds such pairs without comparing all.  The fingerprint is cut
into ``m = max_distance + 1`` segments laid on a ring.  If two fingerprints differ in
at most ``max_distance`` bits, then from some segment on every chain of ``n``
consecutive segments differs in at most ``n * max_distance / m`` bits: none in the
first segment, one in the first two, and so on.  The join key holds the first two
segments of a chain, one side listing the second segment's one-bit variants; the
budgets of longer chains then prune candidates before the full comparison.

Fingerprints are made distinct first, so exact copies cost nothing in the join, and a
candidate pair needs about 26 equal bits, so candidates stay few on large inputs.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import map_columns, source_columns, utf8
from cohortkit.operators.graph import edge_components
from cohortkit.session import stored

BITS = 64
SEED = 42
# Shingle hashes whose bits are counted at once.
BLOCK = 1 << 16


def shingle_hashes(text: bytes, words_per_shingle: int) -> np.ndarray:
    """XXH64 of each run of words (ASCII letters lower-cased, joined by one space); of
    the whole sequence if it is shorter than a shingle; nothing for a text without words."""
    words = text.lower().split()
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        spans = [(0, len(joined))] if words else []
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-words_per_shingle]))
        spans = zip(starts.tolist(), (ends[words_per_shingle - 1:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter([digest(joined[a:b], SEED) for a, b in spans], np.uint64)


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    hashes = shingle_hashes(text, words_per_shingle)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, print`` for every row; NULL text counts as empty."""
    return map_columns(
        source_columns(docs, F.col(id_col).cast("long"), utf8(text_col)),
        lambda ids, texts: {"id": ids, "print": [fingerprint(t, words_per_shingle) for t in texts]},
        "id long, print long")


def _ring(segments: int) -> list[tuple[int, int]]:
    """Start and width of each segment."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_prints(prints: DataFrame, max_distance: int) -> DataFrame:
    """``prints``: column ``print`` without repeats.  Returns ``a, b`` for each pair that
    differs in at most ``max_distance`` bits (a pair may come more than once)."""
    if max_distance < 1:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).where("false")
    ring = _ring(max_distance + 1)
    m = len(ring)

    def segment(i: int) -> F.Column:
        start, width = ring[i % m]
        return F.shiftrightunsigned("print", start).bitwiseAND((1 << width) - 1)

    def masks(length: int) -> F.Column:
        """Bits of the chain of ``length`` segments from each segment on."""
        return F.array(*(F.lit(_signed(sum(((1 << w) - 1) << s for s, w in ((ring * 2)[i:i + length]))))
                         for i in range(m)))

    chains = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), segment(i).alias("s"), segment(i + 1).alias("t"))
                                 for i in range(m)))).alias("c")
    heads = prints.select("print", chains)
    second = max(width for _, width in ring)
    # Two segments may differ in floor(2 * max_distance / m) bits: one from distance 2 on
    # (none at distance 1), all in the second segment.
    flips = [0] + [1 << k for k in range(second)] * (2 * max_distance >= m)
    known = heads.select(F.col("print").alias("b"), F.col("c.i").alias("i"), F.col("c.s").alias("s"),
                         F.col("c.t").alias("t"))
    asked = (heads.select(F.col("print").alias("a"), "c", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
             .select("a", F.col("c.i").alias("i"), F.col("c.s").alias("s"),
                     F.col("c.t").bitwiseXOR(F.col("flip")).alias("t")))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    # Sizes are estimated before the rows are multiplied, so neither side may be broadcast.
    pairs = asked.join(known.hint("merge"), ["i", "s", "t"]).where("a < b")
    for length in range(3, m):
        within = F.bit_count(differ.bitwiseAND(F.element_at(masks(length), F.col("i") + 1)))
        pairs = pairs.where(within <= length * max_distance // m)
    return pairs.where(F.bit_count(differ) <= max_distance).select("a", "b")


def near_duplicate_classes(docs: DataFrame, words_per_shingle: int = 4, max_distance: int = 4,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its fingerprint and its class of near-copies.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of fingerprints that differ in
    at most ``max_distance`` bits.  Other columns of ``docs`` are not read.  NULL, empty
    and blank texts have fingerprint zero and are linked with each other.  Rows without
    an id are left unlinked: their ``component_id`` is NULL."""
    prints = stored(fingerprints(docs, words_per_shingle, id_col, text_col), "simhash")
    classes = stored(prints.where("id is not null").groupBy("print").agg(F.min("id").alias("first")), "simhash-classes")
    links = close_prints(classes.select("print"), max_distance).distinct()
    first = classes.select(F.col("print").alias("p"), "first")
    edges = (links.join(first, F.col("a") == F.col("p")).select(F.col("first").alias("a"), "b")
             .join(first, F.col("b") == F.col("p")).select("a", F.col("first").alias("b")))
    found = edge_components(edges).withColumnRenamed("id", "first")
    members = classes.join(found, "first", "left").select("print", F.coalesce("component", "first").alias("component"))
    return (prints.join(members, "print", "left")
            .select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id")))
