"""Document fingerprints that tell which passages differ between two versions.

A text is cut into short passages, each a digest.  Its fingerprint is an invertible Bloom lookup
sketch: each digest belongs to one cell in each third of the sketch, and a cell holds the XOR of its
digests and the XOR of their checksums.  Subtracting two texts' cells cancels all passages in
common.  A cell left with a single digest (its checksum matches) gives that digest away; taking it
out of its other cells uncovers more (peeling) until nothing is left.

Fingerprints have one size, made for versions with few changes.  Where peeling gets stuck, both texts
are sketched again in a larger size: their digests are dealt into groups of few, each with a sketch of
its own that grows until it can be peeled.  Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to so many characters of a sentence in one line, with what ends it, or other marks.
PASSAGE_CHARS = 96
PASSAGE = rf"[^\s.!?][^.!?\n]{{0,{PASSAGE_CHARS - 1}}}+[.!?]*+|[.!?]++"
# Cells of each third of a fingerprint, and how often singles are looked for.
THIRD = 12
PEELINGS = 12
# Digests of both texts that share a larger sketch on average, its thirds, and their peelings.
GROUP_DIGESTS = 8
LARGER = (8, 32, 256)
GROUP_PEELINGS = 6
CELL_HEX = 32


def digests(text: Column | str) -> Column:
    """Distinct digests of a text's passages; NULL counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(0)), lambda passage: F.xxhash64(F.rtrim(passage))))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _places(items: Column, third: int) -> Column:
    """Each digest with its checksum and its cell in every third; each third looks at other bits."""
    return F.transform(items, lambda d: F.struct(d.alias("k"), F.xxhash64(d).alias("c"), *(
        (F.pmod(F.shiftright(d, shift), F.lit(third)) + i * third).cast("int").alias(f"p{i}") for i, shift in enumerate((5, 23, 41)))))


def _xor(cell: Column, placed: Column) -> Column:
    return F.aggregate(placed, cell, lambda a, d: F.struct(a.k.bitwiseXOR(d.k).alias("k"), a.c.bitwiseXOR(d.c).alias("c")))


def _toggled(cell: Column, index: Column, placed: Column) -> Column:
    """A cell after XORing all digests that belong to it."""
    return _xor(cell, F.filter(placed, lambda d: (d.p0 == index) | (d.p1 == index) | (d.p2 == index)))


def sketch(items: Column, third: int = THIRD) -> Column:
    """The cells of a text's digests: an array of digest sums ``k`` and checksum sums ``c``."""
    empty = F.struct(F.lit(0).cast("long").alias("k"), F.lit(0).cast("long").alias("c"))

    def part(placed: Column, i: int) -> Column:
        return F.transform(F.sequence(F.lit(i * third), F.lit((i + 1) * third - 1)),
                           lambda cell: _xor(empty, F.filter(placed, lambda d: d[f"p{i}"] == cell)))

    return _let(_places(items, third), lambda placed: F.concat(*(part(placed, i) for i in range(3))))


def fingerprint(cells: Column) -> Column:
    """The cells as hexadecimal text; texts with the same passages have the same."""
    return F.lower(F.array_join(F.transform(cells, lambda c: F.concat(F.lpad(F.hex(c.k), 16, "0"), F.lpad(F.hex(c.c), 16, "0"))), ""))


def cells_of(fingerprint: Column) -> Column:
    """The cells that a stored fingerprint was written from."""
    def number(start: Column) -> Column:
        return F.conv(F.substring(fingerprint, start, F.lit(16)), 16, -10).cast("long")

    return F.transform(F.sequence(F.lit(0), (F.length(fingerprint) / CELL_HEX).cast("int") - 1), lambda i: F.struct(
        number(i * CELL_HEX + 1).alias("k"), number(i * CELL_HEX + 17).alias("c")))


def recovered(a: Column, b: Column) -> Column:
    """Digests in one of two texts only, from their cells; NULL if peeling gets stuck."""
    return _peeled(F.zip_with(a, b, lambda x, y: F.struct(x.k.bitwiseXOR(y.k).alias("k"), x.c.bitwiseXOR(y.c).alias("c"))), THIRD, PEELINGS)


def _peeled(cells: Column, third: int, peelings: int) -> Column:
    def once(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.transform(F.filter(state.cells, lambda c: (c.k != 0) & (F.xxhash64(c.k) == c.c)), lambda c: c.k))
        return _let(_places(single, third), lambda found: F.when(F.size(found) == 0, state).otherwise(F.struct(
            F.transform(state.cells, lambda c, i: _toggled(c, i, found)).alias("cells"),
            F.concat(state.found, found.k).alias("found"))))

    start = F.struct(cells.alias("cells"), F.array().cast("array<long>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(peelings)), start, once,
                       lambda end: F.when(~F.exists(end.cells, lambda c: (c.k != 0) | (c.c != 0)), end.found))


def _dealt(items: Column, ways: Column) -> Column:
    """Digests in ``ways * ways`` groups, dealt in two steps."""
    def split(group: Column, key) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), ways - 1), lambda i: F.filter(group, lambda d: key(d) == i))

    return F.flatten(F.transform(split(items, lambda d: F.pmod(d, ways)),
                                 lambda g: split(g, lambda d: F.pmod(F.shiftright(d, 12), ways))))


def _larger(a: Column, b: Column) -> Column:
    """Differing digests by larger sketches of all digests."""
    def group(x: Column, y: Column) -> Column:
        # Sketched together, digests in common cancel as they do when one sketch is subtracted from the other.
        tries = [_peeled(sketch(F.concat(x, y), third), third, GROUP_PEELINGS) for third in LARGER]
        # Digests that share all their cells in every size can only be told apart one by one.
        return F.when(F.size(x) + F.size(y) <= 1, F.concat(x, y)).otherwise(F.coalesce(*tries, F.concat(F.array_except(x, y), F.array_except(y, x))))

    ways = F.ceil(F.sqrt((F.size(a) + F.size(b)) / F.lit(float(GROUP_DIGESTS)))).cast("long")
    return _let(ways, lambda w: F.flatten(F.zip_with(_dealt(a, w), _dealt(b, w), group)))


def differing(a: Column, b: Column) -> Column:
    """Digests in one of two texts only.  ``a`` and ``b`` are structs of a text's ``items`` (its digests) and
    ``cells`` (their sketch); the items are read only where the cells can't be peeled."""
    return F.coalesce(recovered(a.cells, b.cells), _larger(a.items, b.items))


def likeness(a: Column, b: Column, differ: Column) -> Column:
    """Share of passages in common, of all in either text; 1 for two texts without any."""
    total = F.size(a.items) + F.size(b.items)
    return F.when(total == 0, 1.0).otherwise((total - F.size(differ)) / (total + F.size(differ)))


def sketched(text: Column | str) -> Column:
    """Struct of a text's digests, ``items``, and their sketch, ``cells``."""
    return _let(digests(text), lambda items: F.struct(items.alias("items"), sketch(items).alias("cells")))
