"""Packing documents into training sequences along a space-filling curve.

Each document's bag of token ids is hashed and projected to a point of a few
dimensions.  Sorting the points by their Hilbert key puts similar documents next to
each other.  The sorted documents form one stream of ids that is cut every
``sequence_length`` ids, so neighbours on the curve share sequences and only the very
last sequence can need padding.

Only keys and lengths are range-sorted; the ids themselves are shuffled once, when each
document learns its place in the stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import map_columns, source_columns
from cohortkit.llm.byte_bpe import encode_text, encoding, read_ranks
from cohortkit.session import stored

DIMENSIONS = 3
BITS = 20
PROJECTION_SEED = 7


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of grid coordinates below ``2**bits``
    (Skilling's transposed form, then interleaved bits)."""
    x = cells.astype(np.int64).T.copy()
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for axis in x:
            flip = (axis >> b & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> b & 1
    return key


def _running_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids before each document within its partition."""
    before = 0
    for batch in batches:
        n = batch.column("n").to_numpy()
        start = before + np.cumsum(n) - n
        before += int(n.sum())
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("part"), batch.column("n"), pa.array(start)],
                                         names=["row", "part", "n", "start"])


def pack(docs: DataFrame, ranks_path: str, end_id: int = 1, sequence_length: int = 2048,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` in the sequence.  Every id is in exactly one piece, and
    sequences are filled without gaps.  NULL and empty texts hold the end id alone;
    repeated rows are packed each for itself, as are rows without an id.  Other columns
    are not read."""
    spark, ranks = docs.sparkSession, read_ranks(docs.sparkSession, ranks_path)

    def setup() -> tuple:
        coder = encoding(ranks)
        top = max(coder.n_vocab, end_id + 1)
        signs = np.random.default_rng(PROJECTION_SEED).choice(np.array([-1, 1], np.int8), (top, DIMENSIONS))
        return coder, signs, "<u2" if top <= 1 << 16 else "<u4"

    def tokenise(tools: tuple, keys: list, texts: list) -> dict:
        coder, signs, kind = tools
        ids = [np.append(encode_text(coder, t), np.uint32(end_id)) for t in texts]
        return {"id": keys, "n": [len(i) for i in ids], "ids": [i.astype(kind).tobytes() for i in ids],
                "point": [(signs[i].sum(axis=0, dtype=np.int64) / len(i)).tolist() for i in ids]}

    texts = source_columns(docs, F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))
    tokens = stored(map_columns(texts, tokenise, "id long, n long, ids binary, point array<double>", setup)
                    .withColumn("row", F.monotonically_increasing_id()), "pack-tokens")

    spread = tokens.agg(*(f(F.col("point")[k]) for k in range(DIMENSIONS) for f in (F.avg, F.stddev_pop))).first()
    mean = np.array([spread[2 * k] or 0.0 for k in range(DIMENSIONS)])
    width = np.array([spread[2 * k + 1] or 1.0 for k in range(DIMENSIONS)])

    def place(row: list, n: list, point: list) -> dict:
        # A logistic curve spreads the bulk evenly and keeps far points on the grid.
        cells = (1 << BITS) / (1 + np.exp(np.clip(-1.7 * (np.array(point) - mean) / width, -30, 30)))
        keys = hilbert_keys(np.minimum(cells, (1 << BITS) - 1), BITS)
        return {"row": row, "n": n, "key": keys.tolist()}

    keys = stored(map_columns(tokens.select("row", "n", "point"), place, "row long, n long, key long"), "pack-keys")
    order = stored(keys.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
                   .select("row", F.spark_partition_id().alias("part"), "n")
                   .mapInArrow(_running_start, "row long, part int, n long, start long"), "pack-order")
    # One total per partition, whatever the number of documents.
    sizes = sorted((r.part, r.n) for r in order.groupBy("part").agg(F.sum("n").alias("n")).collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    parts = spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part int, before long")
    places = order.join(F.broadcast(parts), "part").select("row", (F.col("start") + F.col("before")).alias("place"))

    def cut(tools: tuple, keys: list, ids: list, places: list) -> dict:
        out = {name: [] for name in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
        for key, packed, place in zip(keys, ids, places):
            whole = np.frombuffer(packed, tools[2]).astype("<u4")
            at = 0
            while at < len(whole):
                sequence, offset = divmod(place + at, sequence_length)
                piece = whole[at:at + sequence_length - offset]
                for name, value in zip(out, (key, at, len(piece), piece.tobytes(), len(whole), sequence, offset)):
                    out[name].append(value)
                at += len(piece)
        return out

    return map_columns(tokens.select("row", "id", "ids").join(places, "row").select("id", "ids", "place"), cut,
                       "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
                       setup)
