"""Byte-level BPE encoding and decoding of documents of any length.

A long text is cut into chunks that overlap, and the chunks are pre-tokenised in
parallel.  A chunk may start inside a word, so its first pre-tokens can be wrong, but
soon they end where those of the chunk before end; from such a common boundary on both
agree.  Each chunk is encoded from there to the common boundary with the next chunk, and
the pieces are joined.  The result equals encoding the text at once.  Texts of one chunk
need no stitching and are encoded in place.

Decoding concatenates the bytes of the ids, which need not be whole characters.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.batches import map_columns, source_columns
from cohortkit.session import stored

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
# The splitter of the encoder's library runs out of stack on white space much longer than this.
LONG_BLANK = regex.compile(r"\s{20000}")
# A pre-token is certain if it ends this far before the end of its chunk.
LOOKAHEAD = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file's content, for shipping to the tasks; its size doesn't depend on the data."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


class Coder(tiktoken.Encoding):
    """The encoder of a rank file."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        super().__init__("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks=self.ranks)

    @cached_property
    def pieces(self) -> tiktoken.Encoding:
        """An encoder that takes each text as one pre-token."""
        return tiktoken.Encoding("pieces", pat_str="(?s:.+)", special_tokens={}, mergeable_ranks=self.ranks)


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> Coder:
    """The encoder of a rank file, built once per Python process."""
    return Coder(ranks)


def encode_text(coder: Coder, text: str) -> np.ndarray:
    """Ids as little-endian unsigned 32-bit numbers; names of special tokens are plain text."""
    if LONG_BLANK.search(text):
        parts = [coder.pieces.encode_to_numpy(m[0], disallowed_special=()) for m in regex.finditer(PATTERN, text)]
        return np.concatenate(parts).astype("<u4", copy=False)
    return coder.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)


def boundaries(text: str, last: bool) -> list[int]:
    """Ends of pre-tokens at which a text can be cut without changing its ids.

    Left out are those that text beyond the chunk may move, and those after white space,
    whose pre-tokens depend on what follows."""
    limit = len(text) if last else len(text) - LOOKAHEAD
    return [e for e in (m.end() for m in regex.finditer(PATTERN, text)) if e <= limit and not text[e - 1].isspace()]


def encode_chunk(coder: Coder, text: str, first: bool, last: bool, step: int, overlap: int) -> dict:
    """One chunk's ids up to its common boundary with the next chunk.

    ``stop`` is that boundary, counted from the next chunk's start (None: the last chunk,
    or no boundary in common).  ``starts`` lists the boundaries in the part shared with the
    chunk before, and ``skips`` how many ids lie before each."""
    own, stop = boundaries(text, last), None
    if not last:
        following = {step + e for e in boundaries(text[step:], False)}
        stop = next((e for e in own if e in following), None)
        if stop is None:
            return {"ids": b"", "starts": [], "skips": [], "stop": None}
    starts = [] if first else [e for e in own if e <= overlap]
    pieces = [encode_text(coder, text[a:b]) for a, b in zip([0, *starts], [*starts, stop])]
    return {"ids": b"".join(p.tobytes() for p in pieces), "starts": starts,
            "skips": np.cumsum([len(p) for p in pieces[:-1]], dtype=np.int64).tolist(),
            "stop": None if last else stop - step}


def _join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the chunks of each text; they come in order.  A text whose neighbouring chunks
    share no boundary (a word longer than the overlap) gets NULL."""
    parts, whole, stop = [], True, None
    for batch in batches:
        for at in range(batch.num_rows):
            r = batch.slice(at, 1).to_pylist()[0]
            if r["chunk"] == 0:
                parts, whole = [r["ids"]], True
            elif stop in r["starts"]:
                parts.append(r["ids"][4 * r["skips"][r["starts"].index(stop)]:])
            else:
                whole = False
            stop = r["stop"]
            if r["chunk"] == r["chunks"] - 1:
                yield pa.RecordBatch.from_pydict({"id": pa.array([r["id"]], pa.int64()),
                                                  "row": pa.array([r["row"]], pa.int64()),
                                                  "ids": pa.array([b"".join(parts) if whole else None], pa.binary())})
                parts = []


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``id, ids`` for every row: the BPE ids of its whole text as little-endian unsigned
    32-bit numbers.  NULL text counts as empty and has no ids.  Rows may repeat, and
    their ids be NULL; other columns are not read."""
    ranks = read_ranks(docs.sparkSession, ranks_path)
    size = F.length("text")
    rows = source_columns(docs, F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def whole(frame: DataFrame) -> DataFrame:
        return map_columns(frame.select("id", "text"), lambda coder, ids, texts: {
            "id": ids, "ids": [encode_text(coder, t).tobytes() for t in texts]},
            "id long, ids binary", setup=lambda: encoding(ranks))

    # Written once: row numbers depend on row order, which can differ each time the rows are computed.
    long_rows = stored(rows.where(size > chunk_chars + overlap_chars).withColumn("row", F.monotonically_increasing_id())
                       .withColumn("chunks", F.ceil((size - overlap_chars) / chunk_chars).cast("int")), "bpe-long-texts")
    chunks = (long_rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("id", "row", "chunk", "chunks",
                      F.substring("text", F.col("chunk") * chunk_chars + 1,
                                  F.when(F.col("chunk") < F.col("chunks") - 1, chunk_chars + overlap_chars)
                                  .otherwise(2**31 - 1)).alias("text"))
              .repartition("row", "chunk"))

    def pieces(coder, ids, row, chunk, count, texts) -> dict:
        made = [encode_chunk(coder, t, k == 0, k == n - 1, chunk_chars, overlap_chars) for t, k, n in zip(texts, chunk, count)]
        return {"id": ids, "row": row, "chunk": chunk, "chunks": count} | {
            name: [m[name] for m in made] for name in ("ids", "starts", "skips", "stop")}

    encoded = map_columns(chunks, pieces, "id long, row long, chunk int, chunks int, ids binary, "
                          "starts array<int>, skips array<long>, stop int", setup=lambda: encoding(ranks))
    joined = stored(encoded.repartition("row").sortWithinPartitions("row", "chunk")
                    .mapInArrow(_join_chunks, "id long, row long, ids binary"), "bpe-long")
    unjoined = long_rows.join(joined.where("ids is null").select("row"), "row", "left_semi")
    return (whole(rows.where(size <= chunk_chars + overlap_chars))
            .union(joined.where("ids is not null").select("id", "ids")).union(whole(unjoined)))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``bytes`` to rows of ``id, ids``: the bytes of all ids in order."""
    ranks = read_ranks(encoded.sparkSession, ranks_path)
    return map_columns(encoded.select("id", "ids"), lambda coder, keys, ids: {
        "id": keys, "ids": ids, "bytes": [coder.decode_bytes(np.frombuffer(i, "<u4").tolist()) for i in ids]},
        "id long, ids binary, bytes binary", setup=lambda: encoding(ranks))
