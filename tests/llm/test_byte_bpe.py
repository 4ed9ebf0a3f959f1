"""Encoding in overlapping chunks equals encoding at once, and decodes to the text."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from cohortkit.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def coder():
    with open(RANKS, "rb") as file:
        return byte_bpe.encoding(file.read())


def odd_text(rng: random.Random, n: int) -> str:
    """Words, runs of white space, contractions, digits and signs in random order."""
    parts = ["word", " the", "'re", "'", "'s", "  ", "\n\n", "\t", " 12", "345", "é", " naïve", "漢字", "!?", " --", " ", "🙂", "don't"]
    return "".join(rng.choice(parts) for _ in range(n))


def test_encodes_like_one_pass_and_decodes(spark, coder):
    rng = random.Random(5)
    texts = [odd_text(rng, n) for n in (0, 1, 60, 61, 200, 500, 900, 2000)]
    texts += [None, " ", "x" * 1500, "a b " * 70 + "y" * 300 + " c d" * 90, " " * 700 + "end", "same"]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(13, "same", "again"), (None, "no id", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(((r.id is None, r.id or 0, bytes(r.ids), bytes(r.bytes)) for r in
                  byte_bpe.decode(byte_bpe.encode(df, RANKS, chunk_chars=200, overlap_chars=60), RANKS).collect()))
    want = sorted((i is None, i or 0, np.array(coder.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode())
                  for i, t, _ in rows)
    assert got == want


def test_long_texts_stay_whole_when_row_order_changes(spark):
    def shuffled(batches):
        rows = [r for b in batches for r in b.to_pylist()]
        random.SystemRandom().shuffle(rows)
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("text", pa.string())]))

    parts = spark.sparkContext.defaultParallelism
    texts = (spark.range(0, 6 * parts, 1, parts)
             .selectExpr("id as doc_id", "concat(repeat(if(id % 6 = 0, 'x', 'a b '), 400), id) as text")
             .mapInArrow(shuffled, "doc_id long, text string"))
    got = byte_bpe.decode(byte_bpe.encode(texts, RANKS, chunk_chars=200, overlap_chars=60), RANKS).collect()
    assert sorted((r.id, bytes(r.bytes).decode()) for r in got) == [
        (i, ("a b " if i % 6 else "x") * 400 + str(i)) for i in range(6 * parts)]


def test_neighbouring_chunks_meet_at_a_boundary(coder):
    text, step, overlap = odd_text(random.Random(6), 900), 300, 60
    count = -(-(len(text) - overlap) // step)
    made = [byte_bpe.encode_chunk(coder, text[k * step:] if k == count - 1 else text[k * step:(k + 1) * step + overlap],
                                  k == 0, k == count - 1, step, overlap) for k in range(count)]
    assert count > 5 and all(a["stop"] in b["starts"] for a, b in zip(made, made[1:]))


def test_chunks_without_a_common_boundary_are_reported(coder):
    assert byte_bpe.encode_chunk(coder, "z" * 60, True, False, 50, 10)["stop"] is None


def test_white_space_of_any_length(spark):
    texts = ["start" + " " * 3_000_000 + "end", "\n\t" * 600_000 + "x"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in byte_bpe.decode(byte_bpe.encode(df, RANKS), RANKS).collect():
        assert bytes(r.bytes).decode() == texts[r.id]


def test_long_white_space_encodes_like_one_pass(coder):
    for text in ("a b  " + " " * 30_000 + "x é\n", "hi" + "\n \t" * 9000 + "you 12'll", "\n" * 25_000):
        assert byte_bpe.encode_text(coder, text).tolist() == coder.encode_ordinary(text)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(df, RANKS).count() == 0
