"""Packing keeps every id once, without gaps, and follows the curve."""

from __future__ import annotations

import itertools
import os

import numpy as np

from cohortkit.llm.byte_bpe import encoding
from cohortkit.llm.packing import hilbert_keys, pack

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_every_id_once_and_sequences_full(spark):
    texts = [None, "", "one two three", "word " * 700, "ähnlich " * 50, "same text", "same text", "x" * 3000]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row int")
    got = pack(df, RANKS, sequence_length=64).collect()
    with open(RANKS, "rb") as file:
        coder = encoding(file.read())
    for doc_id, text, _ in rows:
        pieces = sorted((p for p in got if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
        assert ids == [*coder.encode_ordinary(text or ""), 1]
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)]).tolist()[:-1]
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    stream = sorted(got, key=lambda p: (p.sequence_id, p.offset))
    assert [p.sequence_id * 64 + p.offset for p in stream] == np.cumsum([0, *(p.length for p in stream)]).tolist()[:-1]


def test_very_long_white_space(spark):
    df = spark.createDataFrame([(1, " " * 3_000_000 + "end")], "doc_id long, text string")
    pieces = pack(df, RANKS).collect()
    assert sum(p.length for p in pieces) == pieces[0].doc_tokens


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
