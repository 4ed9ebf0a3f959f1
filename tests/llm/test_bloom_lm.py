"""The n-gram model against plain counting."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from cohortkit.llm import bloom_lm
from cohortkit.llm.bloom_lm import LogFrequencyFilter, build_segment, score, segment


def test_filter_returns_rounded_counts():
    rng = np.random.default_rng(1)
    keys, counts = rng.integers(0, 2**64, 20_000, np.uint64), rng.integers(1, 500, 20_000)
    part = segment(keys)
    held = LogFrequencyFilter({i: build_segment(keys[part == i], counts[part == i]).tobytes() for i in range(256)})
    found = held.count(keys)
    assert (found * bloom_lm.BASE > counts).all()
    assert (found <= counts).mean() > 0.97
    assert (held.count(rng.integers(0, 2**64, 20_000, np.uint64)) == 0).mean() > 0.97


def test_false_hits_stay_rare_in_large_segments():
    keys = np.random.default_rng(2).integers(0, 2**56, 700_000, np.uint64)     # all in the first segment
    held = LogFrequencyFilter({0: build_segment(keys[:600_000], np.ones(600_000)).tobytes()})
    assert (held.count(keys[:600_000]) >= 1).all()
    assert (held.count(keys[600_000:]) > 0).mean() < 0.03


@pytest.mark.parametrize("times", [1, 2, 4, 7, 40])
def test_words_after_a_rare_word_share_one_probability(times):
    """The rare word comes before ``times`` different words, each of which occurs three times in all."""
    rng = np.random.default_rng(times)
    keys = rng.integers(0, 2**64, 2 * times + 1, np.uint64)
    pairs, words, rare = keys[:times], keys[times:-1], keys[-1:]
    counts = np.concatenate([np.ones(times), np.full(times, 3), [times]])
    part = segment(keys, 3)
    held = LogFrequencyFilter({int(i): build_segment(keys[part == i], counts[part == i]).tobytes() for i in np.unique(part)}, 3)
    own = held.count(words) / (4 * times)
    total = [bloom_lm.following(held.count(pairs), bloom_lm.BASE * held.count(words), bloom_lm.BASE * held.count(rare), own, s).sum()
             for s in bloom_lm.STRENGTHS]
    assert 0.3 < min(total) and max(total) <= 1


def test_scores_are_the_same_in_any_number_of_rounds(spark, monkeypatch):
    df = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} common w{i}") for i in range(300)], "doc_id long, text string")
    monkeypatch.setattr(bloom_lm, "FREQUENT_WORDS", 3)
    once = sorted(score(df, df.where("doc_id < 200")).collect())
    monkeypatch.setattr(bloom_lm, "ROUND_BYTES", 500)
    monkeypatch.setattr(bloom_lm, "PROBE_TOKENS", 100)
    assert len(bloom_lm.rounds_of(dict.fromkeys(range(256), 20))) == 11
    assert [tuple(r) for r in sorted(score(df, df.where("doc_id < 200")).collect())] == [pytest.approx(tuple(r)) for r in once]


def test_probing_several_rounds_holds_few_bytes_a_key(spark):
    keys = np.random.default_rng(3).integers(0, 2**64, 50_000, np.uint64)
    part, rounds = segment(keys), [(0, 127), (128, 255)]
    held = [LogFrequencyFilter({i: build_segment(keys[part == i], np.full((part == i).sum(), 5)).tobytes() for i in range(first, last + 1)})
            for first, last in rounds]
    filters, asked = [spark.sparkContext.broadcast(h) for h in held], np.tile(keys, 20)
    tracemalloc.start()
    try:
        found = bloom_lm.rounded_counts(rounds, filters, asked)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (found == np.tile(np.where(part < 128, held[0].count(keys), held[1].count(keys)), 20)).all() and found.min() > 1
    assert peak < 32 * len(asked)


def test_large_corpora_have_more_segments(spark, monkeypatch):
    df = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} common w{i}") for i in range(300)], "doc_id long, text string")
    monkeypatch.setattr(bloom_lm, "FREQUENT_WORDS", 3)
    few = sorted(map(tuple, score(df, df.where("doc_id < 200")).collect()))
    monkeypatch.setattr(bloom_lm, "SEGMENT_TEXT", 5)
    many = sorted(map(tuple, score(df, df.where("doc_id < 200")).collect()))
    # Other segments have other false hits.
    assert [r[:-1] for r in many] == [pytest.approx(r[:-1]) for r in few] and np.mean([a == pytest.approx(b) for a, b in zip(few, many)]) > 0.9


def test_scores_equal_plain_counts(spark, monkeypatch):
    texts = ["The cat sat", "the CAT ran\tfar", None, "", "a b É é", "the the the", "new words only", "the cat sat"] + ["filler text"] * 20
    rows = [(i, t, 1.0) for i, t in enumerate(texts)] + [(None, "the cat", 0.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    seen = df.where("doc_id <> 6")
    monkeypatch.setattr(bloom_lm, "FREQUENT_WORDS", 3)

    def split(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]

    counts = Counter(w for i, t in enumerate(texts) if i != 6 for w in split(t))
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score(df, seen).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        words, r = split(text), got[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        want = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert r.base_score == pytest.approx(want) and want - 0.31 < r.score <= 0
    assert got[20].score > got[20].base_score   # a text seen often


def test_no_training_text_and_empty_table(spark):
    df = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = score(df, df.where("false")).first()
    assert (row.n_known, row.train_tokens) == (0, 0) and row.score <= 0
    assert score(df.where("false"), df).count() == 0
