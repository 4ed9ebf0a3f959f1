"""Links and components equal those of comparing every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortkit.llm import embedding_dedup
from cohortkit.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, unit string"


def expected(rows: list[tuple]) -> dict[int, tuple]:
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in rows
              if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    links = {i: set() for i, _ in rows}
    units = np.array([v / np.linalg.norm(v) for _, v in usable])
    for a, b in zip(*np.nonzero(units @ units.T >= 0.95)):
        if a != b:
            links[usable[a][0]].add(usable[b][0])
    found = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            fresh = links[todo.pop()] - seen
            seen |= fresh
            todo += fresh
        found[i] = (len(links[i]), min(seen), min(seen) == i)
    return found


@pytest.mark.parametrize("block", [2048, 40])
def test_equals_brute_force(spark, monkeypatch, block):
    """Also with links across many small blocks."""
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    near = [(c + rng.normal(scale=s, size=16)).tolist() for c in centres for s in (0.02, 0.15, 0.2, 0.25, 0.3)]
    vectors = near + near[:30] + [(3 * np.array(v)).tolist() for v in near[:5]] + rng.normal(size=(100, 16)).tolist()
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, float("inf")] * 8]
    rows = [(7 * i, v) for i, v in enumerate(vectors)]
    got = near_duplicate_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == expected(rows) and len(got) == len(rows)


@pytest.mark.parametrize("vectors", [[], [None, [0.0, 0.0], []]])
def test_no_usable_vector(spark, vectors):
    got = near_duplicate_vectors(spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(i, 0, i, True) for i in range(len(vectors))]


def test_clustered_vectors_visit_few_cells():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(200, 64))
    vectors = np.repeat(centres, 5, axis=0) + rng.normal(scale=0.3, size=(1000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    place = embedding_dedup._placement(vectors[::5], math.sqrt(0.1), 64 * 8)
    visits = place([0] * 1000, [1] * 1000, [v.tobytes() for v in vectors])["others"]
    assert sum(map(len, visits)) < 100
