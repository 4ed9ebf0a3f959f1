"""Co-training against each view alone, on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.llm import quality
from cohortkit.llm.quality import Logistic, co_train


@pytest.mark.parametrize("seed", range(3))
def test_co_training_beats_either_view_alone(seed):
    """Few labels, and two views that each tell something."""
    rng = np.random.default_rng(seed)
    truth = rng.integers(0, 2, 6000).astype(float)
    content, metadata = (truth[:, None] * 1.0 + rng.normal(scale=1.6, size=(6000, 12)) for _ in range(2))
    labels = np.where(np.arange(6000) < 60, truth, np.nan)
    held = slice(4000, None)
    model = co_train(content[:4000], metadata[:4000], labels[:4000])
    right = lambda good: np.mean(good == (truth[held] == 1))
    alone = [right(Logistic.fit(v[:60], truth[:60]).odds(v[held]) > 0) for v in (content, metadata)]
    both = right(model.score(content[held], metadata[held])[:, 2] >= 0.5)
    assert both > max(alone) + 0.02


def test_views_share_no_input():
    assert (quality.metadata_view("en", "a") != quality.metadata_view("en", "b")).any()
    assert quality.content_view("One text.\n").shape == quality.content_view("").shape


def test_held_out_labels_and_odd_rows(spark):
    """Junk is recognised on documents without a label; rows without an id or text are scored, too."""
    rng = np.random.default_rng(1)
    words = "the and of a cat dog house tree river stone cloud bird light road".split()
    rows = [(i, " ".join(rng.choice(words, 60)) + "." if i % 3 else "$$$ ### " * int(rng.integers(5, 40)), "en", f"s{i % 4}") for i in range(300)]
    odd = [(None, "the cat and the dog of a house", None, None), (900, None, "en", None), (901, "", None, "s1"), (5, rows[5][1], "en", "s1")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(0, 0), (None, 1), (7, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    kept = {r.doc_id: r.good for r in docs.select("doc_id", quality.is_good(quality.quality(model)).alias("good")).collect()}
    assert len(kept) == 303 and all(kept[i] == (i % 3 > 0) for i in range(150, 300))
    assert quality.train(docs, labels.where("false")) is None
