"""Document quality by co-training two views.

One logistic classifier sees only the text (byte frequencies, word variety, length, lines), the other only
what is known about the page (language and source).  Both
learn from the labelled documents.  Over a few rounds each then labels the unlabelled
documents it is most sure of, and the other learns from those as well.  A held-out part of the
labels calibrates both views and weighs them against each other.

The classifiers are fitted on bounded samples; every document is scored from its whole text.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import map_columns

SAMPLE_LABELLED = 8000
SAMPLE_UNLABELLED = 4000
ROUNDS = 3
# Share of the unlabelled sample that each view labels for the other in a round.
CONFIDENT = 0.1
HASHED = 32


def content_view(text: str) -> np.ndarray:
    data = text.encode("utf-8", "surrogatepass")
    shares = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data)))
    words = data.split()
    variety = len(set(words)) / max(1, len(words)) ** 0.9
    lines = text.count("\n") + 1
    return np.append(shares, [variety, len(data) / (1 + len(words)) / 10, *np.log1p([len(text), lines, len(text) / lines])])


def metadata_view(lang: str | None, source: str | None) -> np.ndarray:
    out = np.zeros(2 * HASHED)
    out[zlib.crc32(str(lang).encode()) % HASHED] = 1
    out[HASHED + zlib.crc32(str(source).encode()) % HASHED] = 1
    return out


@dataclass
class Logistic:
    """Ridge logistic regression on standardised features."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0)
        scale[scale < 1e-9] = np.inf
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        w = np.zeros(z.shape[1])
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            curve = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + ridge * np.eye(len(w))
            w += np.linalg.solve(curve, z.T @ (y - p) - ridge * w)
        return cls(mean, scale, w)

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds, bounded so that no view can overrule the other without limit."""
        return np.clip(((x - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1], -15, 15)


@dataclass
class QualityModel:
    content: Logistic
    metadata: Logistic
    blend: Logistic

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Calibrated probability of good quality from each view alone and from both."""
        views = np.column_stack([self.content.odds(content), self.metadata.odds(metadata)])
        return 1 / (1 + np.exp(-np.column_stack([views, self.blend.odds(views)])))


def co_train(content: np.ndarray, metadata: np.ndarray, labels: np.ndarray) -> QualityModel:
    """``labels``: 1, 0, or NaN for unlabelled rows."""
    known = np.flatnonzero(~np.isnan(labels))
    held, taught = known[::4], np.setdiff1d(known, known[::4])
    views = (content, metadata)
    target = [np.full(len(labels), np.nan) for _ in views]
    for t in target:
        t[taught] = labels[taught]

    def fitted(view: int) -> Logistic:
        rows = ~np.isnan(target[view])
        return Logistic.fit(views[view][rows], target[view][rows])

    open_rows = np.flatnonzero(np.isnan(labels))
    share = labels[taught].mean()
    for _ in range(ROUNDS if len(open_rows) else 0):
        models = [fitted(0), fitted(1)]
        for view, other in ((0, 1), (1, 0)):
            fresh = open_rows[np.isnan(target[other][open_rows])]
            odds = models[view].odds(views[view][fresh])
            order, n = np.argsort(odds), int(CONFIDENT * len(open_rows))
            # As many of each label as the labelled documents have, and only clear cases.
            good, bad = order[::-1][:round(n * share)], order[:round(n * (1 - share))]
            target[other][fresh[good[odds[good] > 2]]] = 1
            target[other][fresh[bad[odds[bad] < -2]]] = 0
    models = [fitted(0), fitted(1)]
    both = np.column_stack([m.odds(v[held]) for m, v in zip(models, views)])
    return QualityModel(*models, Logistic.fit(both, labels[held]))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> QualityModel | None:
    """Fit on at most ``SAMPLE_LABELLED`` labelled documents and about ``SAMPLE_UNLABELLED`` others,
    both chosen by a hash of ``doc_id``.  None if the labels don't hold both classes.  Rows without an
    id are not learned from; where a label repeats, any one counts; repeated rows are learned from each."""
    chosen = (labels.select(F.col("doc_id").alias("id"), F.col(label_col).cast("double").alias("label"))
              .where("id is not null and label in (0, 1)").dropDuplicates(["id"])
              .orderBy(F.xxhash64("id")).limit(SAMPLE_LABELLED))
    docs = docs.where("doc_id is not null")
    share = max(1, docs.select("doc_id").count() // SAMPLE_UNLABELLED)
    sample = (docs.select("doc_id", "text", "lang", "source").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"), "left")
              .where((F.col("label").isNotNull()) | (F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)))

    def views(ids: list, texts: list, langs: list, sources: list, label: list) -> dict:
        return {"id": ids, "label": label,
                "content": [content_view(t or "").astype(np.float32).tobytes() for t in texts],
                "metadata": [metadata_view(g, s).astype(np.float32).tobytes() for g, s in zip(langs, sources)]}

    rows = sorted(map_columns(sample.select("doc_id", "text", "lang", "source", "label"), views,
                              "id long, label double, content binary, metadata binary").collect(),
                  key=lambda r: (zlib.crc32(str(r.id).encode()), r.content))
    target = np.array([np.nan if r.label is None else r.label for r in rows])
    if len(set(target[~np.isnan(target)][::4])) < 2 or len(set(np.delete(target[~np.isnan(target)], np.s_[::4]))) < 2:
        return None
    matrix = lambda name: np.array([np.frombuffer(r[name], np.float32) for r in rows], float)
    return co_train(matrix("content"), matrix("metadata"), target)


def quality(model: QualityModel | None) -> Column:
    """Struct of probabilities of good quality (``content``, ``metadata``, ``both``) from the columns
    ``text``, ``lang`` and ``source``, any of which may be NULL.  Without a model all are NULL."""
    kind = "content double, metadata double, both double"
    if model is None:
        return F.lit(None).cast(f"struct<{kind.replace(' ', ':').replace(',:', ',')}>")

    @F.pandas_udf(kind)
    def run(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.DataFrame:
        made = []
        for at in range(0, len(texts), 256):
            part = [(t or "", g, s) for t, g, s in zip(texts[at:at + 256], langs[at:at + 256], sources[at:at + 256])]
            made.append(model.score(np.array([content_view(t) for t, _, _ in part]),
                                    np.array([metadata_view(g, s) for _, g, s in part])))
        return pd.DataFrame(np.concatenate(made) if made else np.zeros((0, 3)), columns=["content", "metadata", "both"])

    return run("text", "lang", "source")


def is_good(score: Column, least: float = 0.5) -> Column:
    """Whether a document stays; one without a score does."""
    return F.coalesce(score.both >= least, F.lit(True))
