"""Severity of toxic language, by cumulative-link ordinal regression.

A text's features are its distinct words and the first letters of its words,
hashed.  One weight vector serves all grades; ordered thresholds cut its score
into grades, ``P(grade > k) = sigmoid(score - threshold[k])``.  Weights are
sparse: only features that differ clearly between labels take part, and an L1
penalty removes more of them.

NULL, blank or unknown text gets the grade that the thresholds give to a score
of zero.  An empty training set gives a model that grades everything 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from balancebook.llm import texts
from balancebook.llm.samples import labelled_texts

FEATURES = 1 << 20
#: Word starts that count as features of their own, in bytes; they catch inflected forms.
STEMS = (4, 5)


def feature_rows(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, feature) pairs of a block of texts; only features marked in ``wanted``, if given."""
    words, stems, first_word = texts.words_and_stems(data, offsets, STEMS)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    pairs = []
    for hashes in (words, *stems):
        features = (hashes & np.uint64(FEATURES - 1)).astype(np.int64)
        keep = slice(None) if wanted is None else wanted[features]
        pairs.append(rows[keep] * FEATURES + features[keep])
    found = np.unique(np.concatenate(pairs))
    return found // FEATURES, found % FEATURES


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class SeverityModel:
    """Shared weights by feature and ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) per text and threshold k."""
        return sigmoid(scores[:, None] - self.thresholds)


def fit_severity(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, importance: np.ndarray,
                 penalty: float = 2e-4, steps: int = 400) -> SeverityModel:
    """Fit weights and thresholds to ``grades`` (0 to K, one per row) by proximal gradient ascent of the likelihood.

    ``rows`` and ``features`` are the set features; ``importance`` weighs the rows.
    """
    top = int(grades.max()) if len(grades) else 0
    if not top:
        return SeverityModel(np.zeros(FEATURES, np.float32), np.full(1, 35.0))
    used, column = np.unique(features, return_inverse=True)
    share = importance / importance.sum()
    raised = np.array([share[grades > k].sum() for k in range(top)])
    cuts = np.sort(-np.log(np.clip(raised, 1e-6, 1 - 1e-6) / (1 - np.clip(raised, 1e-6, 1 - 1e-6))))
    weights, speed, scale = np.zeros(len(used)), np.zeros(len(used)), np.full(len(used), 1e-12)
    for _ in range(steps):
        scores = np.bincount(rows, weights[column], minlength=len(grades))
        bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
        upper = sigmoid(np.clip(bounds[grades + 1] - scores, -35, 35))
        lower = sigmoid(np.clip(bounds[grades] - scores, -35, 35))
        mass = np.maximum(upper - lower, 1e-9)
        gradient = np.bincount(column, (share * (upper + lower - 1))[rows], minlength=len(used))
        scale = 0.99 * scale + 0.01 * gradient**2
        speed = 0.9 * speed + 0.1 * gradient
        rate = 0.05 / (np.sqrt(scale) + 1e-4)
        weights = weights + rate * speed
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        for k in range(top):
            move = (share * upper * (1 - upper) / mass)[grades == k].sum() - (share * lower * (1 - lower) / mass)[grades == k + 1].sum()
            cuts[k] += 2.0 * move
        cuts = np.maximum.accumulate(cuts)
    model = SeverityModel(np.zeros(FEATURES, np.float32), cuts)
    model.weights[used] = weights
    return model


def telling_features(rows: np.ndarray, features: np.ndarray, marked: np.ndarray, least_z: float = 4.0) -> np.ndarray:
    """Mask of the features whose share differs between marked and other rows by ``least_z`` standard errors."""
    inside = np.bincount(features[marked[rows]], minlength=FEATURES)
    outside = np.bincount(features[~marked[rows]], minlength=FEATURES)
    n, m = max(int(marked.sum()), 1), max(int((~marked).sum()), 1)
    pooled = (inside + outside + 1) / (n + m + 2)
    return np.abs(inside / n - outside / m) >= least_z * np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))


def train_on_flags(docs: DataFrame, flags: DataFrame, per_label: int = 3000, grades: int = 3) -> SeverityModel:
    """Train severity grades 0 to ``grades`` from a yes/no ``label`` (1: toxic) per doc_id.

    At most ``per_label`` documents of each label are used.  A first fit on the flags alone scores the toxic
    sample; equal parts of it by score become the grades of the second fit, so severity means the amount of
    evidence.  Clean rows are weighted up to their share among all labelled documents.
    """
    sample = labelled_texts(docs, flags, per_label).toPandas().sort_values("doc_id")  # bounded by per_label
    toxic = sample["label"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return fit_severity(*(np.zeros(0, np.int64),) * 4)
    found = [(first + rows, features) for first, data, offsets in texts.blocks(pa.array(sample["text"], pa.string()))
             for rows, features in [feature_rows(data, offsets)]]
    rows, features = (np.concatenate(x) for x in zip(*found, strict=True))
    keep = telling_features(rows, features, toxic)[features]
    rows, features = rows[keep], features[keep]
    totals = {r.label: r["count"] for r in flags.where("label in (0, 1)").groupBy("label").count().collect()}
    importance = np.where(toxic, totals.get(1, 1) / toxic.sum(), totals.get(0, 1) / (~toxic).sum())
    first = fit_severity(rows, features, toxic.astype(np.int64), importance)
    scores = np.bincount(rows, first.weights[features], minlength=len(toxic))
    order = np.argsort(np.argsort(scores[toxic], kind="stable"))
    graded = np.zeros(len(toxic), np.int64)
    graded[toxic] = 1 + order * grades // len(order)
    return fit_severity(rows, features, graded, importance)


def toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Per document: ``doc_id``, ``toxic`` (likelier than not), ``grade``, ``expected_severity`` (mean of the grades)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value.weights, shared.value.weights != 0
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, data, offsets in texts.blocks(batch.column(1)):
                rows, features = feature_rows(data, offsets, wanted)
                scores[first : first + len(offsets) - 1] = np.bincount(rows, weights[features], minlength=len(offsets) - 1)
            above = shared.value.exceedance(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above[:, 0] >= 0.5), pa.array((above >= 0.5).sum(axis=1), pa.int32()), pa.array(above.sum(axis=1))],
                ["doc_id", "toxic", "grade", "expected_severity"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, toxic boolean, grade int, expected_severity double")
