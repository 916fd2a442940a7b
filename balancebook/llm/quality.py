"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded from statistics of its
words; gated attention weighs the passages; the weighted mean of their encodings
gives the document's score.  Labels exist only for documents, so training learns
which passages matter.

NULL and blank texts are one passage without words.  Without labels of both kinds
every document scores the share of good labels, or 0.5 if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.llm import texts
from balancebook.llm.samples import held_out, labelled_texts

PASSAGE_WORDS = 48
Model = dict[str, np.ndarray]


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of each passage (row), and the first passage of each text; every text has one at least."""
    hashes, starts, ends, first_word = texts.words(data, offsets)
    counts = np.diff(first_word)
    per_text = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    first = np.cumsum(per_text) - per_text
    owner = np.repeat(np.arange(len(counts)), per_text)
    begin = first_word[owner] + (np.arange(len(owner)) - first[owner]) * PASSAGE_WORDS
    end = np.minimum(begin + PASSAGE_WORDS, first_word[owner + 1])

    def share(of_bytes: np.ndarray) -> np.ndarray:
        """Per word the part of its bytes for which this holds."""
        sums = np.zeros(len(data) + 1)
        np.cumsum(of_bytes, out=sums[1:])
        return (sums[ends] - sums[starts]) / (ends - starts)

    same = lambda n: np.concatenate([np.zeros(min(n, len(hashes))), hashes[n:] == hashes[:-n]]) if len(hashes) else np.zeros(0)
    last = data[ends - 1] if len(ends) else np.zeros(0, np.uint8)
    length = (ends - starts).astype(np.float64)
    upper = (data >= 65) & (data <= 90)
    letters = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    words = np.stack([
        np.minimum(length, 40) / 10, np.minimum(length, 40) ** 2 / 100, length <= 3, same(1), same(2), share(upper), share(letters) == 0, share(letters),
        share((data >= 48) & (data <= 57)), share(data >= 128), last == 33, last == 46, last == 44,
        upper[starts] if len(starts) else np.zeros(0)], axis=1).astype(np.float64)
    sums = np.zeros((len(words) + 1, words.shape[1]))
    np.cumsum(words, axis=0, out=sums[1:])
    size = np.maximum(end - begin, 0)
    means = (sums[np.maximum(end, begin)] - sums[begin]) / np.maximum(size, 1)[:, None]
    return np.column_stack([means, np.log1p(size)]), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _forward(model: Model, x: np.ndarray, first: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    encoded = np.tanh((x - model["mean"]) / model["spread"] @ model["encode"] + model["offset"])
    content, gate = np.tanh(encoded @ model["content"]), _sigmoid(encoded @ model["gate"])
    raw = (content * gate) @ model["attend"]
    raw = np.exp(raw - np.maximum.reduceat(raw, first)[owner])
    attention = raw / np.add.reduceat(raw, first)[owner]
    bag = np.add.reduceat(attention[:, None] * encoded, first)
    return encoded, content, gate, attention, bag, _sigmoid(bag @ model["weigh"] + model["bias"])


def fit(x: np.ndarray, first: np.ndarray, labels: np.ndarray, importance: np.ndarray, width: int = 12, steps: int = 500) -> Model:
    """Train on bags of passages ``x`` that start at ``first``, by Adam on the weighted cross-entropy."""
    r = np.random.default_rng(7)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    model = {"encode": r.normal(0, 0.3, (x.shape[1], width)), "offset": np.zeros(width), "content": r.normal(0, 0.3, (width, 8)),
             "gate": r.normal(0, 0.3, (width, 8)), "attend": r.normal(0, 0.3, 8), "weigh": r.normal(0, 0.3, width), "bias": np.zeros(1)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    share = importance / importance.sum()
    scaled = (x - mean) / spread
    for step in range(1, steps + 1):
        encoded, content, gate, attention, bag, score = _forward(model | {"mean": mean, "spread": spread}, x, first, owner)
        error = share * (score - labels)
        to_bag = (error[:, None] * model["weigh"])[owner]
        pull = (encoded * to_bag).sum(axis=1)
        to_raw = attention * (pull - np.add.reduceat(attention * pull, first)[owner])
        to_content = to_raw[:, None] * model["attend"] * gate * (1 - content**2)
        to_gate = to_raw[:, None] * model["attend"] * content * gate * (1 - gate)
        to_code = (attention[:, None] * to_bag + to_content @ model["content"].T + to_gate @ model["gate"].T) * (1 - encoded**2)
        slopes = {"encode": scaled.T @ to_code, "offset": to_code.sum(axis=0), "content": encoded.T @ to_content, "gate": encoded.T @ to_gate,
                  "attend": (content * gate).T @ to_raw, "weigh": bag.T @ error, "bias": error.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + 1e-5 * model[k]
            m, v = moments[k] = (0.9 * moments[k][0] + 0.1 * slope, 0.99 * moments[k][1] + 0.01 * slope**2)
            model[k] = model[k] - 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model | {"mean": mean, "spread": spread}


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> Model | float:
    """Learn from at most ``per_label`` documents of each ``label`` (1: good), none of the held-out fold.

    Labels are weighted by their share among all labelled documents, so scores are probabilities.
    """
    totals = {r.label: r["count"] for r in labels.where("label in (0, 1)").where(~held_out()).groupBy("label").count().collect()}
    if len(totals) < 2:
        return float(next(iter(totals), 0.5))
    sample = labelled_texts(docs, labels.where("label in (0, 1)"), per_label).toPandas().sort_values("doc_id")  # bounded by per_label
    good = sample["label"].to_numpy(np.float64)
    if not 0 < good.sum() < len(good):
        return totals[1] / sum(totals.values())
    found, first, n = [], [], 0
    for _, data, offsets in texts.blocks(pa.array(sample["text"], pa.string())):
        x, at = passages(data, offsets)
        found.append(x)
        first.append(at + n)
        n += len(x)
    importance = np.where(good == 1, totals[1] / good.sum(), totals[0] / (1 - good).sum())
    return fit(np.concatenate(found), np.concatenate(first), good, importance)


def quality_scores(docs: DataFrame, model: Model | float) -> DataFrame:
    """Per document ``doc_id`` and ``score``, the probability of a good label."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, shared.value if isinstance(shared.value, float) else 0.0)
            for row, data, offsets in texts.blocks(batch.column(1)) if isinstance(shared.value, dict) else ():
                x, first = passages(data, offsets)
                owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
                scores[row : row + len(first)] = _forward(shared.value, x, first, owner)[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def with_prediction(scores: DataFrame, least: float = 0.3) -> DataFrame:
    """Add ``held_out`` and ``predicted``: 1 from a score of ``least`` on."""
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
