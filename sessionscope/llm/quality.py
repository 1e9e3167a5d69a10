"""Quality classifier: a linear support vector machine over n-grams scaled by naive Bayes ratios.

The n-grams are byte strings of a fixed length, hashed to a fixed number of slots; a document
is the set of slots it holds. Each slot is scaled by the log ratio of its frequency in either
class, then a hinge-loss model is fitted by dual coordinate descent and its margin is turned
into a probability. The model is fitted on a bounded sample of labelled documents; every
document is scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscope.llm.texts import texts_of, utf8_rows


@dataclass(frozen=True)
class MarginModel:
    """Weights per slot (naive Bayes ratios included), bias, and the slope and shift of the probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float
    gram: int


class Slots:
    """Turns a text into the distinct slots of its n-grams, without sorting them.

    How often its n-grams repeat on average sets further slots, four for each doubling, so
    that a text of few n-grams repeated many times differs from a short one.
    """

    def __init__(self, bits: int, gram: int) -> None:
        self.bits, self.gram = bits, gram
        self.last = np.zeros(1 << bits, np.int64)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        count = len(data) - self.gram + 1
        if count <= 0:
            return np.zeros(0, np.uint32)
        code = data[:count].astype(np.uint32)
        for i in range(1, self.gram):
            code = code * np.uint32(257) + data[i:count + i]
        slots = (code * np.uint32(2654435769)) >> np.uint32(32 - self.bits)
        place = np.arange(count)
        self.last[slots] = place  # the last n-gram of each slot stands for it
        slots = slots[self.last[slots] == place]
        repeats = int(4 * np.log2(count / len(slots)))
        return np.concatenate([slots, np.arange(repeats, dtype=np.uint32)])


def fit_margin(rows: list[np.ndarray], labels: np.ndarray, bits: int, gram: int, cost: float = 3.0,
               epochs: int = 12, smoothing: float = 1.0, seed: int = 7) -> MarginModel:
    """Fit the model on documents given as slot sets, with labels 0 and 1.

    A quarter of the rows is left out of the descent and fits the probability. With a single
    class, or no rows, the model gives every document the smoothed share of label 1.
    """
    share = (labels.sum() + 1.0) / (len(labels) + 2.0)
    prior = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return MarginModel(np.zeros(1 << bits, np.float32), 0.0, 0.0, prior, gram)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    fit, rest = order[len(order) // 4:], order[:len(order) // 4]
    counts = np.full((2, 1 << bits), smoothing)
    for i in fit:
        counts[int(labels[i])][rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    sides = np.where(labels == 1, 1.0, -1.0)
    limits = {s: cost * len(fit) / (2 * max(1, (sides[fit] == s).sum())) for s in (1.0, -1.0)}
    scaled = {i: ratio[rows[i]] / np.sqrt(len(rows[i]) + 1.0) for i in fit}
    norms = {i: float(x @ x) + 1.0 for i, x in scaled.items()}  # the bias is a feature that is always 1
    weights, bias, alpha = np.zeros(1 << bits), 0.0, np.zeros(len(rows))
    for _ in range(epochs):
        for i in rng.permutation(fit):
            x, y = scaled[i], sides[i]
            slope = y * (weights[rows[i]] @ x + bias) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), limits[y])
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * y * x
                bias += (new - alpha[i]) * y
                alpha[i] = new
    weights = (weights * ratio).astype(np.float32)
    margins = np.array([margin(weights, bias, rows[i]) for i in rest])
    slope, shift = logistic(margins, labels[rest])
    return MarginModel(weights, bias, slope, shift, gram)


def margin(weights: np.ndarray, bias: float, slots: np.ndarray) -> float:
    """Distance from the separating plane, of a document scaled to the square root of its size."""
    return float(weights[slots].sum(dtype=np.float64) / np.sqrt(len(slots) + 1.0) + bias)


def logistic(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the probability of label 1 given one value, by Newton's method with a light ridge."""
    x = np.stack([values, np.ones(len(values))], 1)
    beta, ridge = np.zeros(2), np.diag([1e-3, 1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents, evenly by the hash of their id: (doc_id, text, label)."""
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(target).cast("int").alias("label"))
             .where("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"]))
    chosen = known.join(texts_of(docs).select("doc_id"), "doc_id", "left_semi")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return texts_of(docs).join(F.broadcast(chosen), "doc_id")  # at most `limit` rows of two numbers


def fit_quality(docs: DataFrame, labels: DataFrame, target: str = "quality", sample: int = 8000,
                bits: int = 18, gram: int = 4) -> MarginModel:
    """Fit the classifier on at most ``sample`` labelled documents, whose slot sets come to the driver."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Slots(bits, gram)
        for batch in batches:
            found = [of(x).tobytes() for x in utf8_rows(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(found, pa.binary())],
                                             ["doc_id", "label", "slots"])

    rows = labelled_sample(docs, labels, target, sample).mapInArrow(slots, "doc_id long, label int, slots binary")
    found = rows.toPandas().sort_values("doc_id", kind="stable")
    return fit_margin([np.frombuffer(x, np.uint32) for x in found.slots], found.label.to_numpy(), bits, gram)


def score_quality(docs: DataFrame, model: MarginModel) -> DataFrame:
    """Probability of label 1 for every document: (doc_id, score).

    Missing and empty texts hold no n-gram and get the score of the bias alone; repeated rows
    are scored each; other columns are ignored.
    """
    bits = len(model.weights).bit_length() - 1

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Slots(bits, model.gram)
        for batch in batches:
            z = np.array([margin(model.weights, model.bias, of(x)) for x in utf8_rows(batch["text"])])
            p = 1 / (1 + np.exp(-np.clip(z * model.slope + model.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p, pa.float64())], ["doc_id", "score"])

    return texts_of(docs).mapInArrow(scores, "doc_id long, score double")
