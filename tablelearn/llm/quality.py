"""Text quality by a support vector machine on naive Bayes features.

The features say which hashed character 1- to 3-grams a text has.  Each is scaled by the log
ratio of its smoothed frequency in good and bad texts, and a linear hinge-loss model is fitted
to the scaled features by dual coordinate descent.  A logistic curve turns margins into scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tablelearn.llm.common import labelled_sample, settled

BITS = 16
DIMS = 1 << BITS


def grams_present(text: str | None) -> np.ndarray:
    """Sorted buckets of the character 1- to 3-grams that ``text`` has; none if it is empty."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    three = two[:-1] * np.uint32(0x85EBCA77) + codes[2:]
    grams = np.concatenate((codes, two, three))
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
    present = np.zeros(DIMS, bool)
    present[grams >> np.uint32(32 - BITS)] = True
    return present.nonzero()[0]


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of each feature's share among good rows over its share among bad rows."""
    counts = np.full((2, DIMS), smoothing)
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    shares = counts / counts.sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def _scaled(row: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[row]
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, epochs: int = 30, seed: int = 7) -> np.ndarray:
    """Weights (the last is the bias) that minimise the hinge loss, one dual variable at a time."""
    weights, alphas = np.zeros(DIMS + 1), np.zeros(len(rows))
    signs = np.where(good, 1.0, -1.0)
    scaled = [_scaled(row, ratios) for row in rows]
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        largest = 0.0
        for i in order.permutation(len(rows)):
            row, values = rows[i], scaled[i]
            slope = signs[i] * (weights[row] @ values + weights[-1]) - 1
            new = min(max(alphas[i] - slope / (values @ values + 1), 0), cost)
            step = (new - alphas[i]) * signs[i]
            if step:
                weights[row] += step * values
                weights[-1] += step
                alphas[i] = new
                largest = max(largest, abs(step))
        if largest < 1e-4:
            break
    return weights


def fit_curve(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the chance of a good text."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x = np.column_stack((margins, np.ones_like(margins)))
    curve = np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        gradient = x.T @ (chance - target) + 1e-3 * curve
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        move = np.linalg.solve(bend, gradient)
        curve = curve - np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-6:
            break
    return float(max(curve[0], 1e-3)), float(curve[1])


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    curve: tuple[float, float]

    def margin(self, row: np.ndarray) -> float:
        return float(self.weights[row] @ _scaled(row, self.ratios) + self.weights[-1])

    def score(self, text: str | None) -> float:
        slope, offset = self.curve
        return float(1 / (1 + np.exp(-np.clip(slope * self.margin(grams_present(text)) + offset, -30, 30))))


def constant_model(score: float) -> QualityModel:
    """Gives every text the same score."""
    return QualityModel(np.zeros(DIMS), np.zeros(DIMS + 1), (0.0, float(np.log(score / (1 - score)))))


def fit_quality(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit the weights on four fifths of the rows and the curve on the rest."""
    held = np.arange(len(rows)) % 5 == 4
    part = [row for row, out in zip(rows, held) if not out]
    ratios = log_count_ratios(part, good[~held])
    model = QualityModel(ratios, fit_hinge(part, good[~held], ratios), (1.0, 0.0))
    margins = np.array([model.margin(row) for row, out in zip(rows, held) if out])
    return QualityModel(ratios, model.weights, fit_curve(margins, good[held]))


def learn_quality(
    docs: DataFrame,
    text: str = "text",
    label: str = "quality",
    per_label: int = 3000,
    labels: DataFrame | None = None,
    on: str = "doc_id",
) -> QualityModel:
    """Learn from at most ``per_label`` different texts of each label (1 good, 0 bad).

    The label is a column of ``docs``, or of ``labels``, which has the column ``on`` in common.
    Rows with a null text or another label are ignored.  If a label has no text, nothing tells
    texts apart: all then get the smoothed share of good ones, which is 0.5 without any text.
    """

    def present(frames):
        for frame in frames:
            grams = [grams_present(value).astype(np.uint16).tobytes() for value in frame["text"]]
            yield pd.DataFrame({"label": frame["label"], "key": frame["key"], "grams": grams})

    known = F.col(label).isin(0, 1)
    if labels is None:
        docs = docs.where(known)
    else:
        labels = labels.where(known)
    sample = labelled_sample(docs, text, label, per_label, labels, on)
    sample = sample.select(F.col("label").cast("int"), "key", "text")
    # bounded: 2 * per_label rows of at most 2 * DIMS bytes
    found = settled(sample.mapInPandas(present, "label int, key long, grams binary")).orderBy("key").collect()
    good = np.array([row["label"] == 1 for row in found], bool)
    if not good.any() or good.all():
        return constant_model((good.sum() + 1) / (len(good) + 2) if len(good) else 0.5)
    return fit_quality([np.frombuffer(row["grams"], np.uint16).astype(np.int64) for row in found], good)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Columns of these names are replaced.  Null texts count as empty, and empty texts get the
    score of a text without any feature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(value) for value in texts], dtype="float64")

    return docs.withColumn("score", score(F.col(text))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
