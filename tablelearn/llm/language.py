"""Language identification by the nearest of several clustered centroids per language.

A text becomes a normalised TF-IDF vector of its character 1- to 3-grams.  Learning clusters
each language's sample into a few unit centroids; a text gets the language of the centroid
with the largest cosine, and is rejected when it is too far from all of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tablelearn.llm.common import free_names, labelled_sample, settled

BITS = 14
DIMS = 1 << BITS
UNKNOWN = "und"
#: Texts with fewer different n-grams than this lie farther from every centroid by nature.
SHORT = 300


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed character 1- to 3-grams of the words; None if there is no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.concatenate(([32], np.where(letter, codes, 32), [32])).astype(np.uint32)
    space = codes == 32
    codes = codes[~(space & np.concatenate(([False], space[:-1])))]
    two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    three = two[:-1] * np.uint32(0x85EBCA77) + codes[2:]
    grams = np.concatenate((codes, two, three))
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
    return np.bincount(grams >> np.uint32(32 - BITS), minlength=DIMS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts).astype(np.float32) * idf)


def cluster(vectors: np.ndarray, k: int, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """``k`` unit centroids (fewer if there are fewer vectors), and each vector's cosine."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centres = vectors[chosen]
    for _ in range(steps):
        owner = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[owner == j].sum(0) if (owner == j).any() else centres[j] for j in range(len(centres))])
        moved = _unit(sums)
        if np.allclose(moved, centres, atol=1e-6):
            break
        centres = moved
    return centres, (vectors @ centres.T).max(1)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (rows), the language of each, and the cosine below which a text is rejected."""

    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray
    idf: np.ndarray

    def predict(self, texts) -> pd.DataFrame:
        """``language``, ``score`` (cosine) and ``rejected`` for each text."""
        out = []
        for text in texts:
            counts = gram_counts(text)
            if counts is None or not self.languages:
                out.append((UNKNOWN, 0.0, True))
                continue
            cosines = self.centroids @ _vectors(counts, self.idf)
            best = int(cosines.argmax())
            limit = self.limits[best] * min(1.0, np.count_nonzero(counts) / SHORT) ** 0.5
            out.append((self.languages[best], float(min(max(cosines[best], 0), 1)), bool(cosines[best] < limit)))
        return pd.DataFrame(out, columns=["language", "score", "rejected"])


def learn_languages(
    labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = 400, centroids: int = 4, slack: float = 0.5
) -> LanguageModel:
    """Learn from at most ``per_language`` different texts of each language.

    A text is later rejected if its cosine is below ``slack`` times the smallest one that the
    centroid's language had in the sample; for short texts the limit falls with their length.  Rows without a text, letters or a language are
    ignored; with none left, the model calls every text ``und``.
    """

    def count(frames):
        for frame in frames:
            rows = []
            for label, value in zip(frame["label"], frame["text"]):
                counts = gram_counts(value)
                if counts is not None:
                    at = counts.nonzero()[0]
                    rows.append((label, at.tolist(), counts[at].tolist()))
            yield pd.DataFrame(rows, columns=["label", "grams", "counts"])

    sample = labelled_sample(labelled, text, language, per_language).select("label", "text")
    sample = settled(sample.mapInPandas(count, "label string, grams array<int>, counts array<int>"))
    total = sample.count()
    found = sample.select(F.explode("grams").alias("gram")).groupBy("gram").count().collect()
    idf = np.full(DIMS, np.log(1 + total), np.float32)
    for row in found:  # at most DIMS rows
        idf[row["gram"]] = np.log((1 + total) / (1 + row["count"])) + 0.1

    def centre(frame: pd.DataFrame) -> pd.DataFrame:
        rows = np.zeros((len(frame), DIMS), np.float32)
        for i, (grams, counts) in enumerate(zip(frame["grams"], frame["counts"])):
            rows[i, grams] = counts
        centres, cosines = cluster(_vectors(rows, idf), centroids)
        limit = slack * float(cosines.min())
        return pd.DataFrame({"label": frame["label"].iloc[0], "centre": [c.tolist() for c in centres], "lowest": limit})

    rows = sample.groupBy("label").applyInPandas(centre, "label string, centre array<float>, lowest double").collect()
    rows.sort(key=lambda r: (r["label"], r["centre"]))
    return LanguageModel(
        [r["label"] for r in rows],
        np.array([r["centre"] for r in rows], np.float32).reshape(len(rows), DIMS),
        np.array([r["lowest"] for r in rows]),
        idf,
    )


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` (each replaced if it exists).

    A null text, or one without a letter, is ``und`` with score 0 and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    (found,) = free_names(docs, "language_found")
    new = {"lang_pred": "language", "score": "score", "rejected": "rejected"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new]
    return docs.withColumn(found, predict(F.col(text))).select(
        *kept, *[F.col(found)[field].alias(name) for name, field in new.items()]
    )
