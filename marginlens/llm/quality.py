"""Text quality by a factorisation machine over words and structure.

Each feature has a weight and a short vector, and two features interact by the
product of their vectors.  The sum over all pairs is half the square of the sum
less the sum of squares, so scoring takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.text import words

#: Labelled documents used for training, at most.
MAX_LABELLED = 10_000
HASHED_WORDS = 2**14
FACTORS = 8
EPOCHS = 12
RATE = 0.1
#: Steps into which each structure statistic is cut.
STEPS = 16
SYMBOLS = "#*$%&|<>"


def structure(text: str, tokens: list[bytes]) -> np.ndarray:
    """Shares between 0 and 1 that describe a text's form and size."""
    chars, count = max(1, len(text)), max(1, len(tokens))
    lines = text.split("\n")
    return np.array(
        [
            sum(map(text.count, SYMBOLS)) / chars * 4,
            text.count("!") / chars * 4,
            sum(map(str.isupper, text)) / chars,
            sum(map(text.count, "0123456789")) / chars * 2,
            sum(map(text.count, ".,;:?")) / count,
            len(set(tokens)) / count,
            1 - len(set(lines)) / len(lines),
            sum(map(len, tokens)) / count / 16,
            np.log1p(len(tokens)) / 12,
            np.log1p(len(text) / len(lines)) / 12,
        ]
    )


STATISTICS = 10


def features(text: str | None) -> np.ndarray:
    """Numbers of the features a text has: steps of its statistics, then hashed words."""
    text = text or ""
    tokens = words(text)
    steps = np.minimum(np.sqrt(np.clip(structure(text, tokens), 0, 1)) * STEPS, STEPS - 1).astype(np.int64)
    hashed = {xxhash.xxh32_intdigest(word) % HASHED_WORDS for word in set(tokens)}
    return np.r_[np.arange(STATISTICS) * STEPS + steps, STATISTICS * STEPS + np.array(sorted(hashed), np.int64)]


class FactorisationMachine:
    """Weights of all features; ``score`` gives the probability of label 1."""

    def __init__(self, seed: int = 1) -> None:
        size = STATISTICS * STEPS + HASHED_WORDS
        self.base = 0.0
        self.weights = np.zeros(size)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (size, FACTORS))

    @staticmethod
    def _values(active: np.ndarray) -> np.ndarray:
        """All words together weigh as much as one statistic."""
        values = np.ones(len(active))
        values[STATISTICS:] /= np.sqrt(max(1, len(active) - STATISTICS))
        return values

    def _logit(self, active: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scaled = self.vectors[active] * values[:, None]
        total = scaled.sum(axis=0)
        pairs = 0.5 * (total @ total - (scaled * scaled).sum())
        return self.base + self.weights[active] @ values + pairs, total, scaled

    def score(self, text: str | None) -> float:
        active = features(text)
        return float(1 / (1 + np.exp(-np.clip(self._logit(active, self._values(active))[0], -30, 30))))

    def fit(self, samples: list[np.ndarray], labels: np.ndarray) -> None:
        """Adaptive gradient steps over the samples in a fixed random order."""
        rate = np.clip(labels.mean(), 0.001, 0.999)
        self.base = float(np.log(rate / (1 - rate)))
        weight_squares, vector_squares = np.full(self.weights.shape, 1e-2), np.full(self.vectors.shape, 1e-2)
        order = np.random.default_rng(2)
        for _ in range(EPOCHS):
            for i in order.permutation(len(samples)):
                active = samples[i]
                values = self._values(active)
                logit, total, scaled = self._logit(active, values)
                error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[i]
                step = error * values + 1e-4 * self.weights[active]
                weight_squares[active] += step * step
                self.weights[active] -= RATE * step / np.sqrt(weight_squares[active])
                steps = error * values[:, None] * (total - scaled) + 1e-4 * self.vectors[active]
                vector_squares[active] += steps * steps
                self.vectors[active] -= RATE / 4 * steps / np.sqrt(vector_squares[active])


def fit_quality(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> FactorisationMachine:
    """Learn from ``doc_id``, ``text`` and ``quality`` (0 or 1; other values are left out).

    Trains on the driver with about ``max_labelled`` documents at most, chosen by a
    hash of the id.  Without any, every score is near one half.
    """
    rows = labelled.where("quality IN (0, 1)").select("doc_id", "text", "quality")
    share = min(1.0, max_labelled / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(1_000_000)) < share * 1_000_000)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(text.as_py()) for text in batch.column("text")], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), found], ["doc_id", "quality", "active"])

    samples = chosen.select(F.col("doc_id").cast("long"), F.col("quality").cast("long"), "text").mapInArrow(
        extract, "doc_id long, quality long, active array<long>"
    ).toPandas().sort_values("doc_id")
    machine = FactorisationMachine()
    if len(samples):
        machine.fit([np.asarray(a, np.int64) for a in samples["active"]], samples["quality"].to_numpy(float))
    return machine


def with_quality(docs: DataFrame, machine: FactorisationMachine, name: str = "score") -> DataFrame:
    """Add the probability of good quality as column ``name``, replacing one of that name.

    Null and empty texts are scored by their structure, like any other text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    return docs.withColumn(name, score(F.coalesce("text", F.lit(""))))
