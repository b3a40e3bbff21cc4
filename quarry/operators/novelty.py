"""One-class support vector machine: what ordinary rows look like, and which fall outside."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WAVES = 2048   # random cosines that stand in for the Gaussian kernel
ROUNDS = 15
SLICE = 128     # rows whose cosines are held at once: these fit a processor's cache
SEED = 42


@dataclass
class OneClassModel:
    """Scores are ``weights`` times the cosine features of a row, less ``boundary``: negative outside."""
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    boundary: float = 0.0

    def waves(self, features: pa.Array) -> np.ndarray:
        rows = features.flatten().to_numpy().reshape(len(features), -1)
        # Cosines in single precision take a quarter of the time and are off by less than 1e-5.
        return np.cos((rows @ self.frequencies + self.phases).astype(np.float32)) * np.float32((2 / len(self.phases)) ** 0.5)

    def score(self, features: str) -> Column:
        """Signed distance of rows from the boundary; ``features`` names an array of doubles."""
        @F.arrow_udf("double")
        def distance(rows: pa.Array) -> pa.Array:
            parts = [self.waves(rows.slice(i, SLICE)) @ self.weights for i in range(0, len(rows), SLICE)]
            return pa.array(np.concatenate([np.zeros(0), *parts]) - self.boundary)
        return distance(features)


def _mean_waves(rows: DataFrame, features: str, model: OneClassModel) -> np.ndarray:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(model.phases)), 0
        for batch in batches:
            for i in range(0, len(batch), SLICE):
                part = batch.column(0).slice(i, SLICE)
                total, n = total + model.waves(part).sum(axis=0, dtype=np.float64), n + len(part)
        yield pa.record_batch({"place": pa.array(range(len(total) + 1), pa.int32()), "total": pa.array([*total, float(n)])})

    sums = rows.select(features).mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    sums = np.array([r["total"] for r in sorted(sums)])
    return sums[:-1] / max(1.0, sums[-1])


def fit_one_class(rows: DataFrame, features: str, share: float = 0.1, width: float = 0.1) -> OneClassModel | None:
    """Learn a boundary that about ``share`` of the rows lie outside of; None without rows.

    The kernel is exp(-``width`` * squared distance), by random cosines.  The machine's
    dual problem is solved by conditional gradients: each round moves the weights
    towards the mean of the lowest-scoring share of rows, by the step that shortens
    them most.  Only sums of ``WAVES`` numbers leave the tasks.
    """
    first = rows.select(F.size(features)).first()
    if first is None:
        return None
    rng = np.random.default_rng(SEED)
    model = OneClassModel(rng.normal(size=(first[0], WAVES)) * (2 * width) ** 0.5, rng.uniform(0, 2 * np.pi, WAVES), np.zeros(WAVES))
    model.weights = _mean_waves(rows, features, model)
    for turn in range(ROUNDS + 1):
        scored = rows.select(features, model.score(features).alias("score")).persist()  # read for the cut and for the mean
        cut = scored.approxQuantile("score", [share], share / 20)[0]
        if turn < ROUNDS:
            away = _mean_waves(scored.where(F.col("score") <= cut), features, model) - model.weights
        scored.unpersist()
        if turn == ROUNDS:
            break
        if not (length := float(away @ away)):
            break
        model.weights = model.weights + min(1.0, max(0.0, float(-model.weights @ away) / length)) * away
    model.boundary = cut
    return model
