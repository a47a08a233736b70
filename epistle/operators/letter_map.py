"""Rows of similar vectors placed close together on a plane (t-SNE, van der Maaten and Hinton, 2008).

The map is laid out for a sample of bounded size.  Every other row is then placed by
its own likeness to the sample, in tasks, so the work grows with the rows alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 1000    # rows that the map is laid out for: 8 MB for each table of their pairs
NEAR = 0.25      # share of the sample that counts as a row's surroundings
ROUNDS = 400
RATE = 0.33      # step of a round for each row of the sample


def _likeness(distances: np.ndarray) -> np.ndarray:
    """Weights that fall with distance and sum to 1 in each row, spread over ``NEAR`` of the columns."""
    count = np.isfinite(distances).sum(axis=1)
    wanted = np.log(np.maximum(count * NEAR, 1))
    beyond = distances - distances.min(axis=1, keepdims=True)
    finite = np.where(np.isfinite(beyond), beyond, 0)
    low, high, sharpness = np.zeros(len(distances)), np.full(len(distances), np.inf), np.ones(len(distances))
    for _ in range(40):
        weights = np.exp(-beyond * sharpness[:, None])
        total = weights.sum(axis=1)
        too_wide = np.log(total) + sharpness * (weights * finite).sum(axis=1) / total > wanted
        low, high = np.where(too_wide, sharpness, low), np.where(too_wide, high, sharpness)
        sharpness = np.where(np.isinf(high), np.minimum(sharpness * 2, 1e6), (low + np.minimum(high, 1e9)) / 2)
    return weights / total[:, None]


def _closeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0))


def lay_out(vectors: np.ndarray) -> np.ndarray:
    """A point for each of the unit ``vectors``; they start at their two leading numbers."""
    n = len(vectors)
    if n < 3:
        return np.arange(2.0 * n).reshape(n, 2)
    distances = np.maximum(2 - 2 * vectors @ vectors.T, 0)
    np.fill_diagonal(distances, np.inf)
    like = _likeness(distances)
    like = (like + like.T) / (2 * n)
    start = np.pad(vectors, ((0, 0), (0, 2)))[:, 1:3]
    # Equal vectors start, and stay, a little apart.
    points = (start - start.mean(axis=0)) / np.maximum(start.std(axis=0), 1e-9) * 1e-2 + 1e-6 * np.random.default_rng(7).normal(size=(n, 2))
    speed = np.zeros_like(points)
    for i in range(ROUNDS):
        early = i < ROUNDS // 4  # groups form first
        close = _closeness(points, points)
        np.fill_diagonal(close, 0)
        pull = ((12 if early else 1) * like - close / close.sum()) * close
        speed = (0.5 if early else 0.8) * speed - RATE * n * (pull.sum(axis=1)[:, None] * points - pull @ points)
        points = points + speed
    return points


def place(vectors: np.ndarray, sample: np.ndarray, points: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Points for more unit ``vectors`` on the map of ``sample``, whose ``points`` stay where they are."""
    like = _likeness(np.maximum(2 - 2 * vectors @ sample.T, 0))
    placed = like @ points
    for _ in range(rounds):
        close = _closeness(placed, points)
        pull = (like - close / close.sum(axis=1, keepdims=True)) * close
        step = pull.sum(axis=1)[:, None] * placed - pull @ points
        placed = placed - 2 * step / np.maximum((like * close).sum(axis=1)[:, None], 1e-9)
    return placed


def map_rows(rows: DataFrame, key: str) -> DataFrame:
    """``(key, x, y)`` for ``rows (key, vector)``; the sample holds the rows of smallest hash.

    Reruns over equal rows give equal points.  Rows with equal vectors may lie a little apart.
    """
    picked = rows.orderBy(F.xxhash64(key), key).limit(SAMPLE).toPandas().sort_values(key)
    schema = f"{key} {dict(rows.dtypes)[key]}, x double, y double"

    def unit(vectors: pd.Series) -> np.ndarray:
        stacked = np.vstack(vectors.to_list()).astype(float)
        return stacked / np.maximum(np.linalg.norm(stacked, axis=1, keepdims=True), 1e-12)

    if picked.empty:
        return rows.sparkSession.createDataFrame([], schema)
    sample = unit(picked["vector"])
    points = lay_out(sample)
    known = {k: i for i, k in enumerate(picked[key])}

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = batch[key].map(known)
                found, new = np.zeros((len(batch), 2)), at.isna().to_numpy()
                found[~new] = points[at[~new].astype(int)]
                if new.any():
                    found[new] = place(unit(batch["vector"][new]), sample, points)
                yield pd.DataFrame({key: batch[key], "x": found[:, 0], "y": found[:, 1]})

    return rows.mapInPandas(assign, schema)
