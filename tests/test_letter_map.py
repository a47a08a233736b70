"""The map keeps neighbours together, for the sample it is laid out for and for all other rows."""

import os

import numpy as np
import pytest

from epistle.operators import letter_map
from epistle.operators.letter_map import map_rows
from epistle.plans.context import LetterJob
from epistle.plans.models import project_2d_neighbourhood


def trustworthiness(alike: np.ndarray, points: np.ndarray, k: int = 10) -> float:
    """1 if the k points nearest to each point belong to the k rows most like it; about 0.5 for random points."""
    n = len(points)
    alike = alike - 9 * np.eye(n)
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=-1) + np.diag(np.full(n, 1e300))
    near = np.argsort(apart, axis=1, kind="stable")[:, :k]
    ranks = [[1 + (alike[i] > alike[i, j] + 1e-9).sum() for j in near[i]] for i in range(n)]
    return 1 - 2 * np.maximum(np.array(ranks) - k, 0).sum() / (n * k * (2 * n - 3 * k - 1))


@pytest.mark.parametrize("sample", [letter_map.SAMPLE, 80])
def test_map_keeps_made_up_groups_together(spark, monkeypatch, sample):
    monkeypatch.setattr(letter_map, "SAMPLE", sample)
    pick = np.random.default_rng(5)
    vectors = np.repeat(pick.normal(size=(8, 6)), 25, axis=0) + 0.3 * pick.normal(size=(200, 6))
    vectors[7] = vectors[3]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<float>")
    first, again = ({r.id: (r.x, r.y) for r in map_rows(df, "id").collect()} for df in (rows, rows.repartition(3)))
    assert list(first) and set(first) == set(range(200))
    np.testing.assert_allclose([first[i] for i in range(200)], [again[i] for i in range(200)], atol=1e-6)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert trustworthiness(unit @ unit.T, np.array([first[i] for i in range(200)])) > 0.85


@pytest.mark.parametrize("n", [0, 1, 2, 4])
def test_few_or_equal_rows_have_finite_points(spark, n):
    rows = spark.createDataFrame([(i, [1.0, 0.0, 0.0]) for i in range(n)], "id bigint, vector array<float>")
    found = map_rows(rows, "id").collect()
    assert len(found) == n and all(np.isfinite([r.x, r.y]).all() for r in found)


def test_letters_of_like_wording_lie_close(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    points = project_2d_neighbourhood(spark, tables).toPandas().sort_values("pk_id")
    weights = LetterJob(spark, tables).vectors("tfidf").where("split = 'train'").toPandas().pivot(index="pk_id", columns="term", values="weight").fillna(0)
    assert list(weights.index) == list(points["pk_id"])
    alike = weights.to_numpy() @ weights.to_numpy().T
    assert trustworthiness(alike, points[["x", "y"]].to_numpy()) >= 0.65
