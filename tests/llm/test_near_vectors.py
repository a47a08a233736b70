import math
import os

import numpy as np
import pytest

from epistle.llm import near_vectors
from epistle.llm.jobs import near_embeddings
from epistle.llm.near_vectors import link_near_vectors, may_link, plan_buckets, rotation

SCHEMA = "vec_id bigint, embedding array<float>, label int, n int, id string"


def expected(rows, threshold=0.98):
    """Every pair of rows by its cosine."""
    usable = [v is not None and label is not None and len(v) > 0 and None not in v and np.isfinite(np.float64(v)).all() and any(v)
              for _, v, label, *_ in rows]
    links, reach = [0] * len(rows), [r[0] for r in rows]
    near = []
    for i, (_, v, label, *_) in enumerate(rows):
        for j in range(i):
            w = rows[j][1]
            if usable[i] and usable[j] and label == rows[j][2] and len(v) == len(w):
                a, b = np.float64(v), np.float64(w)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                    near.append((i, j))
                    links[i] += 1
                    links[j] += 1
    for _ in rows:
        for i, j in near:
            reach[i] = reach[j] = min(reach[i], reach[j])
    return sorted((r[0], n, low, r[0] == low) for r, n, low in zip(rows, links, reach, strict=True))


def made_up_vectors(count, size, seed=1):
    """Random vectors, some of them near copies of others."""
    pick = np.random.default_rng(seed)
    x = pick.standard_normal((count, size))
    for i in range(1, count):
        if i % 3:
            x[i] = x[pick.integers(0, i)] + pick.standard_normal(size) * pick.choice([0.0, 0.05, 0.15])
    return x.astype(np.float32).tolist()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    values = made_up_vectors(120, 16) + [None, [], [0.0] * 16, [None, *[1.0] * 15], [nan] * 16, [inf] * 16, [1e38] * 16, [1.0] * 16, [1e-40] * 16,
                                         [1.0], [2.0], [-1.0], [1.0, -0.0], [3.0, 0.0]]
    rows = [(i, v, None if i % 11 == 0 else i % 2, 1, "x") for i, v in enumerate(values)]
    rows += [(500, values[1], 1, 1, "x"), (500, values[1], 1, 1, "x"), (501, [1.0] * 15, 1, 1, "x")]
    found = link_near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert link_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_crowded_buckets_are_compared_tile_by_tile(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 50)
    values = [[1.0 + x / 50, *v[1:]] for x, v in zip(range(300), made_up_vectors(300, 8, 2), strict=True)]
    values[100:250] = [[10.0, *(np.float32(v[1:]) / 4).tolist()] for v in values[100:250]]
    rows = [(i * 7 % 1000, v, 1, 1, "x") for i, v in enumerate(values)]
    found = link_near_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_links_of_many_vectors_are_found(spark):
    """With several keys a vector: no link twice, none below the threshold, and hardly any missed."""
    rows = [(i, v, 1, 1, "x") for i, v in enumerate(made_up_vectors(1500, 32, 3))]
    assert plan_buckets(len(rows), 0.98, 16)[0] == 7
    found = {r[0]: r[1] for r in link_near_vectors(spark.createDataFrame(rows, SCHEMA), bucket=16).collect()}
    wanted = {r[0]: r[1] for r in expected(rows)}
    assert all(found[i] <= n for i, n in wanted.items())
    assert sum(found.values()) >= 0.98 * sum(wanted.values()) > 0


def test_estimates_are_unbiased_and_drop_no_near_pair():
    pick = np.random.default_rng(4)
    x = pick.standard_normal((2000, 64))
    y = x + pick.standard_normal(x.shape) * 0.15
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    a, b = x @ rotation(64, 0), y @ rotation(64, 0)
    factor = np.abs(a).sum(1) / 8
    estimate = (np.sign(a) * b).sum(1) / 8 / factor
    assert abs((estimate - (x * y).sum(1)).mean()) < 0.005
    near = may_link(np.sign(a), factor, b, 0.98)
    assert near.diagonal()[(x * y).sum(1) >= 0.98].all() and near.mean() < 0.01


def test_buckets_keep_their_size_and_recall():
    for vectors in (0, 1, 500, 10**5, 10**9):
        signs, keys = plan_buckets(vectors, 0.98)
        assert vectors / 2**signs <= near_vectors.BUCKET and 1 - (1 - (1 - math.acos(0.98) / math.pi) ** signs) ** keys >= 0.99


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_given_vectors(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    by_label = {}
    for r in rows:
        by_label.setdefault(r[2], []).append(r)
    wanted = sorted(x for group in by_label.values() for x in expected(group))
    assert sorted(map(tuple, near_embeddings(spark, tables).collect())) == wanted
