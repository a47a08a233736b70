"""Density curve and histogram against brute-force computations on small rows."""

import math

import pytest

from epistle.operators.profile import feature_density, feature_histogram


def _brute_kde(xs, points=100):
    n = len(xs)
    m = sum(xs) / n
    s = math.sqrt(sum((x - m) ** 2 for x in xs) / (n - 1))
    h = s * n ** -0.2
    lo, hi = min(xs) - 3 * h, max(xs) + 3 * h
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    return [(g, sum(math.exp(-(g - x) ** 2 / (2 * h * h)) for x in xs) / (n * h * math.sqrt(2 * math.pi))) for g in grid]


def test_density_curve_matches_brute_force(spark):
    vals = [(1, "A"), (1, "A"), (3, "A"), (7, "B"), (8, "B"), (20, None), (5, "C")]
    df = spark.createDataFrame(vals, "letter_length long, category string")
    got = {(r.scope, r.point): (r.x, r.density) for r in feature_density(df).collect()}
    for scope, xs in [("*", [v for v, _ in vals]), ("A", [1, 1, 3]), ("B", [7, 8])]:
        for i, (gx, d) in enumerate(_brute_kde(xs)):
            assert got[(scope, i + 1)][0] == pytest.approx(gx, abs=1e-9)
            assert got[(scope, i + 1)][1] == pytest.approx(d, abs=1e-12)
    assert not any(k[0] == "C" for k in got)  # one letter: no bandwidth


def test_histogram_bins_and_constant_column(spark):
    df = spark.createDataFrame([(0,), (5,), (10,), (10,)], "letter_length long")
    rows = {r.bin: r for r in feature_histogram(df, bins=2).collect()}
    assert (rows[1].n, rows[2].n) == (1, 3)
    assert sum(r.n for r in rows.values()) == 4
    assert rows[1].density == pytest.approx(1 / (4 * 5))
    const = feature_histogram(spark.createDataFrame([(3,), (3,)], "letter_length long"), bins=10).collect()
    assert len(const) == 1 and const[0].n == 2 and const[0].density is None


def test_histogram_edges_belong_to_the_bin_that_starts_there(spark):
    from epistle.operators.profile import feature_histogram

    rows = spark.createDataFrame([(0.0,), (137.0,), (274.0,)], "letter_length double")
    filled = {r.bin: r for r in feature_histogram(rows).where("n > 0").collect()}
    assert set(filled) == {1, 51, 100}
    assert filled[51].lower <= 137.0 < filled[51].upper
