"""Cross-validation against separate fits, explanations against the scores, and vectorizers that do not see test letters."""

import os
import random

import pytest
from pyspark.sql import functions as F
from epistle.operators.naive_bayes import argmax_class, cross_validate, fit_naive_bayes


@pytest.fixture(scope="module")
def letters(spark):
    """Made-up letters of three classes, one of which lies in a single fold, and one letter without terms."""
    pick = random.Random(2)
    rows, terms = [], []
    for i in range(60):
        c = "Z" if i == 7 else pick.choice("XXY")
        rows.append((i, c, 3 if c == "Z" else i % 4))
        terms += [(i, t, float(pick.choice([1, 2, 0.5]))) for t in sorted({pick.choice("abcdefgh" if c == "X" else "efghijkl") for _ in range(i % 9)})]
    return (spark.createDataFrame(rows, "pk_id bigint, category string, fold int").persist(),
            spark.createDataFrame(terms, "pk_id bigint, term string, weight double").persist())


def test_cross_validation_equals_separate_fits(letters):
    rows, vectors = letters
    found = {(r.smoothing, r.fold): r.accuracy for r in cross_validate(vectors, rows, 12, [0.1, 1.0], 5).collect()}
    assert len(found) == 8  # the last fold is empty
    for smoothing, fold in ((0.1, 0), (1.0, 3)):
        fitted, held = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        model = fit_naive_bayes(vectors.join(fitted.select("pk_id"), "pk_id", "left_semi"), fitted, 12, smoothing)
        right = held.join(model.predict(vectors.join(held.select("pk_id"), "pk_id", "left_semi"), held), "pk_id").select(
            F.avg((F.col("category") == F.col("prediction")).cast("double"))).first()[0]
        assert found[smoothing, fold] == pytest.approx(right)


def test_explanations_add_up_to_the_margin(spark, letters):
    rows, vectors = letters
    model = fit_naive_bayes(vectors, rows, 12, 1.0)
    scores = {r.pk_id: {c: r[f"lw_{c}"] for c in "XYZ"} for r in model.scores(vectors, rows).collect()}
    terms = vectors.groupBy("pk_id").agg(F.collect_list("term").alias("terms")).collect()
    found = {}
    for r in model.explain(vectors, rows, most=3).collect():
        found.setdefault(r.pk_id, []).append(r)
    assert set(found) == set(scores)
    weights = {r.term: r for r in model.term_weights.collect()}
    counts = {(r.pk_id, r.term): r.weight for r in vectors.collect()}
    held = {r.pk_id: r.terms for r in terms}
    for pk_id, listed in found.items():
        best, second = sorted(scores[pk_id], key=lambda c: (-round(scores[pk_id][c], 9), c))[:2]
        assert {(r.prediction, r.runner_up) for r in listed} == {(best, second)}
        gain = {t: counts[pk_id, t] * ((weights[t][f"lw_{best}"] or 0) - model.log_denominator[best] - (weights[t][f"lw_{second}"] or 0)
                                       + model.log_denominator[second]) for t in held.get(pk_id, [])}
        margin = sum(gain.values()) + model.log_prior[best] - model.log_prior[second]
        assert listed[0].margin == pytest.approx(margin, abs=1e-6)
        wanted = sorted((-round(g, 9), t) for t, g in gain.items() if round(g, 9) > 0)[:3]
        assert [r.term for r in sorted(listed, key=lambda r: r.rank)] == ([t for _, t in wanted] or [None])
    alone = fit_naive_bayes(vectors, rows.withColumn("category", F.lit("X")), 12, 1.0).explain(vectors, rows)
    assert {tuple(r)[1:] for r in alone.collect()} == {("X", None, None, 0, None, None)}


def test_the_class_choice_grows_in_step_with_the_classes(spark):
    classes = [f"C{i:02}" for i in range(40)]
    rows = spark.createDataFrame([(1, *[float(i % 7) for i in range(40)]), (2, *[0.0] * 40)], ["pk_id", *classes])
    chosen = lambda ties: [r[0] for r in rows.orderBy("pk_id").select(argmax_class(classes, classes, ties, 9)).collect()]
    assert chosen("first") == ["C06", "C00"] and chosen("last") == ["C34", "C39"]


def test_vectors_with_their_class_are_not_joined_to_the_letters(spark, letters):
    rows, vectors = letters
    joined = fit_naive_bayes(vectors, rows, 12, 1.0)
    at_hand = fit_naive_bayes(vectors.join(rows.select("pk_id", "category"), "pk_id").localCheckpoint(), rows, 12, 1.0)
    assert "Join" in joined.term_weights._jdf.queryExecution().analyzed().toString()
    assert "Join" not in at_hand.term_weights._jdf.queryExecution().analyzed().toString()
    assert sorted(map(tuple, at_hand.term_weights.collect())) == sorted(map(tuple, joined.term_weights.collect()))
