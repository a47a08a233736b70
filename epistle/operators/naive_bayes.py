"""Multinomial naive Bayes fitted and scored with DataFrame aggregates.

Fitting is two group-bys over the training vectors: per (class, term) the
summed weight, per class the letter count.  The class prior is the plain
letter share (no smoothing of the prior).  The fitted model is a table
``(term, lw_<class>...)`` with, per class, ``ln((w(c,t) + a) / a)``, plus a
handful of per-class constants - so scoring a letter is one equi-join of its
terms with that table and one per-letter sum:

    score(d, c) = ln prior(c) + X_d ln a + sum_t x_dt lw_c(t) - X_d ln(w(c) + aV)

where X_d is the letter's summed weight.  Terms the training letters never
used contribute ``x ln a`` through the X_d term, exactly as in the closed form.
Predictions take the highest score after rounding to 9 decimals, ties to the
first class in ascending order.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Above this many terms the model table is joined by shuffle rather than broadcast.
BROADCAST_MODEL_TERMS = 300_000


def _class_col(c: str) -> str:
    return "lw_" + "".join(ch if ch.isalnum() else f"_{ord(ch):x}_" for ch in c)


@dataclass
class NaiveBayesModel:
    classes: list[str]
    log_prior: dict[str, float]
    log_denominator: dict[str, float]
    smoothing: float
    vocab_size: int
    term_weights: DataFrame  # term, lw_<class> per class
    n_terms: int

    def scores(self, vectors: DataFrame, letters: DataFrame) -> DataFrame:
        """``(pk_id, score_<class>...)`` for every letter of ``letters``.

        ``vectors`` has ``pk_id, term, weight``; letters without rows get the prior.
        """
        tw = self.term_weights
        if self.n_terms <= BROADCAST_MODEL_TERMS:
            tw = F.broadcast(tw)
        cols = [_class_col(c) for c in self.classes]
        joined = vectors.join(tw, "term", "left")
        sums = joined.groupBy("pk_id").agg(
            F.sum("weight").alias("_x"),
            *[F.sum(F.col("weight") * F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in cols],
        )
        full = letters.select("pk_id").join(sums, "pk_id", "left")
        ln_a = math.log(self.smoothing)
        x = F.coalesce(F.col("_x"), F.lit(0.0))
        out = [F.col("pk_id")]
        for c, col in zip(self.classes, cols):
            s = (F.lit(self.log_prior[c]) + x * F.lit(ln_a) + F.coalesce(F.col(col), F.lit(0.0))
                 - x * F.lit(self.log_denominator[c]))
            out.append(s.alias(col))
        return full.select(*out)

    def predict(self, vectors: DataFrame, letters: DataFrame) -> DataFrame:
        """``(pk_id, prediction)`` with ties to the first class in ascending order."""
        scored = self.scores(vectors, letters)
        return scored.select("pk_id", argmax_class(self.classes, [_class_col(c) for c in self.classes],
                                                   ties="first", digits=9).alias("prediction"))

    def decide(self, vectors: DataFrame, letters: DataFrame) -> DataFrame:
        """``pk_id``, ``prediction``, ``runner_up`` and ``margin``, the difference of their scores to 6 decimals.

        With a single class there is no runner-up and the margin is null.
        """
        cols = {c: _class_col(c) for c in self.classes}
        ranking = F.array_sort(F.array(*[F.struct((-F.round(F.col(col), 9)).alias("minus"), F.lit(c).alias("class"), F.col(col).alias("score"))
                                         for c, col in sorted(cols.items())]))
        first, second = F.get("ranking", F.lit(0)), F.get("ranking", F.lit(1))
        decided = self.scores(vectors, letters).select("pk_id", ranking.alias("ranking")).select(
            "pk_id", first["class"].alias("prediction"), second["class"].alias("runner_up"),
            F.greatest(F.round(first["score"] - second["score"], 6), F.when(second.isNotNull(), 0.0)).alias("margin"))
        if len(self.classes) < 2:
            decided = decided.withColumn("margin", F.lit(None).cast("double"))
        return decided

    def explain(self, vectors: DataFrame, letters: DataFrame, most: int = 10) -> DataFrame:
        """The ``most`` terms of each letter that speak most for its predicted class and against the runner-up.

        Rows have the columns of ``decide`` and ``rank``, ``term`` and ``contribution``.
        Only contributions above 0 are listed; a letter without any has one row of
        rank 0.  With a single class there is nothing to explain.
        """
        cols = {c: _class_col(c) for c in self.classes}
        decided = self.decide(vectors, letters)

        def log_probability(of: str) -> Column:
            """Up to the smoothing, which is the same for both classes."""
            cases = [F.when(F.col(of) == c, F.coalesce(F.col(col), F.lit(0.0)) - self.log_denominator[c]) for c, col in cols.items()]
            return F.coalesce(*cases)

        gain = F.col("weight") * (log_probability("prediction") - log_probability("runner_up"))
        terms = vectors.join(decided, "pk_id").join(self.term_weights, "term", "left").select("pk_id", "term", gain.alias("contribution"))
        order = Window.partitionBy("pk_id").orderBy(F.round("contribution", 9).desc(), "term")
        leading = (terms.where(F.round("contribution", 9) > 0).withColumn("rank", F.row_number().over(order).cast("int"))
                   .where(F.col("rank") <= most))
        return decided.join(leading, "pk_id", "left").select(
            "pk_id", "prediction", "runner_up", "margin", F.coalesce("rank", F.lit(0)).alias("rank"), "term", "contribution")

    def save(self, path: str) -> None:
        meta = {
            "classes": self.classes, "log_prior": self.log_prior, "log_denominator": self.log_denominator,
            "smoothing": self.smoothing, "vocab_size": self.vocab_size, "n_terms": self.n_terms,
        }
        self.term_weights.write.mode("overwrite").parquet(f"{path}/term_weights")
        spark = self.term_weights.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        tw = spark.read.parquet(f"{path}/term_weights")
        return cls(meta["classes"], meta["log_prior"], meta["log_denominator"], meta["smoothing"],
                   meta["vocab_size"], tw, meta["n_terms"])


def argmax_class(classes: list[str], score_cols: list[str], ties: str = "first", digits: int | None = None) -> Column:
    """Class of the highest score; ``ties`` 'first' or 'last' in ascending class order.

    Each score stands in the expression once, so that it grows in step with the classes.
    """
    order = sorted(zip(classes, score_cols))
    def val(c: str) -> Column:
        return F.round(F.col(c), digits) if digits is not None else F.col(c)
    places = [F.struct(val(col).alias("score"), F.lit(-i if ties == "first" else i).alias("place")) for i, (_, col) in enumerate(order)]
    best = F.abs(F.array_max(F.array(*places))["place"])
    return F.get(F.array(*[F.lit(c) for c, _ in order]), best)


def _with_columns_of(letters: DataFrame, vectors: DataFrame) -> DataFrame:
    """``vectors`` with the columns of ``letters``; a join moves every term, so it is left out where they are there."""
    if set(letters.columns) <= set(vectors.columns):
        return vectors
    return vectors.select("pk_id", "term", "weight").join(letters, "pk_id")


def fit_naive_bayes(train_vectors: DataFrame, train_letters: DataFrame, vocab_size: int,
                    smoothing: float = 1.0, classes: list[str] | None = None, fit_prior: bool = True) -> NaiveBayesModel:
    """Fit on ``train_vectors (pk_id, term, weight)`` and ``train_letters (pk_id, category)``.

    Vectors that have the letter's ``category``, too, are summed where they lie.
    ``vocab_size`` is V, the size of the feature set's vocabulary.  Without
    ``fit_prior`` all classes are equally likely beforehand.
    """
    letters = train_letters.select("pk_id", "category")
    class_counts = {r.category: r["n"] for r in letters.groupBy("category").agg(F.count("*").alias("n")).collect()}
    if classes is None:
        classes = sorted(class_counts)
    n_train = sum(class_counts.values())
    labelled = _with_columns_of(letters, train_vectors)
    ct = labelled.groupBy("category", "term").agg(F.sum("weight").alias("w"))
    class_tot = {r.category: float(r["w"] or 0.0) for r in ct.groupBy("category").agg(F.sum("w").alias("w")).collect()}
    cols = [_class_col(c) for c in classes]
    pivoted = ct.groupBy("term").agg(*[
        F.sum(F.when(F.col("category") == c, F.log((F.col("w") + smoothing) / F.lit(smoothing)))).alias(col)
        for c, col in zip(classes, cols)
    ]).persist()
    n_terms = pivoted.count()
    log_prior = {c: math.log(class_counts.get(c, 0) / n_train) if class_counts.get(c) else float("-inf") for c in classes}
    if not fit_prior:
        log_prior = dict.fromkeys(classes, -math.log(len(classes)))
    log_den = {c: math.log(class_tot.get(c, 0.0) + smoothing * vocab_size) for c in classes}
    return NaiveBayesModel(list(classes), log_prior, log_den, smoothing, vocab_size, pivoted, n_terms)


def held_out_scores(vectors: DataFrame, letters: DataFrame, vocab_size: int, smoothings: list[float], folds: int) -> tuple[DataFrame, list[str]]:
    """Score every letter by models that are fitted on all other folds; return the rows and the sorted classes.

    ``letters`` has ``pk_id``, ``category`` and ``fold``; ``vectors`` has ``pk_id``,
    ``term`` and ``weight``, and is not joined to the letters if it has the other two as well.  Column ``s<j>_<i>`` is the score of class i under
    smoothing j, minus infinity for a class without fitted letters.  The weights
    are summed once by term, class and fold.  What a model has learned is the sum
    over its folds, so all folds and smoothings share one pass over the letters.
    """
    spark = letters.sparkSession
    sizes = {(r.category, r.fold): r["n"] for r in letters.groupBy("category", "fold").agg(F.count("*").alias("n")).collect()}
    classes = sorted({c for c, _ in sizes})
    if not classes:
        return letters, classes
    labelled = _with_columns_of(letters.select("pk_id", "category", "fold"), vectors)
    sums = labelled.groupBy("term", "fold").agg(*[F.sum(F.when(F.col("category") == c, F.col("weight"))).alias(_class_col(c)) for c in classes])
    learned = sums.select("term", F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))).alias("fold"),
                          *[_class_col(c) for c in classes])
    learned = learned.groupBy("term", "fold").agg(*[F.coalesce(F.sum(_class_col(c)), F.lit(0.0)).alias(_class_col(c)) for c in classes]).persist()
    totals = {r.fold: r for r in learned.groupBy("fold").agg(*[F.sum(_class_col(c)).alias(_class_col(c)) for c in classes]).collect()}

    # A handful of numbers for each fold and class.
    constants = []
    for fold in range(folds):
        fitted = {c: sum(n for (of, f), n in sizes.items() if of == c and f != fold) for c in classes}
        prior = [math.log(fitted[c] / sum(fitted.values())) if fitted[c] else float("-inf") for c in classes]
        total = [float(totals[fold][_class_col(c)]) if fold in totals else 0.0 for c in classes]
        constants.append((fold, prior, [[math.log(t + a * vocab_size) if t or vocab_size else 0.0 for t in total] for a in smoothings]))
    constants = spark.createDataFrame(constants, "fold int, prior array<double>, denominator array<array<double>>")

    # A term that no other fold has is missing from ``learned`` and counts as 0.
    terms = labelled.select("pk_id", "fold", "term", "weight").join(learned, ["term", "fold"], "left")
    log_sum = lambda c, a: F.sum(F.col("weight") * F.log(F.coalesce(F.col(_class_col(c)), F.lit(0.0)) + a))
    per_letter = terms.groupBy("pk_id").agg(F.sum("weight").alias("x"), *[log_sum(c, a).alias(f"s{j}_{i}")
                                                                         for j, a in enumerate(smoothings) for i, c in enumerate(classes)])
    scored = letters.join(per_letter, "pk_id", "left").join(F.broadcast(constants), "fold")
    return scored.withColumns({
        f"s{j}_{i}": F.col("prior")[i] + F.coalesce(f"s{j}_{i}", F.lit(0.0)) - F.coalesce("x", F.lit(0.0)) * F.col("denominator")[j][i]
        for j in range(len(smoothings)) for i in range(len(classes))}), classes


def cross_validate(vectors: DataFrame, letters: DataFrame, vocab_size: int, smoothings: list[float], folds: int) -> DataFrame:
    """``smoothing``, ``fold`` and ``accuracy`` of models that are fitted on all other folds.

    A class without fitted letters is not predicted; folds without letters have no row.
    """
    scored, classes = held_out_scores(vectors, letters, vocab_size, smoothings, folds)
    if not classes:
        return letters.sparkSession.createDataFrame([], "smoothing double, fold int, accuracy double")
    right = [F.struct(F.lit(float(a)).alias("smoothing"), (argmax_class(classes, [f"s{j}_{i}" for i in range(len(classes))], digits=9)
                                                           == F.col("category")).cast("double").alias("right")) for j, a in enumerate(smoothings)]
    return (scored.select("fold", F.explode(F.array(*right)).alias("point")).groupBy("point.smoothing", "fold")
            .agg(F.avg("point.right").alias("accuracy")))
