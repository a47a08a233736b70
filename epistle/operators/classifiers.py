"""MLlib estimators over long-form letter vectors.

Long-form rows ``(pk_id, term, weight)`` become one sparse vector per letter:
the vocabulary index is joined on (broadcast when the vocabulary is capped),
each letter's ``(index, weight)`` pairs are gathered in its own group, and a
small Arrow-batched function builds the ``SparseVector``.  Everything else -
fitting and scoring - is MLlib.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import numpy as np
from pyspark.ml.classification import (
    GBTClassifier, LinearSVC, LogisticRegression, MultilayerPerceptronClassifier, OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epistle.operators.vectors import class_of_label, label_column

BROADCAST_INDEX_ROWS = 1_000_000
# Letters in one task of a tree fit.
LETTERS_PER_TREE_TASK = 500


def _sparse_builder(size: int):
    @F.udf(returnType=VectorUDT(), useArrow=True)
    def build(indices, values):
        if indices is None:
            return Vectors.sparse(size, [], [])
        return Vectors.sparse(size, list(indices), list(values))

    return build


def assemble_sparse(long_df: DataFrame, index: DataFrame, size: int, letters: DataFrame,
                    key: str = "term", index_col: str = "term_index", value_col: str = "weight") -> DataFrame:
    """``(pk_id, features)``: one sparse vector of ``size`` per letter of ``letters``."""
    idx = index.select(key, index_col)
    if size <= BROADCAST_INDEX_ROWS:
        idx = F.broadcast(idx)
    pairs = long_df.join(idx, key, "inner").groupBy("pk_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col(index_col).cast("int").alias("i"), F.col(value_col).cast("double").alias("v")))).alias("p")
    )
    build = _sparse_builder(size)
    return letters.select("pk_id").join(pairs, "pk_id", "left").select(
        "pk_id", build(F.col("p.i"), F.col("p.v")).alias("features")
    )


def with_labels(df: DataFrame, classes: list[str]) -> DataFrame:
    """Add the class number; its metadata lists all classes, so a fit without the last one still knows it."""
    names = {"ml_attr": {"type": "nominal", "name": "label", "vals": list(classes)}}
    return df.withColumn("label", label_column(classes)).withMetadata("label", names)


def predictions_frame(scored: DataFrame, classes: list[str]) -> DataFrame:
    return scored.select("pk_id", "category", class_of_label(classes, F.col("prediction")).alias("prediction"))


def dealt_for_trees(train: DataFrame) -> DataFrame:
    """``train`` in tasks of about ``LETTERS_PER_TREE_TASK`` letters, as it lies if its tasks are no more than that.

    In each pass every task fills, sends and merges statistics of all tree nodes at hand, however
    few letters it has.  Dealt by ``pk_id`` and sorted, the letters give the same bootstrap samples in every run.
    """
    tasks = max(1, math.ceil(train.count() / LETTERS_PER_TREE_TASK))
    if train.rdd.getNumPartitions() <= tasks:
        return train
    return train.repartition(tasks, "pk_id").sortWithinPartitions("pk_id")


def random_forest(seed: int = 7, trees: int = 100, depth: int = 30) -> RandomForestClassifier:
    """Bootstrapped trees, sqrt(features) per split, grown as deep as MLlib allows.

    With 512 MB of statistics in a task, one pass splits about twice as many nodes as by default.
    """
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt",
                                  bootstrap=True, seed=seed, minInstancesPerNode=1, maxBins=32, maxMemoryInMB=512)


def boosted_trees(seed: int = 7, rounds: int = 20, depth: int = 5, parallelism: int = 4, learning_rate: float = 0.1,
                  subsample: float = 1.0) -> OneVsRest:
    """Gradient-boosted trees, one booster per class; ``subsample`` is the share of letters drawn for each round."""
    gbt = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed, stepSize=learning_rate, subsamplingRate=subsample)
    return OneVsRest(classifier=gbt, parallelism=parallelism)


def perceptron(layers: list[int], seed: int = 7, max_iter: int = 200, block: int = 128) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(layers=layers, seed=seed, maxIter=max_iter, blockSize=block)


def fit_until_held_out_worsens(layers: list[int], train: DataFrame, held_out: DataFrame, seed: int = 7,
                               max_iter: int = 1000, step: int = 50):
    """Train a perceptron ``step`` rounds at a time; return the model before the held-out loss stops falling.

    Without held-out rows the first ``max_iter`` rounds are run as they are.
    """
    if held_out.isEmpty():
        return perceptron(layers, seed, max_iter).fit(train)
    chance = F.get(vector_to_array("probability"), F.col("label").cast("int"))
    best, least, done = None, math.inf, 0
    while done < max_iter:
        net = perceptron(layers, seed, min(step, max_iter - done))
        model = (net.setInitialWeights(best.weights) if best else net).fit(train)
        loss = model.transform(held_out).agg(F.avg(-F.log(F.greatest(chance, F.lit(1e-12))))).first()[0]
        if best and not loss < least:
            break
        best, least, done = model, loss, done + step
    return best


def fit_and_predict(estimator, train: DataFrame, test: DataFrame, classes: list[str]) -> DataFrame:
    """Fit on labelled ``train (pk_id, category, features)``; predict ``test``."""
    model = estimator.fit(with_labels(train, classes))
    return predictions_frame(model.transform(test), classes), model


# -- kernel SVM through random Fourier features ----------------------------------


def rbf_gamma(train_features: DataFrame, size: int) -> float:
    """1 / (n_features * variance of all entries of the training matrix), zeros included."""
    found = train_features.agg(F.count("*").alias("n"), Summarizer.mean(F.col("features")).alias("mean"),
                               Summarizer.normL2(F.col("features")).alias("norm")).first()
    if not found.n:
        return 1.0
    var = float((found.norm.toArray() ** 2).sum()) / (found.n * size) - float(found["mean"].toArray().mean()) ** 2
    return 1.0 / (size * var) if var > 0 else 1.0


def random_fourier_features(df: DataFrame, size: int, gamma: float, dims: int = 256, seed: int = 7) -> DataFrame:
    """Map sparse ``features`` to ``dims`` random Fourier features of the RBF kernel.

    z(x) = sqrt(2/D) cos(W x + b) with W ~ N(0, 2 gamma), b ~ U(0, 2 pi)
    (Rahimi and Recht, 2007), so z(x).z(y) approximates exp(-gamma |x - y|^2).
    W is regenerated from the seed inside each task, so nothing is broadcast.
    """
    schema = T.StructType([f for f in df.schema.fields if f.name != "features"] + [
        T.StructField("rff", T.ArrayType(T.DoubleType()))])
    keep = [f.name for f in df.schema.fields if f.name != "features"]
    rows = df.select(*keep, vector_to_array("features").alias("_x"))

    def transform(batches):
        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(size, dims))
        b = rng.uniform(0.0, 2.0 * math.pi, size=dims)
        scale = math.sqrt(2.0 / dims)
        for pdf in batches:
            x = np.vstack(pdf["_x"].to_numpy()) if len(pdf) else np.zeros((0, size))
            z = scale * np.cos(x @ w + b)
            out = pdf[keep].copy()
            out["rff"] = list(z)
            yield out

    mapped = rows.mapInPandas(transform, schema)
    from pyspark.ml.functions import array_to_vector
    return mapped.select(*keep, array_to_vector("rff").alias("features"))


def one_vs_one_svm(train: DataFrame, test: DataFrame, classes: list[str], reg: float = 1.0,
                   parallelism: int = 8) -> DataFrame:
    """Linear SVMs for every class pair; each test letter takes the class with most votes.

    Ties go to the class earlier in sorted order.  Pair fits run concurrently.
    """
    labelled = with_labels(train, classes).persist()
    n = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    pairs = list(combinations(range(len(classes)), 2))

    def fit_pair(pair):
        a, b = pair
        sub = labelled.where(F.col("label").isin(float(a), float(b))).withColumn(
            "y", (F.col("label") == float(b)).cast("double"))
        # C = 1 on the hinge-loss sum is regParam = 1 / (C n) on MLlib's mean loss, n being the letters of the pair.
        letters = n.get(a, 0) + n.get(b, 0)
        model = LinearSVC(regParam=1.0 / (reg * max(letters, 1)), labelCol="y", maxIter=50, tol=1e-4,
                          standardization=False).fit(sub)
        return a, b, model

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = list(pool.map(fit_pair, pairs))
    scored = test.select("pk_id", "category", "features")
    for i, (a, b, model) in enumerate(models):
        scored = model.setPredictionCol(f"_p{i}").setRawPredictionCol(f"_r{i}").transform(scored).drop(f"_r{i}")
    k = len(classes)
    counts = [sum(F.when(F.col(f"_p{i}") == (1.0 if c == b else 0.0), 1).otherwise(0)
                  for i, (a, b, _) in enumerate(models) if c in (a, b)) if k > 1 else F.lit(1)
              for c in range(k)]
    # The votes of each class stand in the expression once; nested comparisons would double it with each class.
    best = -F.array_max(F.array(*[F.struct(n.alias("votes"), F.lit(-c).alias("place")) for c, n in enumerate(counts)]))["place"]
    out = scored.select("pk_id", "category", best.cast("double").alias("prediction"))
    labelled.unpersist()
    return predictions_frame(out, classes)


def probability_of(col: str, classes: list[str]) -> list:
    arr = vector_to_array(col)
    return [arr[i].alias(f"p_{i}") for i in range(len(classes))]


def fit_many(fits, parallelism: int = 4):
    """Run independent fit callables concurrently on one session."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda f: f(), fits))

