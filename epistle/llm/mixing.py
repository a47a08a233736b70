"""Mixing documents to target shares of domains that are known only as chances.

A classifier trained on a labelled table gives each document its chances of
belonging to every domain.  Projected-gradient least squares then finds how
often each document is used, so that the expected tokens per domain match the
targets.  A step needs a few sums over the documents and nothing else.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.llm.shared import WHITE_SPACE, stored

SAMPLE = 10_000  # labelled documents that the classifier is trained on, at most
FEATURES = 1 << 15
STEPS = 24
MOST_USES = 1.0  # of one document; more lets rare domains be repeated
DAMPING = 1e-4
LEAST_GAIN = 0.02  # part of the error that a step must remove for another one to follow


def _words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words`` and ``n_words``; signs around a word are left off."""
    bare = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[.,;:!?]+", " ")
    return docs.select("doc_id", F.array_remove(F.split(bare, WHITE_SPACE), "").alias("words")).withColumn(
        "n_words", F.size("words").cast("bigint"))


def train_domains(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> PipelineModel:
    """Fit domains on at most ``sample`` rows of ``labelled`` (``doc_id``, ``domain``), those with the smallest hashes.

    Labels without a document and null domains are left out.  At least two
    domains must remain.
    """
    chosen = (labelled.where(F.col("domain").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "domain")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample).dropDuplicates(["doc_id"]))
    rows = stored(_words(docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
                  .join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    stages = [
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=1e-3, maxIter=60, family="multinomial", standardization=False),
    ]
    return Pipeline(stages=stages).fit(rows)


def domains(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def domain_chances(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """``doc_id``, ``n_words`` and ``chances`` (one per domain) of every row of ``docs``."""
    out = _words(docs)
    for stage in model.stages[1:]:
        out = stage.transform(out)
    return out.select("doc_id", "n_words", vector_to_array("probability").alias("chances"))


def _rate(steps: Sequence[np.ndarray], most: float) -> Column:
    """The rate after the given steps: each moves it along the document's chances, within zero and ``most``."""
    rate = F.lit(1.0)
    if steps:
        moves = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
        dot = lambda step: F.aggregate(F.zip_with("chances", step, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)
        rate = F.aggregate(moves, rate, lambda r, step: F.greatest(F.lit(0.0), F.least(F.lit(float(most)), r - dot(step))))
    return rate


def _sums(chances: DataFrame, steps: Sequence[np.ndarray], size: int, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Expected words per domain at the current rates, and their change with a move along each domain."""
    p = [F.get("chances", F.lit(i)) for i in range(size)]
    weight = F.col("n_words")
    free = F.when(F.col("rate") > 0, weight).otherwise(0)
    row = chances.withColumn("rate", _rate(steps, most)).agg(
        *[F.coalesce(F.sum(weight * x * F.col("rate")), F.lit(0.0)) for x in p],
        *[F.coalesce(F.sum(free * x * y), F.lit(0.0)) for x in p for y in p]).first()
    return np.array(row[:size], float), np.array(row[size:], float).reshape(size, size)


def fit_rates(chances: DataFrame, names: Sequence[str], targets: Mapping[str, float], most: float = MOST_USES,
              steps: int = STEPS) -> DataFrame:
    """Add ``rate``, how often each row of ``chances`` is used, to match the ``targets`` (shares by domain).

    Domains without a target get none.  The total is such that the domain with
    the greatest share is used once.  No rate exceeds ``most`` (one or more), and
    a domain with too few words for its share aims at ``most`` times what it has:
    otherwise texts that hardly belong to it would be repeated in its place.
    Every step follows the gradient of the squared error, scaled by its curvature
    over the rows whose rate is above zero, and is halved while the error would grow.
    """
    share = np.array([targets.get(n, 0.0) for n in names], float)
    share /= share.sum()
    taken: list[np.ndarray] = []
    now, curve = _sums(chances, taken, len(names), most)
    wanted = np.minimum(share * now[share.argmax()] / share.max(), most * now)
    scale, size = max(wanted.sum(), 1.0), 1.0
    for _ in range(steps):
        error = np.linalg.norm(now - wanted) / scale
        if error < 1e-4 or size < 1 / 4:
            break
        # Damped, so that a domain with hardly any words does not ask for huge moves.
        damped = curve + np.eye(len(names)) * max(DAMPING * np.trace(curve), 1e-9)
        move = size * np.linalg.solve(damped, now - wanted)
        then, bent = _sums(chances, [*taken, move], len(names), most)
        gain = error - np.linalg.norm(then - wanted) / scale
        if gain > 0:
            taken, now, curve, size = [*taken, move], then, bent, min(1.0, 2 * size)
            if gain < LEAST_GAIN * error:
                break
        else:
            size /= 2
    return chances.withColumn("rate", _rate(taken, most))


def copies(rate: Column, doc_id: Column) -> Column:
    """A whole number of uses whose mean is ``rate``, drawn by a hash of the id.

    No rate is rounded, low ones least of all: a domain that must shrink to a
    tenth keeps every tenth of its documents.
    """
    draw = F.pmod(F.xxhash64(doc_id), F.lit(1_000_003)) / 1_000_003
    return F.floor(rate + draw).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], most: float = MOST_USES) -> DataFrame:
    """``doc_id``, ``n_words``, ``chances``, ``rate`` and ``copies`` of every row of ``docs``; an empty table gives none."""
    if docs.isEmpty():
        return docs.select("doc_id", F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<double>").alias("chances"),
                           F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    model = train_domains(docs, labelled)
    chances = stored(domain_chances(docs, model), "domain-chances")
    return fit_rates(chances, domains(model), targets, most).withColumn("copies", copies(F.col("rate"), F.col("doc_id")))
