"""Short dense vectors for the rows of a sparse table of any size, and word vectors built with them.

The columns are first hashed with random signs into a fixed number of sums, which
keeps distances and directions (a randomised range finder).  The leading directions
of those sums come from one small matrix, whatever the number of rows and columns.

Reruns give equal values: what meets in changing order is added up as whole numbers,
and rows are multiplied in tasks whose rows and order are fixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 512  # sums that the columns are hashed into
TASKS = 32   # each sends one matrix of WIDTH x WIDTH to the driver: 64 MB in all
UNIT = 1 << 20


def _dense(batch: pd.DataFrame) -> np.ndarray:
    rows = np.zeros((len(batch), WIDTH))
    for row, slots, sums in zip(rows, batch["slots"], batch["sums"], strict=True):
        row[slots] = sums
    return rows / UNIT


def reduce_rows(cells: DataFrame, key: str, column: str, value: str, size: int, balance: float = 0.0, seed: int = 7) -> DataFrame:
    """``(key, vector)``: ``size`` numbers for each key of ``cells``, by falling weight of their directions.

    Each direction is divided by its strength to the power ``balance``: 0 keeps the
    inner products of the rows, 0.5 lets weaker directions count for more.  Cells of
    the same key and column add up; keys without cells have no row.
    """
    hashed = F.xxhash64(F.col(column), F.lit(seed))
    signed = F.round(F.col(value) * UNIT).cast("bigint") * F.when(hashed < 0, -1).otherwise(1)
    sums = cells.groupBy(key, F.pmod(hashed, F.lit(WIDTH)).cast("int").alias("slot")).agg(F.sum(signed).alias("sum"))
    by_slot = F.array_sort(F.collect_list(F.struct("slot", "sum")))
    rows = (sums.groupBy(key).agg(by_slot.alias("cells")).select(key, F.col("cells.slot").alias("slots"), F.col("cells.sum").alias("sums"))
            .repartition(TASKS, key).sortWithinPartitions(key).checkpoint())

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, first = np.zeros((WIDTH, WIDTH)), None
        for batch in batches:
            if len(batch):
                first = str(batch[key].iloc[0]) if first is None else first
                dense = _dense(batch)
                total += dense.T @ dense
        if first is not None:
            yield pd.DataFrame({"first": [first], "products": [total.tobytes()]})

    parts = sorted(rows.mapInPandas(multiply, "first string, products binary").collect())
    products = sum((np.frombuffer(part.products).reshape(WIDTH, WIDTH) for part in parts), np.zeros((WIDTH, WIDTH)))
    strengths, directions = np.linalg.eigh(products)
    strengths, directions = np.sqrt(np.maximum(strengths[::-1][:size], 0)), directions[:, ::-1][:, :size]
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(size)])
    kept = strengths > 1e-6 * max(strengths[0], 1e-300)
    directions = directions * np.where(kept, np.where(kept, strengths, 1.0) ** -balance, 0.0)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "vector": list((_dense(batch) @ directions).astype("float32"))})

    return rows.mapInPandas(project, f"{key} {dict(rows.dtypes)[key]}, vector array<float>")


def word_pairs(sentences: DataFrame, window: int) -> DataFrame:
    """``word, context, n`` of words at most ``window`` apart in an array column ``words``; near ones count for more."""
    def apart(distance: int):
        rest = F.greatest(F.size("words") - distance, F.lit(0))
        return F.transform(F.arrays_zip(F.slice("words", F.lit(1), rest).alias("a"), F.slice("words", F.lit(distance + 1), rest).alias("b")),
                           lambda p: F.struct(F.least(p["a"], p["b"]).alias("a"), F.greatest(p["a"], p["b"]).alias("b"), F.lit(window + 1 - distance).alias("n")))

    pairs = sentences.select(F.explode(F.concat(*map(apart, range(1, window + 1)))).alias("pair")).groupBy("pair.a", "pair.b").agg(F.sum("pair.n").alias("n"))
    both = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("context"), (2 * F.col("n")).alias("n")))).otherwise(
        F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("context"), "n"), F.struct(F.col("b").alias("word"), F.col("a").alias("context"), "n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def word_vectors(sentences: DataFrame, size: int = 100, window: int = 5, least: int = 5) -> DataFrame:
    """``(word, vector)`` for every word with at least ``least`` occurrences in the array column ``words``.

    Words are alike that stand near the same words more often than chance would have it
    (positive pointwise mutual information).  A word without such neighbours has a vector of zeros.
    """
    frequent = sentences.select(F.explode("words").alias("word")).groupBy("word").count().where(F.col("count") >= least).select("word").checkpoint()
    pairs = (word_pairs(sentences, window).join(frequent, "word", "left_semi")
             .join(frequent.withColumnRenamed("word", "context"), "context", "left_semi").checkpoint())
    totals = pairs.groupBy("word").agg(F.sum("n").alias("total"))
    # The power makes rare contexts less surprising than their counts alone.
    contexts = totals.select(F.col("word").alias("context"), F.round(F.pow("total", F.lit(0.75)) * 1000).cast("bigint").alias("share"))
    everything = contexts.agg(F.sum("share")).first()[0] or 1
    surprise = F.log(F.col("n") / F.col("total") * (F.lit(float(everything)) / F.col("share")))
    cells = pairs.join(totals, "word").join(contexts, "context").select("word", "context", surprise.alias("value")).where(F.col("value") > 0)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), size)
    return frequent.join(reduce_rows(cells, "word", "context", "value", size, balance=0.5), "word", "left").select(
        "word", F.coalesce("vector", zeros).alias("vector"))
