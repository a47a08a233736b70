"""Exact duplicates by content sort.

Sampled splitters range-partition the normalised texts, an external sort puts
equal texts next to each other, and each row is compared in full with the one
before it.  The key is the start of the text, then its digest, then the row's
id: splitters stay small and equal texts may span many parts, so a text that a
third of all rows share does not meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistle.llm.shared import in_order, stored, with_package

KEY_LENGTH = 48  # characters of a text that lead the sort key
_NORMAL = "doc_id bigint, content string, text_sha256 string"
_COMPARED = "doc_id bigint, text_sha256 string, part int, run bigint, edge string, is_first boolean"


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
        digests = [hashlib.sha256(t.as_buffer()).hexdigest() for t in text]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text, pa.array(digests, pa.string())],
                                         ["doc_id", "content", "text_sha256"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in a part; its first and last row also carry their text."""
    run, last, held = -1, None, None
    for batch in batches:
        content = batch.column("content").to_pylist()
        runs, edges = [], [None] * len(content)
        for text in content:
            run += text != last
            last = text
            runs.append(run)
        first = held is None
        if first and content:
            edges[0] = content[0]
        out = pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_sha256"), batch.column("part"), pa.array(runs, pa.int64()),
             pa.array(edges, pa.string()), pa.array([first and i == 0 for i in range(len(content))])],
            ["doc_id", "text_sha256", "part", "run", "edge", "is_first"])
        if content:
            if held is not None:
                yield held
            held = out
    if held is not None:
        at = held.num_rows - 1
        if at == 0 and held.column("edge")[0].is_valid:
            yield held
        else:
            yield held.slice(0, at)
            yield held.slice(at).set_column(4, "edge", pa.array([last], pa.string()))


def group_equal_texts(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row per row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A to Z; null
    counts as empty.  The row with the ``largest`` or ``smallest`` ``doc_id`` of
    each group stays.  Of rows that repeat that id with the same text, all are
    marked as kept.
    """
    normal = with_package(docs.select("doc_id", "text")).mapInArrow(_normalised, _NORMAL)
    ordered = in_order(normal.withColumn("start", F.substring("content", 1, KEY_LENGTH)), "start", "text_sha256", "doc_id")
    rows = stored(ordered.drop("start", "place").mapInArrow(_compared, _COMPARED), "equal-runs")

    runs = rows.groupBy("part", "run").agg(
        F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"), F.count("*").alias("n"))
    # A run goes on from the part before when the texts at the border are equal. Two rows a part are compared.
    edges = rows.where(F.col("edge").isNotNull())
    ends = edges.groupBy("part").agg(F.max("run").alias("last_run"))
    parts = [r.part for r in ends.select("part").orderBy("part").collect()]
    follows = docs.sparkSession.createDataFrame(list(zip(parts[1:], parts)), "part int, before int")
    firsts = edges.where("is_first").select("part", F.col("edge").alias("first_text"))
    lasts = (edges.join(ends.withColumnRenamed("last_run", "run"), ["part", "run"])
             .groupBy(F.col("part").alias("before")).agg(F.first("edge").alias("last_text")))
    joined = (follows.join(firsts, "part").join(lasts, "before")
              .where(F.col("first_text") == F.col("last_text")).select("part", F.lit(0).cast("bigint").alias("run"),
                                                                       F.lit(True).alias("goes_on")))
    # Runs at borders, a few for each part, are added up along the chains that they form.
    at_border = (runs.join(F.broadcast(ends), "part").where((F.col("run") == 0) | (F.col("run") == F.col("last_run")))
                 .join(joined, ["part", "run"], "left"))
    order = Window.orderBy("part", "run")
    chains = at_border.withColumn("chain", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(order))
    whole = chains.groupBy("chain").agg(*[f(c).alias(f"all_{c}") for f, c in
                                          ((F.min, "smallest"), (F.max, "largest"), (F.sum, "n"))])
    added = chains.select("part", "run", "chain").join(whole, "chain").drop("chain")
    sizes = runs.join(F.broadcast(added), ["part", "run"], "left").select(
        "part", "run", F.coalesce(f"all_{keep}", keep).alias("keep_id"), F.coalesce("all_n", "n").alias("group_size"))
    return rows.join(sizes, ["part", "run"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
