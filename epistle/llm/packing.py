"""Batches of similar length: bucket bounds that minimise padding, then batches under a token budget.

Dynamic programming over the histogram of all lengths chooses the bounds.  Every
length has its own place there: a million different ones would need half a
trillion tokens, so the histogram stays small, and a bucket more takes one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistle.llm import tokens
from epistle.llm.shared import in_order, stored, with_package

BUCKETS = 16
BATCH_TOKENS = 65_536


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row, with one end token each; a null text counts as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokens.encoder(tokenizer)
        for batch in batches:
            for piece in tokens.chunks(batch, "text"):
                sizes = coder.encode(piece.column("text"))[1] + 1
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sizes)], ["doc_id", "n_tokens"])

    return with_package(docs.select("doc_id", "text")).mapInArrow(count, "doc_id bigint, n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Rows per ``n_tokens``, in ascending order of length."""
    return lengths.groupBy(F.col("n_tokens").alias("length")).agg(F.count("*").alias("n")).orderBy("length")


def _one_more_bucket(cost: list[int | None], length: list[int], before: list[int]) -> tuple[list[int | None], list[int]]:
    """The least padded size of the first lengths with one more bucket, and where that bucket starts.

    A bucket from ``i`` to ``j`` adds ``length[j] * (before[j + 1] - before[i])``.  For each
    start this is a line over ``length[j]``, and later starts have lower slopes.  So the
    best start only moves on, and lines that are never the lowest are dropped.
    """
    least, came = [0], []
    lines, at = [], 0
    for j, x in enumerate(length):
        if cost[j] is not None:
            while len(lines) > at + 1:
                a, b = lines[-2:]
                if (cost[j] - cost[a]) * (before[b] - before[a]) > (cost[b] - cost[a]) * (before[j] - before[a]):
                    break
                lines.pop()
            lines.append(j)
        while at + 1 < len(lines) and cost[lines[at + 1]] - x * before[lines[at + 1]] < cost[lines[at]] - x * before[lines[at]]:
            at += 1
        came.append(lines[at])
        least.append(cost[lines[at]] + x * (before[j + 1] - before[lines[at]]))
    return least, came


def best_bounds(length: np.ndarray, n: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that need the fewest padded tokens in total."""
    length, before = length.tolist(), [0, *np.cumsum(n).tolist()]
    cost, starts = [0, *[None] * len(length)], []
    for _ in range(min(buckets, len(length))):
        cost, came = _one_more_bucket(cost, length, before)
        starts.append(came)
    bounds, end = [], len(length)
    for came in reversed(starts):
        if end == 0:
            break
        bounds.append(length[end - 1])
        end = came[end - 1]
    return bounds[::-1]


def pack(lengths: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assign every row of ``lengths`` (``doc_id``, ``n_tokens``) to a bucket, a batch and a slot.

    A batch of a bucket with bound ``padded_length`` holds as many rows as fit
    into ``batch_tokens``, one at least, so a longer text forms a batch alone.
    Rows of a bucket are mixed by a hash of their id.  Repeated ids each get
    their own slot, and an empty table gives no rows.
    """
    lengths = stored(lengths, "lengths")
    cells = length_histogram(lengths).toPandas()
    bounds = best_bounds(cells["length"].to_numpy(), cells["n"].to_numpy(), buckets) or [1]
    bucket = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("n_tokens")))
    dealt = stored(in_order(lengths.withColumn("bucket", bucket).withColumn("mix", F.xxhash64("doc_id")),
                            "bucket", "mix", "doc_id").drop("mix"), "packed")
    # Rows of a bucket in earlier parts; at most one row for each part and bucket.
    spans = dealt.groupBy("bucket", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = F.sum("n").over(Window.partitionBy("bucket").orderBy("part")) - F.col("n")
    spans = spans.select("bucket", "part", (earlier - F.col("first")).alias("shift"))
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    number = F.col("place") + F.col("shift")
    return (dealt.join(F.broadcast(spans), ["bucket", "part"])
            .withColumn("padded_length", F.element_at(F.array(*map(F.lit, bounds)), F.col("bucket") + 1).cast("bigint"))
            .select("doc_id", "n_tokens", "bucket", "padded_length",
                    F.floor(number / rows).alias("batch"), (number % rows).alias("slot")))
