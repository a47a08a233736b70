"""Vectors with nearly the same direction, found by randomly rotated binary codes.

A code holds the signs of a vector after a random rotation, and its correction
factor is the cosine between the vector and its code.  The product of a code
with another rotated vector, divided by the factor, is an unbiased estimate of
the cosine of the two vectors, with an error of about one over the root of the
number of dimensions.  Pairs whose estimate is below the threshold by more than
CONFIDENCE errors are dropped, all others are computed exactly.

Only vectors that share the leading signs of one of several rotations meet.  The
number of signs follows the number of vectors, so that a bucket keeps its size,
and the number of rotations the chance that a pair at the threshold agrees on
them.  A bucket that many near copies fill is cut into tiles, and every two of
them are compared in a task of their own.  Pairs never leave a task: it returns
how many links each vector has there, and which vectors they connect.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.llm.components import connected
from epistle.llm.shared import stored, with_package

THRESHOLD = 0.98
MISSED = 0.01  # chance that a pair right at the threshold shares no bucket
BUCKET = 512  # vectors of one label in a bucket, where they are spread evenly
TILE = 1024
CONFIDENCE = 5.0
SEED = 20_250_117

_UNITS = "vec_id bigint, label string, size int, content binary, vector binary"
_CODES = "id bigint, label string, size int, n bigint, vector binary, code binary, factor float, buckets array<bigint>"
_FOUND = "id bigint, n_links bigint, linked_to bigint"


def _unit(values: pa.ListScalar) -> np.ndarray | None:
    """The vector with length one, if it has a direction."""
    if not values.is_valid or values.values.null_count or not len(values):
        return None
    vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector = vector / largest + 0.0  # squares cannot overflow, and zeros have no sign
    return vector / np.linalg.norm(vector)


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with its unit vector and the digest of that, null where it cannot link."""
    for batch in batches:
        units = [None if not label.is_valid else _unit(v) for label, v in zip(batch.column("label"), batch.column("embedding"), strict=True)]
        raw = [None if u is None else u.tobytes() for u in units]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array([None if u is None else len(u) for u in units], pa.int32()),
             pa.array([None if r is None else hashlib.blake2b(r, digest_size=16).digest() for r in raw], pa.binary()),
             pa.array(raw, pa.binary())], ["vec_id", "label", "size", "content", "vector"])


def rotation(size: int, number: int) -> np.ndarray:
    """The ``number``-th random rotation of ``size`` dimensions, the same on every machine."""
    return np.linalg.qr(np.random.default_rng([SEED, size, number]).standard_normal((size, size)))[0]


def plan_buckets(vectors: int, threshold: float, bucket: int = BUCKET) -> tuple[int, int]:
    """How many signs make a bucket's key, and how many keys each vector has."""
    signs = max(0, math.ceil(math.log2(max(1, vectors) / bucket)))
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, 1 if together == 1 else math.ceil(math.log(MISSED) / math.log(1 - together))


def _add_codes(signs: int, keys: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            sizes, columns = np.array(batch.column("size")), []
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                if size not in turns:
                    turns[size] = [rotation(size, k) for k in range(1 + -(-signs * keys // size))]
                part = batch.take(pa.array(at))
                x = np.frombuffer(b"".join(part.column("vector").to_pylist())).reshape(len(at), size)
                turned = x @ turns[size][0]
                code = turned > 0
                factor = np.abs(turned).sum(1) / math.sqrt(size)
                bits = np.concatenate([x @ t > 0 for t in turns[size][1:]] or [np.zeros((len(at), 0), bool)], axis=1)
                powers = 1 << np.arange(signs, dtype=np.int64)
                buckets = bits[:, :signs * keys].reshape(len(at), keys, signs) @ powers
                columns.append(pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "label", "size", "n", "vector")), pa.array([c.tobytes() for c in np.packbits(code, axis=1)]),
                     pa.array(factor.astype(np.float32)), pa.array(list(buckets.astype(np.int64)), pa.list_(pa.int64()))],
                    ["id", "label", "size", "n", "vector", "code", "factor", "buckets"]))
            yield from columns
    return run


def may_link(codes: np.ndarray, factors: np.ndarray, turned: np.ndarray, threshold: float) -> np.ndarray:
    """Which vectors, one row each by their signs and factors, may reach ``threshold`` with which of the ``turned`` ones."""
    size = turned.shape[1]
    estimate = (codes @ turned.T) / (math.sqrt(size) * factors[:, None])
    error = np.sqrt(np.maximum(1 - factors**2, 0) / factors**2 / max(1, size - 1))
    return estimate >= threshold - CONFIDENCE * error[:, None] - 1e-4


def _smallest_reached(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the smallest one that links between ``i`` and ``j`` lead to."""
    low = np.arange(size)
    while True:
        new = low.copy()
        np.minimum.at(new, i, low[j])
        np.minimum.at(new, j, low[i])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _compare(threshold: float):
    def run(tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by("id")
        size, key = tiles.column("size")[0].as_py(), tiles.column("key")[0].as_py()
        x = np.frombuffer(b"".join(tiles.column("vector").to_pylist())).reshape(len(tiles), size)
        packed = np.frombuffer(b"".join(tiles.column("code").to_pylist()), np.uint8).reshape(len(tiles), -1)
        codes = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
        buckets = np.array(tiles.column("buckets").to_pylist())[:, :key]
        tile, n, ids = (tiles.column(c).to_numpy() for c in ("tile", "n", "id"))
        a = np.flatnonzero(tile == tiles.column("low")[0].as_py())
        b = np.flatnonzero(tile == tiles.column("high")[0].as_py())
        near = may_link(codes[a], tiles.column("factor").to_numpy()[a], (x[b] @ rotation(size, 0)).astype(np.float32), threshold)
        i, j = np.nonzero(near)
        i, j = a[i], b[j]
        if tiles.column("low")[0].as_py() == tiles.column("high")[0].as_py():
            i, j = i[i < j], j[i < j]
        links = [np.zeros((2, 0), np.int64)]
        for k in range(0, len(i), 1 << 15):
            p, q = i[k:k + (1 << 15)], j[k:k + (1 << 15)]
            good = np.einsum("ij,ij->i", x[p], x[q]) >= threshold
            good[good] = ~(buckets[p[good]] == buckets[q[good]]).any(1)  # else an earlier key has counted them
            links.append(np.stack([p[good], q[good]]))
        i, j = np.concatenate(links, axis=1)
        counts = np.bincount(i, n[j], len(ids)) + np.bincount(j, n[i], len(ids))
        reached = ids[_smallest_reached(len(ids), i, j)]
        some = counts > 0
        return pa.table({"id": ids[some], "n_links": counts[some].astype(np.int64), "linked_to": reached[some]})
    return run


def link_near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, bucket: int = BUCKET) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors link when their labels and sizes are equal and their cosine, in
    double precision, is ``threshold`` or more.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id that links lead
    to, and ``kept`` says whether it is the row's own.  No link is below the
    threshold; of pairs right at it one in a hundred may be missed, of closer
    ones fewer.  Rows without a label and vectors that are null, empty, zero or
    hold a null or non-finite number link with nothing.  Equal vectors are
    compared once.  A repeated row counts as a vector of its own, and an id that
    stands for several different vectors has the links of all of them.
    """
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
    rows = stored(with_package(rows).mapInArrow(_unit_vectors, _UNITS), "unit-vectors")
    same = ["label", "size", "content"]
    kinds = stored(rows.where("content IS NOT NULL").groupBy(*same).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector")), "distinct-vectors")
    most = kinds.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    codes = stored(kinds.mapInArrow(_add_codes(*plan_buckets(most, threshold, bucket)), _CODES), "vector-codes")

    place = ["label", "size", "key", "bucket"]
    placed = codes.select("*", F.posexplode("buckets").alias("key", "bucket"))
    crowded = placed.groupBy(*place).agg(F.ceil(F.count("*") / TILE).alias("tiles")).where("tiles > 1")
    tiled = (placed.join(crowded, place, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
             .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")))
    # Dealt out by tiles too, else all pairs of tiles of a bucket would stay in the task of the join before.
    tiled = tiled.repartition(*place, "low", "high")
    found = stored(tiled.groupBy(*place, "low", "high").applyInArrow(_compare(threshold), _FOUND), "near-vectors")

    direct = found.groupBy("id").agg(F.sum("n_links").alias("direct"))
    reached = connected(found.where("id != linked_to").select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    kinds = (kinds.join(direct, "id", "left").join(reached.withColumnRenamed("node", "id"), "id", "left")
             .select(*same, (F.coalesce("direct", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.select("vec_id", *same).join(kinds, same, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
