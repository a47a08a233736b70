"""Groups of texts whose word shingles overlap: a grouped prefix join.

1. Shingles are put in one order, rare ones first.  Two sets that are similar
   enough share a shingle among the first few of each.
2. Documents with identical prefixes and sizes form one group, and only groups
   meet in the join on prefix shingles.
3. Groups that share a shingle are expanded to their members.  Two members
   form a pair only if the shingles that each has before the shared one leave
   room for the overlap that they need; the pairs are verified by their full sets.

Where many texts are alike, nearly all of them link to one hub in their list.
So each is first verified against hubs; only texts that are still in different
components are then compared with each other.  The components are exact, while
the pairs that are formed do not grow with the square of a group of near copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.llm.components import connected
from epistle.llm.shared import stored, with_package
from epistle.llm.shingles import shingle_sets
from epistle.llm.tokens import chunks

COUNTERS = 1 << 20  # counters of shingle frequency, shared by hash
COUNTER_BLOCK = 1 << 16
HUB_ROUNDS = 2
RANGES = 64  # ranges of hash values in which two sets are first compared
CHUNK = 2 << 20  # bytes of text whose shingles are made at a time; sorting them takes some forty times as much

_COUNTS = "block int, counts binary"
_PREFIX = "doc_id bigint, n_shingles bigint, set_key string, group_key bigint, prefix array<bigint>"


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How often shingles occur in all ``docs``, as one byte per counter on a logarithmic scale."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for piece in chunks(batch, "text", CHUNK):
                counts += np.bincount(_counter(np.concatenate(shingle_sets(piece.column("text"), words))), minlength=COUNTERS)
        yield from blocks(enumerate(counts.reshape(-1, COUNTER_BLOCK)))

    def blocks(rows) -> Iterator[pa.RecordBatch]:
        for block, counts in rows:
            kind = np.min_scalar_type(int(counts.max())) if len(counts) else np.uint8
            data = bytes([np.dtype(kind).itemsize]) + counts.astype(kind).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([data])], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts[1:], f"u{counts[0]}").astype(np.int64)
        yield from blocks(sums.items())

    parts = with_package(docs.select("text")).mapInArrow(count, _COUNTS)
    total = np.zeros((COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK))
    for row in parts.repartition(COUNTERS // COUNTER_BLOCK, "block").mapInArrow(add, _COUNTS).collect():
        total[row.block] = np.frombuffer(bytes(row.counts[1:]), f"u{row.counts[0]}")
    return np.minimum(255, 6 * np.log2(total.reshape(-1) + 1)).astype(np.uint8)


def _least_overlap(a, b, percent: int):
    """The overlap that sets of sizes ``a`` and ``b`` need: union and overlap add up to both sizes."""
    return -(-percent * (a + b) // (100 + percent))


def _prefixes(docs: DataFrame, frequency: np.ndarray, words: int, percent: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(frequency)  # one byte per counter

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "text", CHUNK):
                rows = []
                for doc_id, found in zip(piece.column("doc_id").to_pylist(), shingle_sets(piece.column("text"), words), strict=True):
                    if not len(found):
                        rows.append((doc_id, 0, None, None, None))
                        continue
                    length = len(found) - -(-percent * len(found) // 100) + 1
                    order = np.lexsort((found, shared.value[_counter(found)]))[:length]
                    prefix = found[order].view(np.int64)
                    digest = hashlib.blake2b(prefix.tobytes() + len(found).to_bytes(8, "little"), digest_size=8).digest()
                    rows.append((doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).hexdigest(),
                                 int.from_bytes(digest, "little", signed=True), prefix))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int64(),
                                                                 pa.list_(pa.int64())), strict=True)],
                    ["doc_id", "n_shingles", "set_key", "group_key", "prefix"])

    return with_package(docs.select("doc_id", "text")).mapInArrow(cut, _PREFIX)


def _packed(hashes: np.ndarray) -> bytes:
    """The upper six bytes of each hash: sets are most of what this job moves."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(raw: pa.Buffer) -> np.ndarray:
    out = np.zeros((raw.size // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _shingle_table(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, the whole set as hashes of 48 bits, and how many of them lie in each range."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "text", CHUNK):
                sets = shingle_sets(piece.column("text"), words)
                ranges = [np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=RANGES).astype("<u4").tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array([_packed(s) for s in sets], pa.binary()),
                                                  pa.array(ranges, pa.binary())], ["doc_id", "hashes", "ranges"])

    return with_package(docs).mapInArrow(fill, "doc_id bigint, hashes binary, ranges binary")


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough: first by ranges, then in full."""
    def attach(rows: DataFrame, column: str, of: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(of.select(F.col("doc_id").alias(side), F.col(column).alias(f"of_{side}")), side)
        return rows.select("a", "b", "of_a", "of_b")

    def check(overlap):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = [overlap(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True)]
                yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
        return run

    def may_overlap(x, y) -> bool:
        x, y = np.frombuffer(x, "<u4").astype(np.int64), np.frombuffer(y, "<u4").astype(np.int64)
        return np.minimum(x, y).sum() >= _least_overlap(x.sum(), y.sum(), percent)

    def do_overlap(x, y) -> bool:
        x, y = _unpacked(x), _unpacked(y)
        both = np.sort(np.concatenate([x, y]))
        return (both[1:] == both[:-1]).sum() >= _least_overlap(len(x), len(y), percent)

    near = stored(attach(pairs, "ranges", sets).mapInArrow(check(may_overlap), "a bigint, b bigint"), "near-pairs")
    # Later rounds ask for few sets; only those are moved.
    asked = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return attach(near, "hashes", sets.join(asked, "doc_id", "left_semi")).mapInArrow(check(do_overlap), "a bigint, b bigint")


def _fits(a: str, b: str, percent: int):
    """Whether two members of a list can be similar if its shingle is the first that they share.

    ``a`` and ``b`` are column prefixes.  All shingles before the place of the
    shared one are missing in the other set.  The first shared shingle of a
    similar pair always passes, so its list is enough to find the pair.
    """
    size, other = F.col(f"{a}size"), F.col(f"{b}size")
    room = F.least(size - F.col(f"{a}place"), other - F.col(f"{b}place"))
    return (100 * F.least(size, other) >= percent * F.greatest(size, other)) & ((100 + percent) * room >= percent * (size + other))


def _merge(lists: DataFrame, links: DataFrame) -> DataFrame:
    """``lists`` with the components that new links between components give."""
    moved = connected(links).select(F.col("node").alias("component"), F.col("component").alias("to"))
    out = lists.join(moved, "component", "left").withColumn("component", F.coalesce("to", "component")).drop("to")
    return stored(_open_lists(out.select(*lists.columns)), "lists")


def _open_lists(lists: DataFrame) -> DataFrame:
    """The lists that can still give a link, and of those with the same members only one.

    A list whose members are all in one component has nothing left to find.  Of
    lists with the same members the first in the order of shingles stays: each
    member has it at an earlier place than the others.
    """
    of_list = lists.groupBy("list").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
        F.sum("place").alias("places"),
        F.bit_xor(F.xxhash64("doc_id")).alias("members"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("again"))
    chosen = of_list.where("low < high").groupBy("n", "members", "again").agg(F.min_by("list", F.struct("places", "list")).alias("list"))
    return lists.join(chosen.select("list"), "list", "left_semi")


def group_similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two documents link when the overlap of their shingle sets is at least
    ``percent`` percent of the union.  ``component_id`` is the smallest id that
    can be reached by links, the document's own included.  Null texts and texts
    without a word have no shingles and no links.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(_prefixes(docs, shingle_frequencies(docs, words), words, percent), "prefixes")
    # Equal sets are one class, which the smallest id stands for.
    classes = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("group_key").alias("group_key"), F.first("n_shingles").alias("size"))
    classes = stored(classes, "classes")
    groups = rows.where("n_shingles > 0").groupBy("group_key").agg(F.first("prefix").alias("prefix"))
    postings = stored(groups.select("group_key", F.posexplode("prefix").alias("place", "list")), "postings")
    shared = postings.groupBy("list").agg(F.count("*").alias("n")).where("n > 1").select("list")
    alone = classes.groupBy("group_key").agg(F.count("*").alias("n")).where("n > 1")
    met = postings.join(shared, "list").unionByName(alone.select("group_key", F.lit(0).alias("place"), F.col("group_key").alias("list")))
    lists = stored(met.join(classes, "group_key").select("list", "doc_id", "size", "place", F.col("doc_id").alias("component")), "lists")
    lists = stored(_open_lists(lists), "lists")

    sets = stored(_shingle_table(docs.join(lists.select("doc_id").distinct(), "doc_id", "left_semi")
                                 .dropDuplicates(["doc_id"]), words), "shingle-sets")
    found = []
    for turn in range(HUB_ROUNDS + 1):
        if turn < HUB_ROUNDS:
            # Each document meets one hub of its lists that is in another component: at first the one
            # with the fewest shingles of its own, as an original has, then another one.
            rank = (F.xxhash64("doc_id", F.lit(turn)) if turn else F.col("place").cast("bigint")).alias("rank")
            hubs = lists.groupBy("list").agg(F.min(F.struct(rank, "component", "doc_id", "size", "place")).alias("hub"))
            pairs = (lists.join(hubs, "list").where((F.col("component") != F.col("hub.component"))
                                                    & _fits("", "hub.", percent))
                     .groupBy(F.col("doc_id").alias("a")).agg(F.min("hub").alias("hub")).select("a", F.col("hub.doc_id").alias("b")))
        else:
            other = lists.select("list", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "size", "place", "component")])
            pairs = (lists.join(other, "list").where((F.col("component") < F.col("other_component"))
                                                     & _fits("", "other_", percent))
                     .select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")).distinct())
        links = stored(_verify(pairs, sets, percent), "similar")
        found.append(links)
        if turn < HUB_ROUNDS:
            of = lists.select(F.col("doc_id"), "component").distinct()
            ends = (links.join(of.select(F.col("doc_id").alias("a"), F.col("component").alias("ca")), "a")
                    .join(of.select(F.col("doc_id").alias("b"), F.col("component").alias("cb")), "b"))
            lists = _merge(lists, ends.select(F.col("ca").alias("a"), F.col("cb").alias("b")))
    components = connected(reduce(DataFrame.unionByName, found)).select(F.col("node").alias("first_id"), "component")
    first = classes.select("set_key", F.col("doc_id").alias("first_id")).join(components, "first_id", "left")
    return (rows.select("doc_id", "n_shingles", "set_key").join(first, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))
