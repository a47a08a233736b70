"""Passages of LENGTH bytes that occur more than once anywhere in a corpus.

The corpus is cut so that equal passages meet: a passage goes to the group of
its anchor, the smallest hash among its runs of GRAM bytes.  Neighbouring
passages with one anchor form a segment.  Anchors that occur once cannot hold a
repeat and are dropped before any text moves; equal segments are counted and
represented by one.  The distinct segments of an anchor are then searched
together through a Burrows-Wheeler transform.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.llm.shared import stored, with_package
from epistle.llm.suffix_index import SEPARATOR, repeated_starts
from epistle.llm.tokens import chunks

LENGTH = 400
GRAM = 128  # a power of two, at most the length
BLOCK_BYTES = 1 << 20  # text that one transform covers, unless an anchor alone has more

_BYTE = np.random.default_rng(20_240_811).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_DOC = "doc_id bigint, version bigint"
_SEGMENT = f"{_DOC}, start int, end int, anchor bigint, digest binary, places int"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every run of GRAM bytes, from those of runs half as long."""
    out, width, factor = _BYTE[data], 1, np.array([0x9E3779B97F4A7C15], np.uint64)
    while width < GRAM:
        out = out[:-width] * factor + (out[width:] ^ (out[width:] >> np.uint64(29)))
        width, factor = 2 * width, factor * factor
    return (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def cut_segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and anchor of each segment, and at how many places in it the anchor stands."""
    hashes = _gram_hashes(data)
    least = _smallest(hashes, length - GRAM + 1)
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    first, last = np.r_[0, change], np.r_[change, len(least)]
    anchor, ends = least[first], last + length - 1
    # An anchor stands where a hash is the smallest of some passage around it.
    wide = np.concatenate([np.zeros(length - GRAM, np.uint64), least, np.zeros(length - GRAM, np.uint64)])
    stands = np.flatnonzero(hashes == ~_smallest(~wide, length - GRAM + 1))
    low, high = np.searchsorted(stands, first), np.searchsorted(stands, ends - GRAM, "right")
    before = np.cumsum(high - low) - (high - low)
    inside = np.arange((high - low).sum()) + np.repeat(low - before, high - low)
    places = np.add.reduceat((hashes[stands[inside]] == np.repeat(anchor, high - low)).astype(np.int32), before)
    return first, ends, anchor.view(np.int64), places


def _segments(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "text"):
                columns = [[] for _ in range(7)]
                for doc_id, version, text in zip(*(piece.column(c) for c in ("doc_id", "version", "text")), strict=True):
                    if not text.is_valid or len(raw := text.as_buffer()) < length:
                        continue
                    raw = raw.to_pybytes()
                    starts, ends, anchors, places = cut_segments(np.frombuffer(raw, np.uint8), length)
                    digests = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(starts.tolist(), ends.tolist())]
                    n = len(starts)
                    for column, values in zip(columns, (np.full(n, doc_id.as_py()), np.full(n, version.as_py()), starts.astype(np.int32),
                                                        ends.astype(np.int32), anchors, digests, places.astype(np.int32)), strict=True):
                        column.append(pa.array(values, pa.binary()) if values is digests else pa.array(values))
                if columns[0]:
                    yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in columns],
                                                     ["doc_id", "version", "start", "end", "anchor", "digest", "places"])

    return with_package(docs).mapInArrow(cut, _SEGMENT)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes: whole texts are most of what the joins move."""
    coder = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = [coder.compress(t.as_buffer()) if t.is_valid else None for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.array(packed, pa.binary())],
                                         ["doc_id", "version", "packed"])


def _unpacked(packed: pa.Array) -> Iterator[bytes]:
    coder = zstandard.ZstdDecompressor()
    return (coder.decompress(p.as_buffer()) if p.is_valid else b"" for p in packed)


def _texts_of(kinds: DataFrame, docs: DataFrame) -> DataFrame:
    """The text of one example of each kind of segment; ``docs`` are packed."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw, wanted in zip(_unpacked(batch.column("packed")), batch.column("wanted"), strict=True):
                yield pa.RecordBatch.from_pylist(
                    [{"anchor": w["anchor"], "digest": w["digest"], "n": w["n"], "raw": raw[w["start"]:w["end"]]} for w in wanted.as_py()],
                    pa.schema([("anchor", pa.int64()), ("digest", pa.binary()), ("n", pa.int64()), ("raw", pa.binary())]))

    wanted = kinds.groupBy("example.doc_id", "example.version").agg(F.collect_list(F.struct(
        "anchor", "digest", "n", "example.start", "example.end")).alias("wanted"))
    return docs.join(wanted, ["doc_id", "version"]).select("packed", "wanted").mapInArrow(
        take, "anchor bigint, digest binary, n bigint, raw binary")


def _spans(covered: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values, one pair a row."""
    return np.flatnonzero(np.diff(np.r_[False, covered, False])).reshape(-1, 2)


def _cover(starts: np.ndarray, length: int) -> np.ndarray:
    """Which places lie within ``length`` places from a true value on."""
    depth = np.zeros(len(starts) + length + 1, np.int32)
    at = np.flatnonzero(starts)
    depth[at] += 1
    np.subtract.at(depth, at + length, 1)
    return np.cumsum(depth)[:len(starts)] > 0


def _search(texts: DataFrame, length: int) -> DataFrame:
    """Per kind of segment the spans in it that repeated passages cover."""
    def block(rows: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(raw + bytes([SEPARATOR]) for *_, raw in rows), np.uint8)
        ends = np.cumsum([len(raw) + 1 for *_, raw in rows])
        weight = np.zeros(len(data), np.int64)
        for (*_, n, raw), end in zip(rows, ends, strict=True):
            weight[end - 1 - len(raw):end - length] = n
        covered = _cover(repeated_starts(data, length, weight), length)
        spans = [_spans(covered[end - 1 - len(raw):end - 1]) for (*_, raw), end in zip(rows, ends, strict=True)]
        kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
             pa.array([[{"from": a, "to": b} for a, b in s.tolist()] for s in spans], kind)], ["anchor", "digest", "spans"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "n", "raw")), strict=True):
                if size >= BLOCK_BYTES and row[0] != rows[-1][0]:
                    yield block(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield block(rows)

    return (texts.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(search, "anchor bigint, digest binary, spans array<struct<from:int,to:int>>"))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs`` its ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_text``.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    elsewhere, in the same text or another; strings may overlap and are judged on
    the texts as they came.  Null counts as empty.  Texts are taken as UTF-8
    bytes, so a cut may fall inside a character: ``kept_text`` is binary.
    """
    if length < GRAM:
        raise ValueError(f"passages must have {GRAM} bytes at least")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    segments = stored(_segments(docs, length), "segments")
    packed = docs.mapInArrow(_pack, f"{_DOC}, packed binary")
    kinds = segments.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.max("places").alias("places"),
        F.min(F.struct("doc_id", "version", "start", "end")).alias("example"))
    kinds = stored(kinds, "segment-kinds")
    anchors = kinds.groupBy("anchor").agg(F.sum("n").alias("total"), F.count("*").alias("n_kinds"), F.max("places").alias("most"))
    met = kinds.join(anchors.where("total > 1 or most > 1"), "anchor")
    # A kind alone with its anchor is repeated as a whole, unless the anchor stands in it twice.
    single = F.col("n_kinds") == 1
    whole = met.where(single & (F.col("n") > 1)).select("anchor", "digest", F.array(F.struct(
        F.lit(0).alias("from"), (F.col("example.end") - F.col("example.start")).alias("to"))).alias("spans"))
    searched = _search(_texts_of(met.where(~(single & (F.col("n") > 1))), packed), length)
    spans = stored(whole.unionByName(searched).where(F.size("spans") > 0), "passage-spans")
    removed = (segments.join(spans, ["anchor", "digest"])
               .select("doc_id", "version", F.explode(F.transform("spans", lambda s: F.struct(
                   (s["from"] + F.col("start")).alias("from"), (s["to"] + F.col("start")).alias("to")))).alias("span"))
               .groupBy("doc_id", "version").agg(F.collect_set("span").alias("spans")))
    return packed.join(removed, ["doc_id", "version"], "left").select("doc_id", "packed", "spans").mapInArrow(
        _without_spans, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text binary")


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for raw, spans in zip(_unpacked(batch.column("packed")), batch.column("spans"), strict=True):
            merged = []
            for start, end in sorted((s["from"], s["to"]) for s in spans.as_py() or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *[x for span in merged for x in span], len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((len(raw), len(raw) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept))
        if rows:
            n_bytes, n_removed, n_spans, digest, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes), pa.array(n_removed), pa.array(n_spans), pa.array(digest), pa.array(kept)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
