"""Token ids of a corpus as compressed segments, in ascending document order.

Every row of the written table is a segment: the documents in it, one table of
symbol shares, and blocks that decode independently.  The blocks' first token
numbers are the checkpoints from which a reader can start; each block carries a
checksum.  Segments come from Spark's own writer, so a lost executor leaves no
half-written file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.llm import tokens
from epistle.llm.entropy_coding import Decoder, Table, encode_block
from epistle.llm.shared import in_order, with_package

SEGMENT_TOKENS = 1 << 22
BLOCK_TOKENS = 1 << 19

SEGMENT = ("part int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
           "symbols binary, shares binary, "
           "blocks array<struct<first_token:bigint,length:int,states:binary,coded:binary,checksum:bigint>>")
DOCUMENT = "doc_id bigint, part int, first_token bigint, n_tokens bigint, ids_crc32 bigint"


def _segment(part: int, first: int, doc_ids: list, counts: list, ids: np.ndarray) -> dict:
    table = Table.of(ids)
    blocks = []
    for at in range(0, len(ids), BLOCK_TOKENS):
        data = ids[at:at + BLOCK_TOKENS]
        states, coded, checksum = encode_block(data, table)
        blocks.append({"first_token": at, "length": len(data), "states": states, "coded": coded, "checksum": checksum})
    return {"part": part, "first_token": first, "n_tokens": len(ids), "doc_ids": np.concatenate(doc_ids),
            "doc_tokens": np.concatenate(counts), "symbols": table.symbols.astype("<u4").tobytes(),
            "shares": table.shares.astype("<u4").tobytes(), "blocks": blocks}


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def encode_corpus(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Segments of the token ids of all ``docs`` (``doc_id``, ``text``), each text closed by ``end_id``.

    A null text counts as empty and gives ``end_id`` alone.  Rows with equal
    ids are all kept, next to each other.  Store the result before reading it.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(SEGMENT))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokens.encoder(tokenizer)
        part, first, held, ids, doc_ids, counts = 0, 0, 0, [], [], []

        def out():
            return pa.RecordBatch.from_pylist([_segment(part, first, doc_ids, counts, np.concatenate(ids))], schema)

        for batch in batches:
            for piece in tokens.chunks(batch, "text"):
                part = piece.column("part")[0].as_py()
                new, count = _with_end(*coder.encode(piece.column("text")), end_id)
                ids.append(new)
                counts.append(count)
                doc_ids.append(piece.column("doc_id").to_numpy())
                held += len(new)
                if held >= SEGMENT_TOKENS:
                    yield out()
                    first, held, ids, doc_ids, counts = first + held, 0, [], [], []
        if held:
            yield out()

    ordered = in_order(docs.select("doc_id", "text"), "doc_id")
    return with_package(ordered.select("doc_id", "text", "part")).mapInArrow(encode, SEGMENT)


def decode_segment(segment: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their token counts and all token ids of one segment."""
    decoder = Decoder(Table(np.frombuffer(segment["symbols"], "<u4"), np.frombuffer(segment["shares"], "<u4")))
    ids = [decoder.block(b["states"], b["coded"], b["length"], b["checksum"]) for b in segment["blocks"]]
    return np.array(segment["doc_ids"]), np.array(segment["doc_tokens"]), np.concatenate(ids)


def read_documents(segments: DataFrame) -> DataFrame:
    """Decode stored segments: per document its ``start`` in the corpus, ``n_tokens`` and ``ids_crc32``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                segment = batch.slice(at, 1).to_pylist()[0]
                doc_ids, counts, ids = decode_segment(segment)
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends - counts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(np.full(len(ends), segment["part"], np.int32)),
                     pa.array(segment["first_token"] + ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    ["doc_id", "part", "first_token", "n_tokens", "ids_crc32"])

    # One number per part of the sorted corpus, at most as many as there were tasks.
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = segments.sparkSession.createDataFrame(
        list(zip([r.part for r in sizes], accumulate([0, *[r.n for r in sizes]]))), "part int, tokens_before bigint")
    return (with_package(segments).mapInArrow(decode, DOCUMENT).join(F.broadcast(before), "part")
            .select("doc_id", (F.col("tokens_before") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32"))
