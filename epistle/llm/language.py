"""Language identification by partial matching.

For each language a tree of byte contexts up to ORDER long predicts the next
byte; where a context has not seen it, an escape leads to the next shorter one.
The counts are frozen after training, so the code length of every byte is a
table entry, and the language that codes a text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistle.llm.shared import with_package
from epistle.llm.tokens import chunks

ORDER = 3
UNKNOWN = "und"
SAMPLE = 2_000  # labelled texts per language that the trees are built from, at most
CONTEXTS = 30_000  # contexts of each order that are kept, most frequent first
_SLICE = 4 << 20  # bytes of text that are scored at a time


def held_out(doc_id: Column) -> Column:
    """A third of all documents, which never take part in training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts of ORDER bytes, the byte after each, and where each text starts among them.

    Line breaks stand before every text.  The last ORDER places of a text reach
    into those of the next one and count for nothing.
    """
    lead = b"\n" * ORDER
    joined = [lead + t.as_buffer().to_pybytes() for t in texts]
    data = np.frombuffer(b"".join([*joined, lead]), np.uint8)
    context = np.zeros(len(data) - ORDER, np.uint32)
    for at in range(ORDER):
        context = (context << np.uint32(8)) | data[at:at + len(context)]
    return context, data[ORDER:], np.r_[0, np.cumsum([len(t) for t in joined])]


def _between_texts(starts: np.ndarray) -> np.ndarray:
    return np.concatenate([starts[1:] - back for back in range(1, ORDER + 1)])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            context, letter, starts = _runs(batch.column("text").filter(pc.equal(batch.column("lang"), lang)))
            runs = np.delete((context.astype(np.int64) << 8) | letter, _between_texts(starts))
            run, n = np.unique(runs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(run), pa.string()), pa.array(run), pa.array(n)],
                                             ["lang", "run", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """Frozen context trees: per order the kept contexts and the code length of each byte after them."""

    languages: list[str]
    letters: np.ndarray  # column of each byte; column 0 stands for bytes never seen
    contexts: list[np.ndarray]  # by order
    bits: list[np.ndarray]  # by order: context, column, language

    @classmethod
    def of(cls, counts: pd.DataFrame) -> LanguageModel:
        """Build the trees from the columns ``lang``, ``run`` (context and byte) and ``n``."""
        languages = sorted(counts["lang"].unique())
        column = np.searchsorted(languages, counts["lang"].to_numpy())
        run, n = counts["run"].to_numpy(), counts["n"].to_numpy()
        seen = np.unique(run & 0xFF)
        letters = np.zeros(256, np.int16)
        letters[seen] = np.arange(1, len(seen) + 1)
        kept, chances, bits = [], [], []
        for order in range(ORDER + 1):
            context = (run >> 8) & ((1 << 8 * order) - 1)
            found, at = np.unique(context, return_inverse=True)
            top = np.sort(np.argsort(-np.bincount(at, n), kind="stable")[:CONTEXTS])
            place = np.full(len(found), -1)
            place[top] = np.arange(len(top))
            use = place[at] >= 0
            count = np.zeros((len(top), len(seen) + 1, len(languages)))
            np.add.at(count, (place[at[use]], letters[run[use] & 0xFF], column[use]), n[use])
            lower = cls._shorter(found[top], kept, chances) if order else 1 / 256
            total, distinct = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
            whole = np.maximum(total + distinct, 1)
            p = np.where(count > 0, count / whole, np.where(total > 0, distinct / whole, 1) * lower)
            kept.append(found[top])
            chances.append(p)
            bits.append(-np.log2(p).astype(np.float32))
        return cls(languages, letters, kept, bits)

    @staticmethod
    def _shorter(contexts: np.ndarray, kept: list[np.ndarray], chances: list[np.ndarray]) -> np.ndarray:
        """The chances after the longest shorter context that is kept."""
        out = np.repeat(chances[0], len(contexts), axis=0)
        for shorter in range(1, len(kept)):
            wanted = contexts & ((1 << 8 * shorter) - 1)
            at = np.minimum(np.searchsorted(kept[shorter], wanted), len(kept[shorter]) - 1)
            hit = kept[shorter][at] == wanted
            out[hit] = chances[shorter][at[hit]]
        return out

    def lookups(self) -> list[np.ndarray]:
        """For each order the row of every possible context, -1 where it is not kept."""
        out = []
        for order, contexts in enumerate(self.contexts):
            rows = np.full(1 << 8 * order, -1, np.int16)
            rows[contexts] = np.arange(len(contexts))
            out.append(rows)
        return out

    def score(self, texts: pa.Array, lookups: list[np.ndarray]) -> np.ndarray:
        """Bits that each language needs for each text."""
        context, letter, starts = _runs(texts)
        column = self.letters[letter]
        row = lookups[ORDER][context]
        bits = self.bits[ORDER][row, column]
        rest = np.flatnonzero(row < 0)
        for order in range(ORDER - 1, -1, -1):
            row = lookups[order][context[rest] & np.uint32((1 << 8 * order) - 1)]
            hit = row >= 0
            bits[rest[hit]] = self.bits[order][row[hit], column[rest[hit]]]
            rest = rest[~hit]
        bits[_between_texts(starts)] = 0
        return np.add.reduceat(bits, starts[:-1], axis=0, dtype=np.float64)


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Count the contexts of at most ``sample`` whole texts per language of ``docs`` (``doc_id``, ``text``, ``lang``).

    The texts are those with the smallest hashes of their ids.  Rows without
    text or language do not take part; without any other row there is no model.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= sample).select("doc_id")
    texts = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    counts = (with_package(texts.select("text", "lang")).mapInArrow(_counted, "lang string, run bigint, n bigint")
              .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas())
    return LanguageModel.of(counts) if len(counts) else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``.

    The score is the language's posterior chance when all are equally likely
    beforehand.  Null texts and texts without a letter are "und" with score 0.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = model.lookups() if model else []
        for batch in batches:
            for piece in chunks(batch, "text", _SLICE):
                text = pc.fill_null(piece.column("text"), "")
                lettered = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False)
                names, score = np.full(len(text), UNKNOWN, object), np.zeros(len(text))
                if model and lettered.any():
                    bits = model.score(text.filter(pa.array(lettered)), lookups)
                    best = bits.argmin(1)
                    names[lettered] = np.array(model.languages, object)[best]
                    score[lettered] = 1 / np.exp2(-np.minimum(bits - bits.min(1, keepdims=True), 1000)).sum(1)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    return with_package(docs.select("doc_id", "text")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double")
