"""Phrases whose words keep together: counts from an index of each part of the corpus, added up over all parts.

Phrases grow a word at a time.  One can only reach the least count if both its
parts, shorter by a word, did.  A fixed number of bits says which hashes those
have, and the next pass over the texts extends no other phrase.  The bits only
save work: a phrase that shares its bit with another one is counted for nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistle.llm.phrase_index import BREAK, PhraseIndex
from epistle.llm.shared import LETTERS_LOWER, LETTERS_UPPER, stored, with_package

LONGEST = 3
LEAST = 10
SHARE = 50
SHARD_BYTES = 6 << 20  # text that is indexed at a time
BITS = 26  # the filter has 2 ** BITS bits: 8 MB
SALTS = 64

_ENDS = ".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans((LETTERS_UPPER + _ENDS + "\t").encode(), (LETTERS_LOWER + "\n" * len(_ENDS) + " ").encode())
_END = re.compile(f"[{_ENDS}]".encode())
_SPARK_SEED = 42  # of the function xxhash64


def word_ids(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """The words of ``text`` as ids from 1 on, BREAK between pieces and at the end, and the words by id."""
    parts = pc.split_pattern(pa.array([(text + b"\n").translate(_PLAIN).replace(b"\n", b" \n ").decode()], pa.large_string()), " ")
    parts = parts.flatten().dictionary_encode()
    names = parts.dictionary.cast(pa.string())
    real = pc.and_(pc.not_equal(names, "\n"), pc.not_equal(names, "")).to_numpy(zero_copy_only=False)
    number = np.where(real, np.cumsum(real), BREAK)
    ids = number[parts.indices.to_numpy()]
    blank = pc.equal(names, "").to_numpy(zero_copy_only=False)[parts.indices.to_numpy()]
    return ids[~blank], pa.concat_arrays([pa.array([""]), names.filter(pa.array(real))])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, joined, with about SHARD_BYTES in all; longer texts are cut between pieces."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            if not text.is_valid:
                continue
            raw, start = text.as_buffer().to_pybytes(), 0
            while len(raw) - start > SHARD_BYTES and (end := _END.search(raw, start + SHARD_BYTES)):
                yield lang, raw[start:end.start()]
                start = end.start()
            held.setdefault(lang, []).append(raw[start:])
            size += len(raw) - start
            if size >= SHARD_BYTES:
                yield from ((k, b"\n".join(v)) for k, v in held.items())
                held, size = {}, 0
    yield from ((k, b"\n".join(v)) for k, v in held.items())


def _phrase_hash(hashes: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    out = np.zeros(len(hashes), np.uint64)
    for column in hashes.T:
        out = (out << np.uint64(1)) ^ column
    return out


def _hash_of(phrase: Column) -> Column:
    """As ``_phrase_hash``, for a column of phrases."""
    return F.aggregate(F.split(phrase, " "), F.lit(0).cast("bigint"), lambda h, word: F.shiftleft(h, 1).bitwiseXOR(F.xxhash64(word)))


def _filter(phrases: DataFrame) -> np.ndarray:
    """The bits of the hashes of ``phrases``; at most 2 ** BITS / 64 rows reach the driver."""
    at = _hash_of(F.col("phrase")).bitwiseAND(F.lit((1 << BITS) - 1))
    cells = phrases.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return bits


def count_phrases(docs: DataFrame, length: int, shorter: DataFrame | None = None) -> DataFrame:
    """``lang``, ``phrase`` and its count ``n`` for the phrases of ``length`` words in ``docs`` (``lang``, ``text``).

    With ``shorter``, the phrases of one word less that matter, only those are
    sure to be counted whose parts are both among them.
    """
    known = docs.sparkSession.sparkContext.broadcast(_filter(shorter)) if shorter is not None else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _shards(batches):
            ids, names = word_ids(text)
            may_count = None
            if known is not None:
                hashes = np.array([xxhash.xxh64_intdigest(w.as_buffer(), _SPARK_SEED) for w in names], np.uint64)

                def may_count(words: np.ndarray) -> np.ndarray:
                    at = _phrase_hash(hashes[words]) & np.uint64((1 << BITS) - 1)
                    return (known.value[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1

            words, size = PhraseIndex(ids, length).phrases(length, may_count)
            joined = pc.binary_join_element_wise(*[names.take(pa.array(w)) for w in words.T], " ")
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(size)).cast(pa.string()), joined, pa.array(size, pa.int64())],
                                             ["lang", "phrase", "n"])

    return (with_package(docs.select("lang", "text")).mapInArrow(count, "lang string, phrase string, n bigint")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def binding(whole: str, left: str, right: str) -> Column:
    """A million times ``whole`` squared over ``left`` times ``right``, rounded down; exact beyond 64 bits."""
    a, l, r = (f"CAST({c} AS DECIMAL(19, 0))" for c in (whole, left, right))
    return F.expr(f"({a} * {a} * CAST(1000000 AS DECIMAL(7, 0))) div ({l} * {r})")


def bound_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, share: int = SHARE) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more in a language, with their ``score``.

    Pieces end at punctuation and line ends, and phrases stay within a piece.
    ``a`` is the phrase's count; cut after its first words, ``l`` and ``r`` are
    those of its two parts, for the cut with the lowest score (ties: the first).
    ``n`` counts all words of the language.  A phrase goes if one of its
    occurrences in ``share`` percent lies in the same longer phrase.  A null
    language is ``und``, null texts hold nothing and repeated rows count again.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    level = stored(count_phrases(docs, 1), "phrases-1")
    totals = level.groupBy("lang").agg(F.sum("n").alias("n"))
    levels = [level.where(F.col("n") >= least)]
    for length in range(2, longest + 1):
        levels.append(stored(count_phrases(docs, length, levels[-1]).where(F.col("n") >= least), f"phrases-{length}"))

    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(F.col("words"), start, size), " ")
    found = counts.withColumnRenamed("n", "a").withColumn("words", words).where(F.size("words") > 1)
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(binding("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.array(part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1)))
    around = found.where(F.size("words") > 2).select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = F.col("around").isNull() | (100 * F.col("around") < share * F.col("a"))
    return (scored.join(around, ["lang", "phrase"], "left").where(alone).join(F.broadcast(totals), "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def leading_phrases(phrases: DataFrame, most: int) -> DataFrame:
    """The ``most`` phrases of each language with the highest score, with their ``rank`` from 1 on.

    Ties go to the more frequent phrase, then to the first in byte order.  Each
    of SALTS parts of a language gives its own leaders first.
    """
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    first = phrases.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
