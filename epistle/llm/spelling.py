"""Spelling variants in the vocabulary of a corpus: words one edit apart, from blocked Gram matrices.

A word is a point whose coordinates are its letter counts.  Inserting, deleting
or replacing one letter moves it by a squared distance of two at most, so the
products of two blocks of such points show which pairs may be that close; only
those are compared letter by letter.  Blocks hold words of one length, further
split by how many letters they have of each of GROUPS groups of the alphabet.
One edit changes these numbers by one at most, which leaves a few blocks that a
word can have near words in, and no near word is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.llm.shared import LETTERS_LOWER, LETTERS_UPPER, stored, with_package

WORD = r"[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES = 5  # how much more frequent than a word its form is

GROUPS = 5  # of letters, by code point
TILE = 2048  # words in a block's tile at most
TILE_LETTERS = 1 << 20

_TILES = "block array<int>, words array<string>, counts array<bigint>"
_NEAR = "word string, near string, near_n bigint"


def count_words(docs: DataFrame, letters: int = LEAST_LETTERS, least: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``: runs of ``letters`` letters or more that all texts of ``docs`` hold ``least`` times or more.

    A to Z count as a to z, accented capitals do not.  Null texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{WORD}{{{letters},}}"), F.lit(0))).alias("run"))
    # Texts are long and vocabularies short: capitals are lowered once for each distinct run.
    return (runs.groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(F.translate("run", LETTERS_UPPER, LETTERS_LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least))


def _codes(words: list[str]) -> np.ndarray:
    """One row of code points for each of ``words``, which are equally long."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each word how many of its letters belong to each group."""
    for batch in batches:
        blocks = [np.bincount(np.frombuffer(w.encode("utf-32-le"), np.uint32) % GROUPS, minlength=GROUPS)
                  for w in batch.column("word").to_pylist()]
        if blocks:
            counts = pa.array(np.concatenate(blocks).astype(np.int32))
            offsets = pa.array(np.arange(len(blocks) + 1, dtype=np.int32) * GROUPS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, counts)], ["word", "n", "block"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather neighbouring words of one block in tiles of bounded size."""
    def tile() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in (
            (block, pa.list_(pa.int32())), (words, pa.list_(pa.string())), (counts, pa.list_(pa.int64())))], ["block", "words", "counts"])

    block, words, counts = None, [], []
    for batch in batches:
        for word, n, at in zip(*(batch.column(c).to_pylist() for c in ("word", "n", "block")), strict=True):
            if words and (at != block or len(words) >= TILE or len(words) * len(word) > TILE_LETTERS):
                yield tile()
                words, counts = [], []
            block = at
            words.append(word)
            counts.append(n)
    if words:
        yield tile()


def one_edit_apart(longer: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the words in each row differ by one letter; ``other`` may be one letter shorter."""
    if longer.shape[1] == other.shape[1]:
        return (longer != other).sum(1) == 1
    # The letters before the inserted one and those after it make up the shorter word.
    before = np.logical_and.accumulate(longer[:, :-1] == other, axis=1).sum(1)
    after = np.logical_and.accumulate((longer[:, 1:] == other)[:, ::-1], axis=1).sum(1)
    return before + after >= other.shape[1]


def near_pairs(longer: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``longer`` and of ``other`` (code points) that are one edit apart."""
    letters, at = np.unique(np.concatenate([longer.ravel(), other.ravel()]), return_inverse=True)
    points = []
    for codes, places in ((longer, at[:longer.size]), (other, at[longer.size:])):
        row = np.repeat(np.arange(len(codes)), codes.shape[1])
        points.append(np.bincount(row * len(letters) + places, minlength=len(codes) * len(letters))
                      .reshape(len(codes), -1).astype(np.float32))
    x, y = points
    distance = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)
    i, j = np.nonzero(distance <= 2)
    found = [np.flatnonzero(one_edit_apart(longer[i[k:k + (1 << 16)]], other[j[k:k + (1 << 16)]])) + k
             for k in range(0, len(i), 1 << 16)]
    good = np.concatenate(found) if found else np.zeros(0, np.int64)
    return i[good], j[good]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            words, counts, guests, guest_counts = (batch.column(c)[row].values for c in ("words", "counts", "guests", "guest_counts"))
            i, j = near_pairs(_codes(words.to_pylist()), _codes(guests.to_pylist()))
            if batch.column("same")[row].as_py():
                i, j = i[i < j], j[i < j]
            if len(i):
                i, j = pa.array(i), pa.array(j)
                a, b, of_a, of_b = words.take(i), guests.take(j), counts.take(i), guest_counts.take(j)
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in ([a, b], [b, a], [of_b, of_a])],
                                                 ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of ``words`` (``word``, ``n``) that are one edit apart, both ways round."""
    placed = with_package(words.select("word", "n")).mapInArrow(_blocks, "word string, n bigint, block array<int>")
    # Splitters on the word too deal a large block out over several tasks.
    tiles = stored(placed.repartitionByRange("block", "word").sortWithinPartitions("block", "word").mapInArrow(_tiles, _TILES), "word-tiles")
    plus = lambda *steps: F.array(*[F.get("block", F.lit(g)) + steps.count(g) - steps.count(~g) for g in range(GROUPS)])
    targets = [plus(), *[plus(g) for g in range(GROUPS)],  # replaced within a group, or a letter more
               *[plus(g, ~h) for g in range(GROUPS) for h in range(g)]]  # replaced by one of another group
    guests = tiles.select(F.explode(F.array(*targets)).alias("block"), F.col("block").alias("home"),
                          F.col("words").alias("guests"), F.col("counts").alias("guest_counts"))
    first, guest_first = F.get("words", F.lit(0)), F.get("guests", F.lit(0))
    met = tiles.join(guests, "block").where((F.col("home") != F.col("block")) | (first <= guest_first))
    return met.select("words", "counts", "guests", "guest_counts", (first == guest_first).alias("same")).mapInArrow(_search, _NEAR)


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that ``forms`` (``word``, ``form``) lead to; each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, times: int = TIMES) -> DataFrame:
    """The usual spelling of each of ``words`` (``word``, ``n``; one row a word).

    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    The most frequent of them (ties: the first in code-point order) is the
    word's ``form`` if it occurs ``times`` as often or more; ``form_n`` is its
    count.  ``root`` is where forms lead from the word on, itself without any.
    An empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    often = -F.col("best.minus_n") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(often, -F.col("best.minus_n")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
