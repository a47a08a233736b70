"""A two-way index of word sequences: every phrase of a text with its count, from extended intervals."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np

BREAK = 0  # the id that stands between pieces; no phrase holds it


class _Transform:
    """The Burrows-Wheeler transform of ``ids``, sorted by ``depth`` of them, and its map from last to first column."""

    def __init__(self, ids: np.ndarray, depth: int):
        width = max(1, int(ids.max()).bit_length())
        a_key = 64 // width
        ring, keys = np.resize(ids, len(ids) + depth).astype(np.uint64), []
        for start in range(0, depth, a_key):
            key = np.zeros(len(ids), np.uint64)
            for at in range(start, min(depth, start + a_key)):
                key = (key << np.uint64(width)) | ring[at:at + len(ids)]
            keys.insert(0, key)
        order = np.lexsort(keys)
        self.before = ids[order - 1]
        self.to_first = np.empty(len(ids), np.int64)
        self.to_first[np.argsort(self.before, kind="stable")] = np.arange(len(ids))


class PhraseIndex:
    """Phrases of up to ``depth`` words in ``ids``, a sequence of word ids from 1 on with BREAK at its end.

    A phrase is an interval in the sorted sequence and one of equal size in the
    sorted reversed sequence.  The words before the one and after the other are
    those that the phrase can be extended by, to the left and to the right.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids, self.depth = ids, depth

    @cached_property
    def _forward(self) -> _Transform:
        return _Transform(self.ids, self.depth)

    @cached_property
    def _backward(self) -> _Transform:
        return _Transform(np.roll(self.ids[::-1], -1), self.depth)

    def _extend(self, index: _Transform, low: np.ndarray, other: np.ndarray, size: np.ndarray):
        """All one-word extensions: which interval they come from, the word, and the new intervals with their size."""
        parent = np.repeat(np.arange(len(low)), size)
        inside = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        step = int(self.ids.max()) + 1
        key, first, count = np.unique(parent * step + index.before[inside], return_index=True, return_counts=True)
        parent, word = key // step, key % step
        # In the other order the extended phrases lie in the old interval, sorted by the new word.
        smaller = np.cumsum(count) - count
        smaller -= smaller[np.searchsorted(parent, parent)]
        real = word != BREAK
        return parent[real], word[real], index.to_first[inside[first]][real], (other[parent] + smaller)[real], count[real]

    def phrases(self, length: int, may_count: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All phrases of ``length`` words, one row of ids each, and how often they occur.

        Phrases grow by a word to the right and to the left in turn.  Where
        ``may_count`` denies a part one word shorter, the phrase is left out.
        """
        total = np.bincount(self.ids)
        low = np.cumsum(total) - total
        words = np.flatnonzero(total[1:]) + 1
        left, right, size, words = low[words], low[words], total[words], words[:, None]
        for n in range(2, length + 1):
            if n == length and may_count is not None:
                fine = may_count(words)
                left, right, size, words = left[fine], right[fine], size[fine], words[fine]
            if n % 2 == 0:
                parent, word, right, left, size = self._extend(self._backward, right, left, size)
                words = np.column_stack([words[parent], word])
                part = words[:, 1:]
            else:
                parent, word, left, right, size = self._extend(self._forward, left, right, size)
                words = np.column_stack([word, words[parent]])
                part = words[:, :-1]
            if n == length and may_count is not None:
                fine = may_count(part)
                size, words = size[fine], words[fine]
        return words, size
