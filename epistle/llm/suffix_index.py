"""Repeated strings of a block of texts, from interval expansion on its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

SEPARATOR = 255  # never part of UTF-8


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """The rotations of ``data`` sorted by their first ``depth`` bytes at least."""
    size = len(data)
    ring = np.resize(data, size + 7)
    key = np.zeros(size, np.uint64)
    for at in range(8):
        key = (key << np.uint64(8)) | ring[at:at + size]
    known = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        new = np.r_[0, ordered[1:] != ordered[:-1]]
        rank = np.empty(size, np.uint64)
        rank[order] = np.cumsum(new)
        if known >= depth or new.sum() == size - 1:
            return order
        key = (rank << np.uint64(32)) | np.roll(rank, -(known % size))
        known *= 2


class RankTree:
    """For each bit of the symbols, from the lowest, how many ones stand before every place."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.ones, self.zeros = bits, [], []
        for bit in range(bits):
            one = (symbols >> bit) & 1
            self.ones.append(np.r_[0, np.cumsum(one)].astype(np.int32))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[one == 0], symbols[one == 1]])

    def split(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All non-empty ranges of equal symbols inside the ranges ``low`` to ``high``, as places in sorted order."""
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            a, b = ones[low], ones[high]
            low, high = np.concatenate([low - a, zeros + a]), np.concatenate([high - b, zeros + b])
            some = low < high
            low, high = low[some], high[some]
        return low, high


def repeated_starts(data: np.ndarray, length: int, weight: np.ndarray) -> np.ndarray:
    """Whether the ``length`` bytes from each place also start elsewhere in ``data``.

    ``weight`` says how often the text at a place occurs in all; places with
    weight 0 start no string.  Common prefixes of neighbouring suffixes are found
    by increasing value: the strings of one length, extended to the left by every
    byte that precedes them, give those of the next.  Borders that no string
    shorter than ``length`` explains lie inside a repeated string.
    """
    order = suffix_order(data, length + 1)
    letters, codes = np.unique(data, return_inverse=True)
    before = codes[order - 1]  # the transform
    tree = RankTree(before, max(1, int(len(letters) - 1).bit_length()))
    border = np.zeros(len(data) + 1, bool)
    border[[0, -1]] = True
    low, high = np.array([0], np.int32), np.array([len(data)], np.int32)
    for _ in range(length):
        low, high = tree.split(low, high)
        # A range that ends at a known border is not followed: a shorter string with that end gives the same borders.
        new = ~border[high]
        low, high = low[new], high[new]
        border[high] = True
        if not len(low):
            break
    group = np.cumsum(border[:-1]) - 1
    total = np.bincount(group, weight[order])
    out = np.zeros(len(data), bool)
    out[order] = (total[group] > 1) & (weight[order] > 0)
    return out
