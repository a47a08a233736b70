"""Range asymmetric numeral system over interleaved lanes, vectorised across the lanes.

Lane ``i`` of a block codes the symbols at ``i``, ``i + LANES`` and so on.  All
blocks that share a ``Table`` decode independently from the lane states kept
with each block.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 2048
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


@dataclass(frozen=True)
class Table:
    """The distinct symbols of some data and their shares, which add up to 2 ** SCALE_BITS."""

    symbols: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> Table:
        counts = np.bincount(data)
        symbols = np.flatnonzero(counts)
        whole = 1 << SCALE_BITS
        if len(symbols) > whole:
            raise ValueError("more distinct symbols than shares")
        shares = np.maximum(1, counts[symbols] * whole // max(1, len(data)))
        for at in np.argsort(-shares, kind="stable"):  # mostly one step: the largest share takes the rest
            left = whole - shares.sum()
            if not left:
                break
            shares[at] = max(1, shares[at] + left)
        return cls(symbols.astype(np.uint32), shares.astype(np.uint32))

    def starts(self) -> np.ndarray:
        return (np.cumsum(self.shares) - self.shares).astype(np.uint64)


def encode_block(data: np.ndarray, table: Table) -> tuple[bytes, bytes, int]:
    """The lane states, the coded words and the checksum of one block of symbols."""
    rows = -(-len(data) // LANES)
    places = np.zeros(rows * LANES, np.int64)
    places[:len(data)] = np.searchsorted(table.symbols, data)
    share, start = table.shares.astype(np.uint64)[places], table.starts()[places]
    state, words = np.full(LANES, _LOW), []
    for row in range(rows - 1, -1, -1):
        f, c = share[row * LANES:(row + 1) * LANES], start[row * LANES:(row + 1) * LANES]
        full = state >= f << np.uint64(63 - SCALE_BITS)
        words.append(state[full].astype(np.uint32))
        state = np.where(full, state >> _WORD, state)
        quotient = state // f
        state = (quotient << _SCALE) + (state - quotient * f) + c
    coded = np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b""
    return state.astype("<u8").tobytes(), coded, zlib.crc32(data.astype("<u4").tobytes())


class Decoder:
    """Decodes any block of a table, in any order."""

    def __init__(self, table: Table):
        self.symbols = table.symbols
        self.place = np.repeat(np.arange(len(table.shares), dtype=np.int32), table.shares)
        self.shares, self.starts = table.shares.astype(np.uint64), table.starts()

    def block(self, states: bytes, coded: bytes, length: int, checksum: int) -> np.ndarray:
        state, words = np.frombuffer(states, "<u8").astype(np.uint64), np.frombuffer(coded, "<u4")
        rows, at = -(-length // LANES), 0
        places = np.empty((rows, LANES), np.int32)
        for row in range(rows):
            slot = state & _MASK
            places[row] = here = self.place[slot.astype(np.int64)]
            state = self.shares[here] * (state >> _SCALE) + slot - self.starts[here]
            short = np.flatnonzero(state < _LOW)
            state[short] = (state[short] << _WORD) | words[at:at + len(short)]
            at += len(short)
        data = self.symbols[places.reshape(-1)[:length]] if length else np.zeros(0, np.uint32)
        if zlib.crc32(data.astype("<u4").tobytes()) != checksum:
            raise ValueError("a block does not match its checksum")
        return data
