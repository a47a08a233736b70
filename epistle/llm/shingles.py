"""Sets of hashed word shingles, computed for many texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# A random number for every byte, A to Z as a to z.
_BYTE = np.random.default_rng(20_240_607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words gives one hash of them all; one without words, or a
    null, gives none.  Words end at white space and A to Z count as a to z.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    whole = b"\n".join(t.as_buffer() for t in texts)
    data = np.frombuffer(whole, np.uint8)
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    inside = ~_SPACE[data]
    edge = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    first, last = edge[::2], edge[1::2]
    if not len(first):
        return [np.zeros(0, np.uint64)] * len(texts)
    place = np.arange(len(data)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(data)]))
    powers = np.multiply.accumulate(np.full(int((last - first).max()), _STEP))
    letters = _BYTE[data[inside]] * powers[place[inside]]
    word = _mixed(np.add.reduceat(letters, np.r_[0, np.cumsum(last - first)[:-1]]))
    at = np.searchsorted(first, np.r_[0, ends])  # words before each text
    runs = word[:max(0, len(word) - words + 1)]
    for k in range(1, words):
        runs = _mixed(runs * _STEP + word[k:k + len(runs)])
    out = []
    for start, end in zip(at[:-1], at[1:], strict=True):
        if end - start >= words:
            out.append(np.unique(runs[start:end - words + 1]))
        elif end > start:
            short = np.uint64(end - start)
            for w in word[start:end]:
                short = _mixed(np.array([short]) * _STEP + w)[0]
            out.append(np.array([short]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
