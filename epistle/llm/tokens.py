"""Token ids of whole texts, with each distinct word encoded once per worker.

A byte-level vocabulary splits a text before every single space or line break
that stands between two other characters, whatever surrounds it.  The pieces
between those places are therefore encoded on their own and remembered.  Texts
with any other white space or a special token of the tokenizer go through the tokenizer whole.
"""

from __future__ import annotations

import os
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED = 1_200_000  # pieces that a worker remembers before it starts anew
CHUNK_BYTES = 6 << 20  # text that is encoded at a time

# White space other than one space or line break between two other characters.
_ODD_SPACE = (r"^[ \n]|[ \n]$|[ \n][ \n]|[\t\x0b\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
              r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_CLOSING = string.punctuation  # a run of these after letters, up to the next space, is one part


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[int, str]:
    """How a byte-level vocabulary writes each byte: printable ones as they are, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes texts with the tokenizer in ``path``, which must hold a byte-level vocabulary."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        [self.line_break] = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tails: dict[str, list[int]] = {}
        self.ids, self.starts = array("I"), array("i", [0])

    def _part(self, text: str) -> list[int]:
        """Ids of a run of letters or of signs, with the space before it if any."""
        if text.isascii():
            spelled = "\u0120" + text[1:] if text[0] == " " else text
        else:
            spelled = text.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.tokenizer.model.tokenize(spelled)]

    def _piece(self, piece: str) -> list[int]:
        body = piece.rstrip(_CLOSING)
        if body[:1] == "\n" and body[1:].isalpha():
            ids = [self.line_break, *self._part(body[1:])]
        elif body.isalpha() or body[:1] == " " and body[1:].isalpha():
            ids = self._part(body)
        else:
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        if len(body) == len(piece):
            return ids
        tail = piece[len(body):]
        if tail not in self.tails:
            self.tails[tail] = self._part(tail)
        return ids + self.tails[tail]

    def _remembered(self, pieces: list[str]) -> np.ndarray:
        known, ids, starts = self.known, self.ids, self.starts
        which = list(map(known.get, pieces))
        for at, place in enumerate(which):
            if place is None:
                piece = pieces[at]
                ids.extend(self._piece(piece))
                starts.append(len(ids))
                which[at] = known[piece] = len(known)
        return np.array(which, np.int32)

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number per text, for texts without odd white space."""
        lines = pc.split_pattern(texts, "\n")
        words = pc.split_pattern(lines.flatten(), " ")
        line_at, word_at = lines.offsets.to_numpy(), words.offsets.to_numpy()
        lead = np.ones(word_at[-1], np.int8)
        lead[word_at[:-1]] = 2
        text_at = word_at[line_at]
        lead[text_at[:-1]] = 0
        leads = pa.array(["", " ", "\n"]).take(pa.array(lead))
        pieces = pc.binary_join_element_wise(leads, words.flatten(), "").dictionary_encode()
        if len(self.known) > REMEMBERED:
            self._forget()
        which = self._remembered(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        starts, ids = np.array(self.starts), np.array(self.ids, dtype=np.uint32)
        first, size = starts[which], starts[which + 1] - starts[which]
        ends = np.cumsum(size, dtype=np.int32)
        taken = np.arange(ends[-1], dtype=np.int32) + np.repeat(first - (ends - size), size)
        return ids[taken], np.diff(np.r_[0, ends][text_at])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids of each text; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.string())
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        odd = pc.match_substring_regex(texts, _ODD_SPACE).to_numpy(zero_copy_only=False) & ~empty
        for token in self.special:
            odd |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        plain = ~odd & ~empty
        counts, parts = np.zeros(len(texts), np.int64), {}
        if odd.any():
            found = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts.filter(pa.array(odd)).to_pylist()]
            parts.update(zip(np.flatnonzero(odd), (np.array(x, np.uint32) for x in found), strict=True))
            counts[odd] = [len(x) for x in found]
        ids = np.zeros(0, np.uint32)
        if plain.any():
            ids, counts[plain] = self._plain(texts.filter(pa.array(plain)))
        if parts:  # put the texts back in order
            cuts = np.split(ids, np.cumsum(counts[plain])[:-1]) if plain.any() else []
            parts.update(zip(np.flatnonzero(plain), cuts, strict=True))
            ids = np.concatenate([parts[i] for i in sorted(parts)])
        return ids, counts


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder, kept between batches and tasks."""
    return TextEncoder(path)


def chunks(batch: pa.RecordBatch, text: str, most: int = CHUNK_BYTES):
    """Slices of ``batch`` with about ``most`` bytes of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // most
    cuts = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(sizes)], strict=True):
        if end > start:
            yield batch.slice(int(start), int(end - start))
