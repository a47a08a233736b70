"""English stop-word lists kept as plain text files beside this module.

* ``english_stop_words()`` - the 179-word list used when filtering letters
  before stemming;
* ``english_stop_words_long()`` - the 318-word list used by the scaled-count
  features.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_DATA = Path(__file__).with_name("data")


@lru_cache(maxsize=None)
def _load(name: str) -> tuple[str, ...]:
    return tuple(w for w in (_DATA / name).read_text(encoding="utf-8").split("\n") if w)


def english_stop_words() -> list[str]:
    return list(_load("english_stop_words_179.txt"))


def english_stop_words_long() -> list[str]:
    return list(_load("english_stop_words_318.txt"))
