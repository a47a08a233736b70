"""Scalar text features as Spark Column expressions.

Every function here takes and returns a ``Column`` and is built only from
JVM-side built-ins (regular expressions, string and array functions), so a
projection of many features stays inside one whole-stage-codegen stage and one
scan of the text column.

White space follows the Unicode ``White_Space`` property plus U+001C..U+001F,
which a Python ``str.split()`` also treats as separators.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character: Unicode White_Space (incl. U+00A0, U+0085, U+2028)
# plus the information separators U+001C..U+001F.
WHITE_SPACE = r"[\s\x{1c}-\x{1f}]"
NON_WHITE_SPACE = r"[^\s\x{1c}-\x{1f}]"

# A word run: Unicode letters, digits and underscore.
WORD_CHARS = r"[\p{L}\p{N}_]"

# A word token extends through a single inner '-', '.' or apostrophe when
# another word run follows at once ("10-k", "d.c", "don't"); any other
# non-space character is a token by itself.
TOKEN_PATTERN = (
    r"(?U)" + WORD_CHARS + r"+(?:[-.']" + WORD_CHARS + r"+)*|" + NON_WHITE_SPACE
)

# A term of the vector features: a maximal run of word characters.
TERM_PATTERN = r"(?U)" + WORD_CHARS + r"+"

# An enumerated item: a newline, one or two ASCII digits, a period, one
# white-space character (a newline too) and an ASCII letter.
ENUMERATION_PATTERN = r"(?U)\n([0-9]{1,2})\." + WHITE_SPACE + r"[a-zA-Z]"

# The 32 ASCII punctuation characters.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letter_length(text: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.length(_col(text)).cast("bigint")


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for blank text."""
    return F.regexp_count(_col(text), F.lit(r"(?U)" + NON_WHITE_SPACE + "+")).cast("bigint")


def word_density(length: Column | str, words: Column | str) -> Column:
    """``length / (word_count + 1)`` as a double."""
    return _col(length).cast("double") / (_col(words) + F.lit(1)).cast("double")


def enumeration_items(text: Column | str) -> Column:
    """Digit strings of the enumerated items, scanning left to right without overlap."""
    return F.regexp_extract_all(_col(text), F.lit(ENUMERATION_PATTERN), F.lit(1))


def enumeration_count(text: Column | str) -> Column:
    return F.regexp_count(_col(text), F.lit(ENUMERATION_PATTERN)).cast("bigint")


def enumeration_presence(text: Column | str) -> Column:
    return _col(text).rlike(ENUMERATION_PATTERN)


def enumeration_repeated(text: Column | str) -> Column:
    """True when two items carry the same digit string ('01' differs from '1')."""
    items = enumeration_items(text)
    return F.size(items) != F.size(F.array_distinct(items))


def phrase_presence(text: Column | str, phrases: Iterable[str]) -> Column:
    """Whether the lower-cased text contains any lower-cased phrase literally.

    No pattern syntax is involved; an empty list gives false (null for null text).
    """
    lowered = F.lower(_col(text))
    flag = None
    for phrase in phrases:
        term = lowered.contains(phrase.lower())
        flag = term if flag is None else (flag | term)
    if flag is None:
        return F.when(_col(text).isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    return flag


# Header phrases of letters sent by the regulator's corporation-finance division.
SEC_HEADER_PHRASES = (
    "united states securities and exchange commission",
    "washington, d.c. 20549-4628",
    "division of corporation finance",
)
# Markers of a response letter; the space before the colon is part of the phrase.
RESPONSE_PHRASES = ("response :", "responses :")
# Standard sentences of a comment letter.
CL_SENTENCE_PHRASES = (
    "we have reviewed your filing and have the following comments.",
    "after reviewing your response to these comments, we may have additional comments.",
)


def sec_header_presence(text: Column | str) -> Column:
    return phrase_presence(text, SEC_HEADER_PHRASES)


def response_presence(text: Column | str) -> Column:
    return phrase_presence(text, RESPONSE_PHRASES)


def cl_sentence_presence(text: Column | str) -> Column:
    return phrase_presence(text, CL_SENTENCE_PHRASES)


def line_break_count(text: Column | str) -> Column:
    """Number of ``\\n`` characters."""
    t = _col(text)
    return (F.length(t) - F.length(F.regexp_replace(t, "\n", ""))).cast("bigint")


def truncate_text(text: Column | str, n: int = 15000) -> Column:
    """First ``n`` code points (a supplementary character counts as one)."""
    return F.substring(_col(text), 1, n)


def lowercase(text: Column | str) -> Column:
    return F.lower(_col(text))


def strip_non_ascii(text: Column | str) -> Column:
    """Delete every character above U+007F, without transliteration."""
    return F.regexp_replace(_col(text), r"[^\x{00}-\x{7F}]", "")


def tokenize(text: Column | str) -> Column:
    """Word and punctuation tokens in text order; an empty list for empty text."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def terms(text: Column | str) -> Column:
    """Maximal runs of letters, digits and underscores."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(TERM_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def drop_tokens(tokens: Column | str, words: Iterable[str]) -> Column:
    """Remove every token equal to one of ``words`` (evaluated as a hash-set lookup)."""
    banned = sorted(set(words))
    return F.filter(_col(tokens), lambda t: ~t.isin(banned))


def remove_stop_words(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Lower-case, tokenize, drop stop words and ASCII punctuation, rejoin with spaces."""
    banned = set(stop_words) | set(ASCII_PUNCTUATION)
    return F.array_join(drop_tokens(tokenize(F.lower(_col(text))), banned), " ")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse runs of white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(text), r"(?U)" + WHITE_SPACE + "+", " "))


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Nearest value with ``digits`` decimals, halves to even, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.bround(x * F.lit(scale), 0) / F.lit(scale)
