"""Rule-based text quality: one projection of counts, one of ratios against a threshold table.

Every measure is a built-in column expression over the whole text, so a
document is judged where it is read, without a shuffle or a user function.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.llm.shared import WHITE_SPACE, let

WINDOW = 8  # words in a window whose repetition counts; a power of two

# Frequent function words of the languages below.
STOP_WORDS = (
    "the of and to in is that for it on with as are this by from be at an not "
    "der die das und ist nicht ein eine mit auf für von zu den sich im dem als auch "
    "le la les des et est un une dans pour que qui pas sur avec du au par "
    "el los las de y en es por con una para se del al lo su no"
).split()

STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


@dataclass(frozen=True)
class Rule:
    """A ratio and the range in which a document passes; an open end is None.

    A rule with ``languages`` says nothing about texts in others.
    """

    name: str
    part: str
    whole: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] = ()

    def broken(self, lang: str | None = None) -> Column:
        ratio = F.col(self.part) / F.greatest(F.col(self.whole), F.lit(1))
        out = F.lit(False)
        if self.least is not None:
            out = out | (ratio < self.least)
        if self.most is not None:
            out = out | (ratio > self.most)
        if self.languages and lang is not None:
            out = out & F.coalesce(F.col(lang).isin(*self.languages), F.lit(False))
        return out


RULES = (
    Rule("word_length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols_per_word", "n_symbols", "n_words", most=0.2),
    Rule("shouts_per_word", "n_shouts", "n_words", most=0.5),
    Rule("stop_words", "n_stop_words", "n_words", least=0.05, languages=STOP_WORD_LANGUAGES),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("cut_off_lines", "n_cut_lines", "n_lines", most=0.5),
)


def _repeated_window_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that occur at least twice in the text."""
    def covered(starts: Column) -> Column:
        # Each start adds the words that the window before it does not already hold.
        step = F.aggregate(
            starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda a, s: F.struct(s.alias("last"), (a["n"] + F.least(F.lit(WINDOW), s - a["last"])).alias("n")))
        return step["n"]

    def among(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, j: F.coalesce(
            (x["h"] == F.get(p, j + 1)["h"]), F.lit(False)) | F.coalesce(
            F.when(j > 0, x["h"] == F.get(p, j - 1)["h"]), F.lit(False))))
        repeated = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeated, covered(F.sort_array(F.transform(twice, lambda x: x["i"])))).otherwise(0)

    def longer(hashes: Column, by: int) -> Column:
        """From hashes of runs of ``by`` words to hashes of runs twice as long."""
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, by + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    windows = F.transform(words, lambda w: F.xxhash64(w))
    for by in (1, 2, 4):
        windows = longer(windows, by)
    whole = F.slice(windows, 1, F.size(words) - (WINDOW - 1))
    return F.when(F.size(words) > WINDOW, let(whole, among)).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules compare; a null text counts as empty."""
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    words, lines = F.col("_words"), F.col("_lines")
    count = lambda array: F.size(array).cast("long")
    return (
        docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
        .withColumn("_words", F.array_remove(F.split("_text", WHITE_SPACE), ""))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), has_word))
        .withColumns({
            "n_words": count(words),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": (F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]", ""))).cast("long"),
            "n_dup_lines": count(lines) - count(F.array_distinct(lines)),
            "n_repeat_words": _repeated_window_words(words).cast("long"),
            "n_lines": count(lines),
            "n_shouts": (F.length("_text") - F.length(F.regexp_replace("_text", "[!?]", ""))).cast("long"),
            "n_stop_words": count(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
            "n_cut_lines": count(F.filter(lines, lambda line: F.endswith(line, F.lit("...")) | F.endswith(line, F.lit("…")))),
        })
        .drop("_text", "_words", "_lines")
    )


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
          min_words: int = 20, max_repeat_percent: int = 30, lang: str | None = None) -> DataFrame:
    """Add the counts, ``base_failed``, ``kept`` and ``broken_rules`` to every row of ``docs``.

    A document fails the base when it has fewer than ``min_words`` words or more
    than ``max_repeat_percent`` of them in repeated windows.  It is kept when it
    passes the base and every rule.  Null and empty texts have no words, so they
    fail.  ``lang`` names the column with the language of a text: rules made for
    some languages then spare all others, and texts whose language is null.
    Without it every rule holds for every text.  Columns of ``docs`` that bear
    the name of a result are replaced.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    broken = F.array_compact(F.array(*[F.when(r.broken(lang), F.lit(r.name)) for r in rules]).cast("array<string>"))
    return (measure(docs, text)
            .withColumns({"base_failed": failed, "broken_rules": broken})
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))
