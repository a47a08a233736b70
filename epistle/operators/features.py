"""Per-letter features and text normalisation.

Scalar features are one projection over one scan of the corpus; the
enumeration features share one regex pass and the phrase flags one
lower-casing.  Normalisation stems each distinct token once: tokens are
exploded with their positions, the distinct set goes through the Porter
projections, and the stems are joined back and re-assembled per letter in
their original order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epistle.functions import text as tx
from epistle.functions.porter import stem_tokens
from epistle.functions.stopwords import english_stop_words

BROADCAST_STEMS = 1_000_000  # above this many tokens their stems are joined by shuffle

RAW_FEATURES = [
    "letter_length", "word_count", "word_density", "enumeration_presence", "enumeration_count",
    "enumeration_repeated", "sec_header_presence", "response_presence", "cl_sentence_presence",
]

# Class-typical phrases, read off each class's leading bigrams: three
# acknowledgement phrases, one comment-letter phrase and five filing-letter phrases.
CLASS_PHRASES = {
    "acak_defense": "defense in any proceeding initiated by",
    "acak_any_person": "or any person under",
    "acak_taking_action": "from taking any action",
    "cl_financial_statements": "financial statements",
    "fl_branch_chief": "branch chief",
    "fl_chief_financial": "chief financial",
    "fl_financial_officer": "financial officer",
    "fl_10k_for": "10-k for",
    "fl_form_10k": "form 10-k",
}

# Conjunctions of the acknowledgement flags.
COMBINED_FLAGS = {
    "acak_12": ("acak_defense", "acak_any_person"),
    "acak_13": ("acak_defense", "acak_taking_action"),
    "acak_123": ("acak_defense", "acak_any_person", "acak_taking_action"),
}


def raw_feature_columns(text: Column | str = "text") -> list[Column]:
    """The structural and phrase feature columns, in their stored order."""
    t = F.col(text) if isinstance(text, str) else text
    length = tx.letter_length(t)
    words = tx.word_count(t)
    items = tx.enumeration_items(t)
    n_items = F.size(items).cast("bigint")
    return [
        length.alias("letter_length"),
        words.alias("word_count"),
        tx.word_density(length, words).alias("word_density"),
        (n_items > 0).alias("enumeration_presence"),
        n_items.alias("enumeration_count"),
        (F.size(items) != F.size(F.array_distinct(items))).alias("enumeration_repeated"),
        tx.sec_header_presence(t).alias("sec_header_presence"),
        tx.response_presence(t).alias("response_presence"),
        tx.cl_sentence_presence(t).alias("cl_sentence_presence"),
    ]


def extract_features(corpus: DataFrame, features: Mapping[str, Callable[[Column], Column]] | None = None,
                     keep: Iterable[str] = ("pk_id",)) -> DataFrame:
    """All raw features (or the given ``{name: fn}``) of every letter in one select."""
    keep = list(keep)
    if features is None:
        return corpus.select(*keep, *raw_feature_columns("text"))
    return corpus.select(*keep, *[fn(F.col("text")).alias(name) for name, fn in features.items()])


def class_phrase_flags(corpus: DataFrame, phrases: Mapping[str, str] = CLASS_PHRASES,
                       keep: Iterable[str] = ("pk_id",)) -> DataFrame:
    """One flag per phrase: the lower-cased text contains it literally."""
    lowered = F.lower(F.col("text"))
    return corpus.select(*keep, *[lowered.contains(p.lower()).alias(name) for name, p in phrases.items()])


def combine_flags(df: DataFrame, groups: Mapping[str, Iterable[str]] = COMBINED_FLAGS,
                  keep: Iterable[str] = ("pk_id",)) -> DataFrame:
    """AND together each group of boolean columns."""
    cols = []
    for name, members in groups.items():
        members = list(members)
        expr = F.col(members[0])
        for m in members[1:]:
            expr = expr & F.col(m)
        cols.append(expr.alias(name))
    return df.select(*keep, *cols)


def custom_feature(corpus: DataFrame, name: str, fn, dtype: T.DataType | str | None = None,
                   keep: Iterable[str] = ("pk_id",)) -> DataFrame:
    """Run a named ``text -> value`` function over every letter.

    ``fn`` is either a Column function (stays in the JVM) or, when ``dtype``
    is given, a plain Python function over one string that is run as a
    vectorized pandas UDF of that return type.
    """
    keep = list(keep)
    if dtype is None:
        return corpus.select(*keep, fn(F.col("text")).alias(name))
    import pandas as pd

    @F.pandas_udf(dtype)
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else fn(t))

    return corpus.select(*keep, apply(F.col("text")).alias(name))


# -- normalisation ------------------------------------------------------------

def remove_stop_words(corpus: DataFrame, stop_words: Iterable[str] | None = None,
                      out: str = "text_filtered") -> DataFrame:
    words = english_stop_words() if stop_words is None else list(stop_words)
    return corpus.select("pk_id", tx.remove_stop_words(F.col("text"), words).alias(out))


def filtered_ascii_tokens(corpus: DataFrame, stop_words: Iterable[str] | None = None) -> DataFrame:
    """``(pk_id, tokens)``: lower-case, drop stop words and punctuation, strip
    non-ASCII characters, then tokenize again."""
    words = english_stop_words() if stop_words is None else list(stop_words)
    filtered = tx.remove_stop_words(F.col("text"), words)
    return corpus.select("pk_id", tx.tokenize(tx.strip_non_ascii(filtered)).alias("tokens"))


def stem_vocabulary(tokens: DataFrame) -> DataFrame:
    """``(token, stem)`` for every distinct token of a ``(pk_id, tokens)`` frame."""
    # A plain explode is preceded by a filter for letters without tokens, which tokenizes every text once more.
    found = tokens.select(F.explode_outer("tokens").alias("token")).where(F.col("token").isNotNull())
    return stem_tokens(found.distinct(), "token", "stem")


def apply_stems(tokens: DataFrame, stems: DataFrame, out: str = "text_normalized") -> DataFrame:
    """Replace each token by its stem and join with single spaces, keeping order.

    Letters without tokens keep an empty string.  The re-assembly groups by
    ``pk_id``, so one group holds one letter's tokens only.
    """
    # Known before the join, so that the tokens of all letters are not shuffled to meet a small table.
    stems = stems.checkpoint()
    if stems.count() <= BROADCAST_STEMS:
        stems = F.broadcast(stems)
    exploded = tokens.select("pk_id", F.posexplode_outer("tokens").alias("pos", "token")).where(F.col("pos").isNotNull())
    stemmed = exploded.join(stems, "token", "left").select(
        "pk_id", "pos", F.coalesce("stem", "token").alias("stem")
    )
    joined = stemmed.groupBy("pk_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "stem"))), lambda s: s["stem"]), " "
        ).alias(out)
    )
    return tokens.select("pk_id").join(joined, "pk_id", "left").select(
        "pk_id", F.coalesce(F.col(out), F.lit("")).alias(out)
    )


def normalize_letters(corpus: DataFrame, stop_words: Iterable[str] | None = None) -> DataFrame:
    """``(pk_id, text_normalized)``: lower-case, stop words and punctuation
    removed, non-ASCII deleted, re-tokenized and Porter-stemmed."""
    tokens = filtered_ascii_tokens(corpus, stop_words)
    return apply_stems(tokens, stem_vocabulary(tokens))
