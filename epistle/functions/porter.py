"""Porter's 1980 suffix-stripping stemmer as Spark column expressions.

The algorithm follows M. F. Porter, "An algorithm for suffix stripping",
Program 14(3), 1980: steps 1a to 5b with measure-based conditions, and none of
the later extensions (so ABLI becomes ABLE and LOGI is left alone).

It is meant to run once over the distinct tokens of a corpus (see
``stem_tokens``), then be joined back, so every word is stemmed once however
often it occurs.  Each step is one projection over two columns:

* ``w``  - the word so far;
* ``cv`` - its consonant/vowel form, one ``C`` or ``V`` per character.

A letter is a vowel when it is a, e, i, o or u, or a y that follows a
consonant; everything else (digits and punctuation included) is a consonant.
The form of a prefix is the prefix of the form, and every replacement string
of the algorithm is free of y, so each step updates ``cv`` by cutting it and
appending the fixed form of the replacement, without a second pass over the
characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Step 2 rules of the paper: (suffix, replacement), condition m > 0.
STEP2_RULES = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)
# Step 3 rules of the paper: (suffix, replacement), condition m > 0.
STEP3_RULES = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
)
# Step 4 suffixes of the paper, deleted when m > 1 ("ion" also needs the stem to
# end in s or t).
STEP4_SUFFIXES = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)

_VOWELS = "aeiou"


def _form(s: str) -> str:
    """Consonant/vowel form of a y-free replacement string."""
    return "".join("V" if ch in _VOWELS else "C" for ch in s)


def consonant_vowel_form(word: Column) -> Column:
    """``C``/``V`` form of ``word``: y after a consonant is a vowel."""
    chars = F.split(word, "")
    return F.aggregate(
        chars,
        F.lit(""),
        lambda acc, ch: F.concat(
            acc,
            F.when(ch.isin(*_VOWELS), F.lit("V"))
            .when((ch == "y") & (F.substring(acc, -1, 1) == "C"), F.lit("V"))
            .otherwise(F.lit("C")),
        ),
    )


def _n() -> Column:
    return F.length("w")


def _measure(stem_len: Column) -> Column:
    """Porter's m: the number of VC sequences of the stem's form."""
    return F.regexp_count(F.substring(F.col("cv"), F.lit(1), stem_len), F.lit("VC"))


def _has_vowel(stem_len: Column) -> Column:
    return F.instr(F.substring(F.col("cv"), F.lit(1), stem_len), "V") > 0


def _double_consonant(stem_len: Column) -> Column:
    return (
        (stem_len >= 2)
        & (F.substring(F.col("w"), stem_len, F.lit(1)) == F.substring(F.col("w"), stem_len - 1, F.lit(1)))
        & (F.substring(F.col("cv"), stem_len, F.lit(1)) == "C")
    )


def _cvc(stem_len: Column) -> Column:
    """Stem ends consonant-vowel-consonant, the last not w, x or y."""
    return (
        (stem_len >= 3)
        & (F.substring(F.col("cv"), stem_len - 2, F.lit(3)) == "CVC")
        & ~F.substring(F.col("w"), stem_len, F.lit(1)).isin("w", "x", "y")
    )


def _cut(c: str, stem_len: Column, append: str) -> Column:
    return F.concat(F.substring(F.col(c), F.lit(1), stem_len), F.lit(append))


def _replace(df: DataFrame, rules, condition) -> DataFrame:
    """Apply the longest matching rule of a step.

    ``rules`` holds ``(suffix, replacement)`` pairs.  Only the longest suffix
    that matches is considered; when ``condition`` (written against the stem
    length) fails for it, the word is left unchanged.
    """
    ordered = sorted(rules, key=lambda r: -len(r[0]))
    size = None
    repl = None
    repl_form = None
    for suffix, replacement in ordered:
        hit = F.col("w").endswith(suffix)
        if size is None:
            size, repl, repl_form = F.when(hit, len(suffix)), F.when(hit, replacement), F.when(hit, _form(replacement))
        else:
            size, repl, repl_form = size.when(hit, len(suffix)), repl.when(hit, replacement), repl_form.when(hit, _form(replacement))
    df = df.select("*", size.otherwise(0).alias("_size"), repl.alias("_repl"), repl_form.alias("_rform"))
    stem_len = _n() - F.col("_size")
    ok = (F.col("_size") > 0) & condition(stem_len)
    return df.select(
        *[c for c in df.columns if c not in ("w", "cv", "_size", "_repl", "_rform")],
        F.when(ok, F.concat(F.substring(F.col("w"), F.lit(1), stem_len), F.col("_repl"))).otherwise(F.col("w")).alias("w"),
        F.when(ok, F.concat(F.substring(F.col("cv"), F.lit(1), stem_len), F.col("_rform"))).otherwise(F.col("cv")).alias("cv"),
    )


def _always(_stem_len: Column) -> Column:
    return F.lit(True)


def _m_above(k: int):
    return lambda stem_len: _measure(stem_len) > k


def _step1b(df: DataFrame) -> DataFrame:
    n = _n()
    eed = F.col("w").endswith("eed")
    ed = ~eed & F.col("w").endswith("ed") & _has_vowel(n - 2)
    ing = F.col("w").endswith("ing") & _has_vowel(n - 3)
    eed_ok = eed & (_measure(n - 3) > 0)
    cut = F.when(ed, F.lit(2)).when(ing, F.lit(3)).otherwise(F.lit(0))
    df = df.select(
        "*",
        F.when(eed_ok, _cut("w", n - 1, ""))
        .when(ed | ing, _cut("w", n - cut, ""))
        .otherwise(F.col("w")).alias("_w"),
        F.when(eed_ok, _cut("cv", n - 1, ""))
        .when(ed | ing, _cut("cv", n - cut, ""))
        .otherwise(F.col("cv")).alias("_cv"),
        (ed | ing).alias("_tidy"),
    ).drop("w", "cv").withColumnRenamed("_w", "w").withColumnRenamed("_cv", "cv")
    # Tidy-up after removing -ed or -ing.
    n = _n()
    last = F.substring(F.col("w"), -1, 1)
    add_e = F.col("w").endswith("at") | F.col("w").endswith("bl") | F.col("w").endswith("iz")
    undouble = _double_consonant(n) & ~last.isin("l", "s", "z")
    short = (_measure(n) == 1) & _cvc(n)
    tidy = F.col("_tidy")
    return df.select(
        "*",
        F.when(tidy & add_e, F.concat(F.col("w"), F.lit("e")))
        .when(tidy & undouble, _cut("w", n - 1, ""))
        .when(tidy & short, F.concat(F.col("w"), F.lit("e")))
        .otherwise(F.col("w")).alias("_w"),
        F.when(tidy & add_e, F.concat(F.col("cv"), F.lit("V")))
        .when(tidy & undouble, _cut("cv", n - 1, ""))
        .when(tidy & short, F.concat(F.col("cv"), F.lit("V")))
        .otherwise(F.col("cv")).alias("_cv"),
    ).drop("w", "cv", "_tidy").withColumnRenamed("_w", "w").withColumnRenamed("_cv", "cv")


def _step1c(df: DataFrame) -> DataFrame:
    n = _n()
    hit = F.col("w").endswith("y") & _has_vowel(n - 1)
    return df.select(
        "*",
        F.when(hit, _cut("w", n - 1, "i")).otherwise(F.col("w")).alias("_w"),
        F.when(hit, _cut("cv", n - 1, "V")).otherwise(F.col("cv")).alias("_cv"),
    ).drop("w", "cv").withColumnRenamed("_w", "w").withColumnRenamed("_cv", "cv")


def _step4_condition(stem_len: Column) -> Column:
    """m > 1; a removed "ion" also needs the stem to end in s or t."""
    ion_ok = ~F.col("w").endswith("ion") | F.substring(F.col("w"), stem_len, F.lit(1)).isin("s", "t")
    return (_measure(stem_len) > 1) & ion_ok


def _step5(df: DataFrame) -> DataFrame:
    n = _n()
    m = _measure(n - 1)
    drop_e = F.col("w").endswith("e") & ((m > 1) | ((m == 1) & ~_cvc(n - 1)))
    df = df.select(
        "*",
        F.when(drop_e, _cut("w", n - 1, "")).otherwise(F.col("w")).alias("_w"),
        F.when(drop_e, _cut("cv", n - 1, "")).otherwise(F.col("cv")).alias("_cv"),
    ).drop("w", "cv").withColumnRenamed("_w", "w").withColumnRenamed("_cv", "cv")
    n = _n()
    drop_l = F.col("w").endswith("l") & _double_consonant(n) & (_measure(n) > 1)
    return df.select(
        "*",
        F.when(drop_l, _cut("w", n - 1, "")).otherwise(F.col("w")).alias("_w"),
    ).drop("w").withColumnRenamed("_w", "w")


def stem_tokens(tokens: DataFrame, token_col: str = "token", stem_col: str = "stem") -> DataFrame:
    """Add ``stem_col`` holding the Porter stem of ``token_col``.

    Tokens of two characters or fewer are their own stem.  Run this on
    distinct tokens: every step is a projection, so the cost is per row.
    """
    df = tokens.select("*", F.col(token_col).alias("w"))
    df = df.select("*", consonant_vowel_form(F.col("w")).alias("cv"))
    df = _replace(df, [("sses", "ss"), ("ies", "i"), ("ss", "ss"), ("s", "")], _always)
    df = _step1b(df)
    df = _step1c(df)
    df = _replace(df, STEP2_RULES, _m_above(0))
    df = _replace(df, STEP3_RULES, _m_above(0))
    df = _replace(df, [(s, "") for s in STEP4_SUFFIXES], _step4_condition)
    df = _step5(df)
    short = F.length(F.col(token_col)) <= 2
    return df.select(
        *[c for c in tokens.columns],
        F.when(short, F.col(token_col)).otherwise(F.col("w")).alias(stem_col),
    )
