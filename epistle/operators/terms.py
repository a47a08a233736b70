"""Word and bigram statistics over the corpus.

Frequencies are ``explode`` + ``groupBy`` with map-side combining, so a hot
token (a stop word present in every letter) is pre-aggregated in each task
before the shuffle.  The extreme terms are distributed top-k sorts
(``TakeOrderedAndProject``); only those k terms reach the driver, where they
become literal arrays for the per-letter hit counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistle.functions import text as tx


def lower_tokens(corpus: DataFrame, keep: tuple[str, ...] = ("pk_id",)) -> DataFrame:
    """``(pk_id, tokens)``: tokens of the lower-cased text."""
    return corpus.select(*keep, tx.tokenize(F.lower(F.col("text"))).alias("tokens"))


def bigram_structs(tokens: Column) -> Column:
    """Consecutive token pairs ``struct(w1, w2)``; none for fewer than two tokens."""
    n = F.size(tokens)
    pairs = F.arrays_zip(F.slice(tokens, 1, n - 1).alias("w1"), F.slice(tokens, 2, n - 1).alias("w2"))
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<struct<w1:string,w2:string>>"))


def bigram_strings(tokens: Column) -> Column:
    """Consecutive token pairs joined by one space."""
    return F.transform(bigram_structs(tokens), lambda p: F.concat_ws(" ", p["w1"], p["w2"]))


def word_frequencies(tokens: DataFrame) -> DataFrame:
    """``(term, n)`` occurrences of each token over all letters."""
    return tokens.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count("*").cast("bigint").alias("n"))


def bigram_frequencies(tokens: DataFrame, by: str | None = "category") -> DataFrame:
    """``(scope, w1, w2, n)``: scope '*' for all letters, or one class.

    Each pair is emitted once for '*' and once for its letter's class, then
    counted in a single aggregation.
    """
    scopes = F.array(F.lit("*"))
    if by:
        scopes = F.when(F.col(by).isNull(), scopes).otherwise(F.array(F.lit("*"), F.col(by)))
    pairs = tokens.select(F.explode(scopes).alias("scope"), F.explode(bigram_structs(F.col("tokens"))).alias("p"))
    return pairs.groupBy("scope", F.col("p.w1").alias("w1"), F.col("p.w2").alias("w2")).agg(
        F.count("*").cast("bigint").alias("n")
    )


def extreme_terms(freq: DataFrame, k: int, kind: str) -> DataFrame:
    """First and last ``k`` terms by (n descending, term ascending).

    ``freq`` has ``term, n``.  The 'least' rank 1 is the very last term.
    """
    most = freq.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
    least = freq.orderBy(F.col("n").asc(), F.col("term").desc()).limit(k)
    w_most = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    w_least = Window.orderBy(F.col("n").asc(), F.col("term").desc())
    return most.select(
        F.lit(kind).alias("kind"), F.lit("most").alias("end"), F.row_number().over(w_most).cast("int").alias("rank"),
        "term", "n",
    ).unionByName(least.select(
        F.lit(kind).alias("kind"), F.lit("least").alias("end"), F.row_number().over(w_least).cast("int").alias("rank"),
        "term", "n",
    ))


def extreme_term_lists(extremes: DataFrame) -> dict[tuple[str, str], list[str]]:
    """``{(kind, end): [terms]}``; at most 2k terms per kind reach the driver."""
    out: dict[tuple[str, str], list[str]] = {}
    for r in extremes.collect():
        out.setdefault((r.kind, r.end), []).append(r.term)
    return out


def _hits(values: Column, terms: list[str]) -> Column:
    if not terms:
        return F.lit(0).cast("bigint")
    return F.size(F.array_intersect(values, F.array(*[F.lit(t) for t in terms]))).cast("bigint")


def frequent_word_hits(tokens: DataFrame, most: list[str], least: list[str]) -> DataFrame:
    """Distinct most/least frequent words among each letter's tokens."""
    return tokens.select(
        "pk_id",
        _hits(F.col("tokens"), most).alias("most_freq_words_count"),
        _hits(F.col("tokens"), least).alias("less_freq_words_count"),
    )


def frequent_bigram_hits(tokens: DataFrame, most: list[str], least: list[str]) -> DataFrame:
    """Distinct most/least frequent bigrams among each letter's token pairs."""
    pairs = bigram_strings(F.col("tokens"))
    return tokens.select(
        "pk_id",
        _hits(pairs, most).alias("most_freq_bgs_count"),
        _hits(pairs, least).alias("less_freq_bgs_count"),
    )


def top_bigrams_by_class(bigrams: DataFrame, k: int = 20) -> DataFrame:
    """Each class's ``k`` leading bigrams, ties by w1 then w2."""
    per_class = bigrams.where(F.col("scope") != "*").withColumnRenamed("scope", "category")
    w = Window.partitionBy("category").orderBy(F.col("n").desc(), F.col("w1").asc(), F.col("w2").asc())
    return per_class.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "category", "rank", "w1", "w2", "n"
    )
