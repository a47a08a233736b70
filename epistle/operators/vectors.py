"""Term-count and TF-IDF vectors, label encoders and sequence features.

A fitted vectorizer is a small set of tables, not a driver-side dictionary:

* ``vocabulary(term, term_index, idf)`` - the chosen terms, numbered in
  code-point order, with ``idf = ln((1 + N) / (1 + df)) + 1``;
* parameters (analyzer, n-gram sizes, cap) kept as JSON beside it.

Transforming explodes each letter's terms, counts them per letter, joins the
vocabulary and L2-normalises per letter.  Letters are hash-partitioned on
``pk_id`` once, so the per-letter count, the vocabulary join (broadcast when
the vocabulary is capped) and the per-letter norm run without a further
shuffle; only the corpus-wide term totals shuffle, on ``term``, after
map-side combining.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistle.functions import text as tx

# Above this many rows a vocabulary is joined by shuffle rather than broadcast.
BROADCAST_VOCABULARY_ROWS = 1_000_000
# Letters whose terms one task counts: some 500 MB for the most numerous terms, character n-grams.
LETTERS_PER_TASK = 2000


def ordered_index(df: DataFrame, order_cols: list[str], name: str, start: int = 0) -> DataFrame:
    """Add a consecutive index in the total order ``order_cols``, without one-partition windows.

    Rows are range-partitioned and sorted, each row gets its position within
    its partition, and a small table of per-partition counts (one row per
    partition) gives the offsets.  The ranged frame is checkpointed so both
    passes see the same partitioning.
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = (
        df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_mid"), 33)
    counts = ranged.groupBy(pid.alias("_pid")).count().orderBy("_pid").collect()
    offsets, total = {}, start
    for r in counts:
        offsets[int(r["_pid"])] = total
        total += int(r["count"])
    if not offsets:
        return ranged.drop("_mid").withColumn(name, F.lit(None).cast("bigint"))
    offset_map = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.select(*df.columns, (F.element_at(offset_map, pid) + pos).cast("bigint").alias(name))


# -- term extraction ------------------------------------------------------------

def word_ngrams(terms_col: Column, n: int) -> Column:
    """n consecutive terms joined by single spaces; none when fewer than n terms."""
    if n == 1:
        return terms_col
    joined = F.array_join(terms_col, " ")
    word = "[^ ]+"
    pattern = r"(?<![^ ])(?=(" + " ".join([word] * n) + "))"
    return F.regexp_extract_all(joined, F.lit(pattern), F.lit(1))


def char_ngrams(text_col: Column, n: int) -> Column:
    """Every n consecutive characters, at every start position."""
    return F.regexp_extract_all(text_col, F.lit(r"(?s)(?=(.{" + str(n) + r"}))"), F.lit(1))


@dataclass
class VectorizerParams:
    analyzer: str = "word"          # "word" or "char"
    ngram_range: tuple[int, int] = (1, 1)
    max_features: int | None = None  # None keeps every term
    use_idf: bool = False
    norm: bool = False
    token_pattern: str = tx.TERM_PATTERN
    extra: dict = field(default_factory=dict)


COUNT = VectorizerParams()
TFIDF = VectorizerParams(max_features=5000, use_idf=True, norm=True)
TFIDF_NGRAM = VectorizerParams(ngram_range=(2, 3), max_features=5000, use_idf=True, norm=True)
TFIDF_CHARS = VectorizerParams(analyzer="char", ngram_range=(2, 3), max_features=5000, use_idf=True, norm=True)

FEATURE_SETS = {
    "count": COUNT,
    "tfidf": TFIDF,
    "tfidf_ngram": TFIDF_NGRAM,
    "tfidf_ngram_chars": TFIDF_CHARS,
}


def extract_terms(params: VectorizerParams, text: Column) -> Column:
    lo, hi = params.ngram_range
    if params.analyzer == "char":
        base = F.lower(tx.normalize_whitespace(text))
        grams = [char_ngrams(base, n) for n in range(lo, hi + 1)]
    else:
        words = F.coalesce(F.regexp_extract_all(text, F.lit(params.token_pattern), F.lit(0)),
                           F.array().cast("array<string>"))
        grams = [word_ngrams(words, n) for n in range(lo, hi + 1)]
    return grams[0] if len(grams) == 1 else F.concat(*grams)


def letter_term_counts(docs: DataFrame, params: VectorizerParams, text_col: str = "text_normalized",
                       letters: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(pk_id, *keep, term, count)``: occurrences of each term in each letter.

    Letters are hash-partitioned on ``pk_id`` first, so the per-letter group-by
    and any later per-letter window need no further shuffle.  With the number of
    ``letters`` given, a task gets about ``LETTERS_PER_TASK`` of them.  Counting
    again costs less than keeping the counts, which are far larger than the texts.
    """
    least = docs.sparkSession.sparkContext.defaultParallelism
    parts = [] if letters is None else [max(least, math.ceil(letters / LETTERS_PER_TASK))]
    return (
        docs.select("pk_id", *keep, text_col).repartition(*parts, "pk_id")
        .select("pk_id", *keep, F.explode(extract_terms(params, F.col(text_col))).alias("term"))
        .groupBy("pk_id", *keep, "term").agg(F.count("*").cast("bigint").alias("count"))
    )


class TermVectorizerModel:
    """A fitted vectorizer: parameters, the number of fitted letters and the vocabulary."""

    def __init__(self, params: VectorizerParams, vocabulary: DataFrame, n_docs: int, vocab_size: int):
        self.params = params
        self.vocabulary = vocabulary  # term, term_index, idf
        self.n_docs = n_docs
        self.vocab_size = vocab_size

    def vocabulary_for_join(self) -> DataFrame:
        if self.vocab_size <= BROADCAST_VOCABULARY_ROWS:
            return F.broadcast(self.vocabulary)
        return self.vocabulary

    def transform_counts(self, counts: DataFrame, fitted: bool = False) -> DataFrame:
        """Per-letter ``counts`` with ``weight`` in place of ``count``; out-of-vocabulary terms are ignored.

        ``fitted`` says that the vectorizer was fitted on these letters, so that an
        uncapped vocabulary has all their terms and need not be looked up.
        """
        keys = [c for c in counts.columns if c != "count"]
        every = fitted and self.params.max_features is None and not self.params.use_idf
        joined = counts if every else counts.join(self.vocabulary_for_join(), "term", "inner")
        raw = F.col("count").cast("double") * (F.col("idf") if self.params.use_idf else F.lit(1.0))
        out = joined.select(*keys, raw.alias("weight"))
        if self.params.norm:
            norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("pk_id")))
            out = out.select(*keys, (F.col("weight") / norm).alias("weight"))
        return out

    def transform(self, docs: DataFrame, text_col: str = "text_normalized") -> DataFrame:
        return self.transform_counts(letter_term_counts(docs, self.params, text_col))

    def save(self, path: str) -> None:
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        meta = {"params": asdict(self.params), "n_docs": self.n_docs, "vocab_size": self.vocab_size}
        spark = self.vocabulary.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TermVectorizerModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        p = meta["params"]
        p["ngram_range"] = tuple(p["ngram_range"])
        vocab = spark.read.parquet(f"{path}/vocabulary")
        return cls(VectorizerParams(**p), vocab, meta["n_docs"], meta["vocab_size"])


def fit_vectorizer(docs: DataFrame, params: VectorizerParams, text_col: str = "text_normalized",
                   counts: DataFrame | None = None) -> TermVectorizerModel:
    """Choose the vocabulary and idf weights from the letters of ``docs``.

    The vocabulary is every term, or the ``max_features`` terms of highest
    total count (ties to the smaller term); it is numbered in code-point order.
    """
    if counts is None:
        counts = letter_term_counts(docs, params, text_col)
    totals = counts.groupBy("term").agg(F.sum("count").alias("total"), F.count("*").alias("df"))
    return choose_vocabulary(totals, params, docs.count())


def choose_vocabulary(totals: DataFrame, params: VectorizerParams, n_docs: int) -> TermVectorizerModel:
    """The fitted vectorizer for the ``total`` count and letters ``df`` of each ``term`` in ``n_docs`` letters."""
    if params.max_features is not None:
        totals = totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(params.max_features)
    idf = F.log(F.lit(float(1 + n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    chosen = totals.select("term", idf.alias("idf"))
    if params.max_features is not None:
        # Bounded by max_features: a single sorted partition is enough.
        vocab = chosen.coalesce(1).select(
            "term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"), "idf"
        )
    else:
        vocab = ordered_index(chosen, ["term"], "term_index").select(
            "term", F.col("term_index").cast("int").alias("term_index"), "idf"
        )
    vocab = vocab.checkpoint(eager=True) if params.max_features is None else vocab.persist()
    return TermVectorizerModel(params, vocab, n_docs, vocab.count())


# -- labels -------------------------------------------------------------------

def encode_labels(classes: list[str]) -> list[tuple[str, int]]:
    """Sorted classes numbered from 0."""
    return [(c, i) for i, c in enumerate(sorted(classes))]


def label_column(classes: list[str], col: str = "category") -> Column:
    """The 0-based label of ``col`` as a double (null for an unknown class)."""
    mapping = F.create_map(*[x for c, i in encode_labels(classes) for x in (F.lit(c), F.lit(float(i)))])
    return F.element_at(mapping, F.col(col))


def class_of_label(classes: list[str], label: Column) -> Column:
    """Inverse of ``label_column``."""
    arr = F.array(*[F.lit(c) for c in sorted(classes)])
    return F.element_at(arr, label.cast("int") + 1)


def binarize_labels(df: DataFrame, classes: list[str], col: str = "category") -> DataFrame:
    ordered = sorted(classes)
    return df.select("pk_id", F.array(*[(F.col(col) == F.lit(c)).cast("int") for c in ordered]).alias("indicator"))


# -- flag vectors -------------------------------------------------------------

def assemble_flag_vectors(flags_df: DataFrame, flags: list[str], counts: DataFrame | None = None) -> DataFrame:
    """``(pk_id, position, value)``: one-hot flags first, then term counts.

    Flag k takes position 2k (false) or 2k + 1 (true); term counts follow at
    ``2F + term_index``.  ``counts`` has ``pk_id, term_index, count``.
    """
    if not flags:
        raise ValueError("assemble_flag_vectors needs at least one flag")
    one_hot = flags_df.select("pk_id", F.explode(F.array(*[
        F.struct((F.lit(2 * k) + F.col(f).cast("int")).alias("position"), F.lit(1.0).alias("value"))
        for k, f in enumerate(flags)
    ])).alias("kv")).select("pk_id", F.col("kv.position").cast("int").alias("position"), "kv.value")
    if counts is None:
        return one_hot
    terms = counts.select(
        "pk_id", (F.lit(2 * len(flags)) + F.col("term_index")).cast("int").alias("position"),
        F.col("count").cast("double").alias("value"),
    )
    return one_hot.unionByName(terms)


# -- word index and sequences ------------------------------------------------

# Split points of the sequence-model word index: white space and every ASCII
# punctuation character except the apostrophe.
SEQUENCE_SPLIT = r"[\s!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+"


def sequence_words(text: Column) -> Column:
    words = F.split(F.lower(text), SEQUENCE_SPLIT)
    return F.filter(words, lambda w: w != "")


def word_index(docs: DataFrame, text_col: str = "text_normalized") -> DataFrame:
    """``(word, word_id, n)``: ids from 1 by descending frequency, then word."""
    freq = docs.select(F.explode(sequence_words(F.col(text_col))).alias("word")).groupBy("word").agg(
        F.count("*").cast("bigint").alias("n")
    )
    indexed = ordered_index(freq.select("word", "n", (-F.col("n")).alias("_neg")), ["_neg", "word"], "word_id", start=1)
    return indexed.select("word", "word_id", "n")


def padded_sequences(docs: DataFrame, index: DataFrame, max_len: int, text_col: str = "text_normalized") -> DataFrame:
    """Word-id sequences of exactly ``max_len`` entries: the last ids, left-padded with 0.

    Whole texts are dealt out by letter before they are split, so that single words do not move.
    """
    known = index.select("word", "word_id")
    if index.count() <= BROADCAST_VOCABULARY_ROWS:
        known = F.broadcast(known)
    exploded = docs.select("pk_id", text_col).repartition("pk_id").select("pk_id", F.posexplode(sequence_words(F.col(text_col))).alias("pos", "word"))
    ids = exploded.join(known, "word", "inner")
    seqs = ids.groupBy("pk_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "word_id"))), lambda s: s["word_id"].cast("int")).alias("ids")
    )
    full = docs.select("pk_id").join(seqs, "pk_id", "left").select(
        "pk_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    )
    n = F.size("ids")
    tail = F.when(n > max_len, F.slice("ids", n - max_len + 1, max_len)).otherwise(F.col("ids"))
    pad = F.array_repeat(F.lit(0), F.greatest(F.lit(max_len) - F.size(tail), F.lit(0)))
    return full.select("pk_id", F.concat(pad, tail).alias("sequence"))


def mean_word_vectors(sequences: DataFrame, table: DataFrame, size: int, words_at_once: int = 100_000) -> DataFrame:
    """``(pk_id, mean)``: the mean vector of the ids in each ``sequence``, padding aside.

    ``table`` has ``word_id`` and ``vector``.  It is sent to the letters in slices of
    ``words_at_once`` ids, and each slice is summed by letter where the sequence lies: what
    moves is one vector a letter and slice, not one a word.  Both frames are read once a
    slice, so pass stored ones.  Letters without words have no row.
    """
    ids = sequences.select("pk_id", F.explode(F.filter("sequence", lambda w: w != 0)).alias("word_id"))
    last = table.agg(F.max("word_id")).first()[0] or 0
    sums = [F.sum(F.get("vector", F.lit(i)).cast("double")).alias(f"_{i}") for i in range(size)]
    parts = []
    for start in range(1, max(last, 1) + 1, words_at_once):
        within = F.col("word_id").between(start, start + words_at_once - 1)
        part = ids.where(within).join(F.broadcast(table.where(within).select("word_id", "vector")), "word_id")
        parts.append(part.groupBy("pk_id").agg(F.count("*").alias("n"), *sums))
    total = parts[0]
    if len(parts) > 1:
        total = reduce(DataFrame.unionByName, parts).groupBy("pk_id").agg(*[F.sum(c).alias(c) for c in parts[0].columns[1:]])
    return total.select("pk_id", F.array(*[F.col(f"_{i}") / F.col("n") for i in range(size)]).alias("mean"))
