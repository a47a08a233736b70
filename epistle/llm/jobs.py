"""Named jobs over the text tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm import (exact_dedup, language, mixing, near_vectors, packing, phrases, private_data, quality, repeated_passages,
                         similar_texts, token_files, tokens)
from epistle.llm.shared import read_table, stored


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality.judge(docs, lang="lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken_rules")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.col("private_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"].isin(*private_data.BASE_KINDS))
    return private_data.find_private_data(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in private_data.BASE_KINDS],
        F.sha2(private_data.spans_text(base).cast("binary"), 256).alias("base_sha256"),
        private_data.spans_text(spans).alias("spans"))


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as compressed segments and read them back."""
    docs = read_table(spark, tables_dir, "documents")
    segments = stored(token_files.encode_corpus(docs, tokens.tokenizer_path()), "token-segments")
    return token_files.read_documents(segments)


def length_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training batches of similar length over all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(packing.count_tokens(docs, tokens.tokenizer_path()))


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text; the one with the largest id stays."""
    return exact_dedup.group_equal_texts(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = language.held_out(F.col("doc_id"))
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


# Shares of the training text by domain, as labelled for quality and toxicity.
DOMAIN_TARGETS = {"good": 0.98, "poor": 0.01, "toxic": 0.01}


def labelled_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label table as one domain per document."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return read_table(spark, tables_dir, "labels").select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is used so that the domains reach their target shares."""
    return mixing.mix(read_table(spark, tables_dir, "documents"), labelled_domains(spark, tables_dir), DOMAIN_TARGETS)


def similar_texts_by_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_texts.group_similar_texts(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once in the corpus."""
    return repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str, most: int = 2000) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return phrases.leading_phrases(phrases.bound_phrases(read_table(spark, tables_dir, "documents")), most)


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point in nearly the same direction."""
    return near_vectors.link_near_vectors(read_table(spark, tables_dir, "embeddings"))
