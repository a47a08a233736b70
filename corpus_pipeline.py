"""From raw documents to training batches: every stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm import exact_dedup, mixing, packing, quality, similar_texts, tokens
from epistle.llm.jobs import DOMAIN_TARGETS, labelled_domains
from epistle.llm.shared import read_table, stored


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; a table without languages is held to the rules for all of them."""
    lang = "lang" if "lang" in docs.columns else None
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text", *[lang] * bool(lang))
    return quality.judge(rows, lang=lang).where("kept").select("document.*")


def drop_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text; a row that was delivered twice stays once."""
    kept = exact_dedup.group_equal_texts(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def drop_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = similar_texts.group_similar_texts(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the target shares of the domains ask for; rows with one id are used alike."""
    uses = mixing.mix(docs, labelled_domains(spark, tables_dir), DOMAIN_TARGETS)
    uses = uses.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    uses = uses.select("doc_id", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_use"))
    return docs.join(uses, "doc_id").select(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Batches of similar length under a token budget."""
    return packing.pack(packing.count_tokens(docs, tokens.tokenizer_path()))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("exact duplicates", drop_equal_texts),
    ("near duplicates", drop_similar_texts),
    ("domain mixing", mix_domains),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
