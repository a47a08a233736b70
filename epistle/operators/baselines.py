"""Heuristic baselines: a constant class, a share vote, hand-written rules and their hybrid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features whose class shares are summed by the vote.
VOTE_FEATURES = (
    "file_type", "enumeration_presence", "sec_header_presence", "response_presence",
    "cl_sentence_presence", "most_freq_words_count", "less_freq_bgs_count",
)


def constant_baseline(letters: DataFrame, label: str = "RL") -> DataFrame:
    return letters.select("pk_id", "category", F.lit(label).alias("prediction"))


def share_vote_scores(letters: DataFrame, shares: DataFrame, features: Sequence[str] = VOTE_FEATURES) -> DataFrame:
    """``(pk_id, category, hundredths)``: each class's summed share for each letter.

    ``shares`` is the output of ``class_share_by_feature``.  A letter with
    enumerations also adds each class's share of ``enumeration_repeated =
    'true'``.  Shares are summed as integer hundredths so rounding never moves
    the vote.  The shares table is (values x classes), so it is broadcast.
    """
    pairs = [F.struct(F.lit(f).alias("feature"), F.lower(F.col(f).cast("string")).alias("value")) for f in features]
    pairs.append(F.when(F.col("enumeration_presence"), F.struct(
        F.lit("enumeration_repeated").alias("feature"), F.lit("true").alias("value"))))
    long = letters.select("pk_id", F.explode(F.array(*pairs)).alias("kv")).where(F.col("kv").isNotNull()).select(
        "pk_id", "kv.feature", "kv.value").where(F.col("value").isNotNull())
    sh = shares.select("feature", "value", "category", F.round(F.col("pct") * 100).cast("bigint").alias("h"))
    return long.join(F.broadcast(sh), ["feature", "value"], "inner").groupBy("pk_id", "category").agg(
        F.sum("h").alias("hundredths")
    )


def share_vote_baseline(letters: DataFrame, shares: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Class of highest summed share, ties to the last class in ascending order."""
    scores = share_vote_scores(letters, shares)
    best = scores.groupBy("pk_id").agg(F.max(F.struct("hundredths", "category")).alias("b"))
    return letters.select("pk_id", "category").join(best, "pk_id", "left").select(
        "pk_id", "category", F.col("b.category").alias("prediction"),
        (F.coalesce(F.col("b.hundredths"), F.lit(0)) / F.lit(100.0)).alias("score"),
    )


def rule_prediction(default: str | None = "RL") -> Column:
    """First matching rule; ``default`` when none holds (None leaves it null)."""
    rule = (
        F.when(F.col("response_presence"), F.lit("RL"))
        .when(F.col("cl_sentence_presence"), F.lit("CL"))
        .when(~F.col("sec_header_presence"), F.lit("UU"))
        .when(F.col("most_freq_words_count") == 0, F.lit("UU"))
        .when(F.col("less_freq_bgs_count") == 1, F.lit("UR"))
    )
    return rule.otherwise(F.lit(default)) if default is not None else rule


def rule_baseline(letters: DataFrame) -> DataFrame:
    return letters.select("pk_id", "category", rule_prediction("RL").alias("prediction"))


def hybrid_baseline(letters: DataFrame, votes: DataFrame) -> DataFrame:
    """The rules without their default, falling back to the share vote."""
    return letters.select("pk_id", "category", rule_prediction(None).alias("rule")).join(
        votes.select("pk_id", F.col("prediction").alias("vote")), "pk_id", "left"
    ).select("pk_id", "category", F.coalesce("rule", "vote").alias("prediction"))
