"""Evaluation: accuracy, recall, the per-class report and seeded hold-out splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: the fraction of rows whose prediction equals the category."""
    return predictions.agg(F.avg((F.col("category") == F.col("prediction")).cast("double")).alias("accuracy"))


def recall_by_class(predictions: DataFrame, classes: list[str]) -> DataFrame:
    """Recall per class of ``classes``; null when the class has no true row."""
    spark = predictions.sparkSession
    names = spark.createDataFrame([(c,) for c in classes], "category string")
    per = predictions.groupBy("category").agg(
        (F.count_if(F.col("category") == F.col("prediction")) / F.count("*")).alias("recall")
    )
    return names.join(per, "category", "left").select("category", F.col("recall").cast("double"))


def check_recall_classes(predictions: DataFrame, classes: list[str]) -> None:
    """Fail unless the classes seen on test (true or predicted) are exactly ``classes``."""
    seen = {r[0] for r in predictions.select(F.explode(F.array("category", "prediction"))).distinct().collect()}
    if seen != set(classes):
        raise ValueError(f"classes scored {sorted(seen)} differ from the label classes {sorted(classes)}")


def classification_report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy and averages.

    One group-by over (category, prediction) gives the confusion counts; the
    margins come from two small group-bys over that result.
    """
    pairs = predictions.groupBy("category", "prediction").agg(F.count("*").alias("n"))
    true_n = pairs.groupBy(F.col("category").alias("label")).agg(F.sum("n").alias("support"))
    pred_n = pairs.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    correct = pairs.where(F.col("category") == F.col("prediction")).select(F.col("category").alias("label"), F.col("n").alias("correct"))
    per = (
        true_n.join(pred_n, "label", "full").join(correct, "label", "left")
        .select(
            "label",
            F.coalesce("support", F.lit(0)).alias("support"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
            F.coalesce("correct", F.lit(0)).alias("correct"),
        )
    )
    p = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(F.lit(0.0))
    rows = per.select("label", p.alias("precision"), r.alias("recall"), "support", "correct")
    rows = rows.select(
        "label", "precision", "recall",
        F.when(F.col("precision") + F.col("recall") > 0,
               2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0)).alias("f1"),
        F.col("support").cast("bigint").alias("support"), "correct",
    ).persist()
    totals = rows.agg(
        F.sum("support").alias("n"), F.sum("correct").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    )
    def row(label, p, r, f):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        F.col("n").cast("bigint").alias("support"))

    summary = totals.select(F.explode(F.array(
        row("accuracy", F.lit(None), F.lit(None), F.col("correct") / F.col("n")),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf")),
    )).alias("r")).select("r.*")
    return rows.select("label", "precision", "recall", "f1", "support").unionByName(summary)


def error_cube(predictions: DataFrame, dimensions: list[str], within: str) -> DataFrame:
    """Letters, errors and the commonest wrong prediction for every subset of ``dimensions``, within each ``within``.

    ``grouped_by`` names the columns of the subset; the others are null.  Letters are
    first counted by all dimensions and the prediction, so the subtotals read counts.
    """
    wrong = F.count_if(F.col("category") != F.col("prediction"))
    counts = predictions.groupBy(within, *dimensions, "prediction").agg(F.count("*").alias("n"), wrong.alias("wrong"))
    subsets = [[d for i, d in enumerate(dimensions) if bits >> i & 1] for bits in range(1 << len(dimensions))]
    levels = F.explode(F.array(*[F.struct(
        F.lit(",".join(subset)).alias("grouped_by"),
        *[(F.col(d) if d in subset else F.lit(None).cast("string")).alias(d) for d in dimensions]) for subset in subsets])).alias("level")
    keys = [within, "grouped_by", *dimensions]
    totals = counts.select(within, "prediction", "n", "wrong", levels).select(within, "level.*", "prediction", "n", "wrong").groupBy(*keys, "prediction").agg(
        F.sum("n").alias("n"), F.sum("wrong").alias("wrong"))
    mistake = F.min(F.when(F.col("wrong") > 0, F.struct((-F.col("wrong")).alias("minus"), "prediction")))
    return totals.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("wrong").alias("errors"), mistake["prediction"].alias("main_mistake")).select(
        *keys, "n", "errors", (F.col("errors") / F.col("n")).alias("error_rate"), "main_mistake")


def r_squared(actual: Column, predicted: Column) -> Column:
    """An aggregate: 1 - squared errors / squared deviations from the mean of ``actual``.

    Without deviations it is 1 if all predictions are right and 0 otherwise; fewer than two rows give null.
    """
    errors, spread = F.sum((actual - predicted) ** 2), F.sum(actual * actual) - F.sum(actual) ** 2 / F.count(actual)
    constant = F.min(actual) == F.max(actual)
    score = F.when(constant, (errors == 0).cast("double")).otherwise(1 - errors / F.when(~constant, spread))
    return F.when(F.count(actual) > 1, score)


def holdout_hash(seed_col, pk_col):
    """First 8 hex digits of md5('<seed>:<pk_id>') as an unsigned integer."""
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), pk_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def holdout_splits(letters: DataFrame, repeats: int = 5, holdout_pct: int = 20) -> DataFrame:
    """``(seed, pk_id, role, rank)``: seeded, reproducible fit/holdout roles.

    A letter is 'holdout' when its hash mod 100 is below ``holdout_pct``.  Rank
    orders each (seed, role) by hash then pk_id.  It comes from one global
    range-partitioned index minus each group's first index, so no (seed, role)
    group - 80% of all letters for 'fit' - has to sit in one task.
    """
    from epistle.operators.vectors import ordered_index

    seeds = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("seed")
    expanded = letters.select("pk_id", seeds).select(
        F.col("seed").cast("int").alias("seed"), "pk_id", holdout_hash(F.col("seed"), F.col("pk_id")).alias("h")
    )
    role = F.when(F.col("h") % 100 < holdout_pct, F.lit("holdout")).otherwise(F.lit("fit"))
    indexed = ordered_index(expanded.withColumn("role", role), ["seed", "role", "h", "pk_id"], "_i")
    first = indexed.groupBy("seed", "role").agg(F.min("_i").alias("_first"))
    return indexed.join(F.broadcast(first), ["seed", "role"], "inner").select(
        "seed", "pk_id", "role", (F.col("_i") - F.col("_first") + 1).cast("bigint").alias("rank")
    )
