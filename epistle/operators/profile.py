"""Corpus statistics: class shares, histograms, densities and flag rates.

Every operator is a partial + final aggregate.  Percentages are rounded to two
decimals with halves to even.  Shares within a group are computed by joining a
group total, never by collecting rows; per-group windows only run over the
aggregated result, whose size is bounded by (values x classes).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistle.functions.text import round_half_even

DESCRIBED_COLUMNS = ("split", "category", "master_tree", "file_type")


def describe_corpus(df: DataFrame, columns: Sequence[str] = DESCRIBED_COLUMNS) -> DataFrame:
    """Filled, distinct, most common value and its count per string column.

    Unpivots to ``(column_name, value)`` and counts per value: one shuffle keyed
    by (column, value) with map-side combining, then a per-column top-1 over
    the distinct values.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("kv")).select("kv.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    per_col = counts.groupBy("column_name").agg(
        F.sum("count").alias("n_filled"),
        F.count("*").alias("n_distinct"),
    )
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "column_name", F.col("value").alias("top"), F.col("count").alias("top_n")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(per_col, "column_name", "left").join(top, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("n_filled", F.lit(0)).cast("bigint").alias("n_filled"),
            F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
            "top",
            F.coalesce("top_n", F.lit(0)).cast("bigint").alias("top_n"),
        )
    )


def class_distribution(df: DataFrame) -> DataFrame:
    """Letters per non-null class and their rounded percentage."""
    counts = df.where(F.col("category").isNotNull()).groupBy("category").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        "category", F.col("n").cast("bigint").alias("n"),
        round_half_even(F.col("n") * F.lit(100.0) / total).alias("pct"),
    )


def _histogram(values: DataFrame, group_cols: list[str], feature: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``feature`` per group over the group's own range.

    Bins are 1..bins; the maximum falls in the last bin; a constant group gets
    one bin [lo, hi] with null density.  Empty bins are included.
    """
    x = F.col(feature).cast("double")
    stats = values.where(x.isNotNull()).groupBy(*group_cols).agg(
        F.min(x).alias("lo"), F.max(x).alias("hi"), F.count("*").alias("n_all")
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    near_bin = F.floor((x - F.col("lo")) / width).cast("int") + 1
    # The division may round across an edge: the bin's own bounds decide.
    raw_bin = (near_bin + (x >= F.col("lo") + near_bin * width).cast("int")
               - (x < F.col("lo") + (near_bin - 1) * width).cast("int"))
    # One row per group: small, so it is broadcast to the letter rows.
    binned = values.where(x.isNotNull()).join(F.broadcast(stats), group_cols, "inner").select(
        *group_cols,
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).alias("bin"),
    )
    counts = binned.groupBy(*group_cols, "bin").agg(F.count("*").alias("n"))
    # One row per group and bin: the bin grid is generated per group from its stats.
    grid = stats.select(
        *group_cols, "lo", "hi", "n_all",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return grid.join(counts, [*group_cols, "bin"], "left").select(
        *group_cols,
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("hi") == F.col("lo"), F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("n"), F.lit(0)) / (F.col("n_all") * w)).alias("density"),
    )


def feature_histogram(df: DataFrame, feature: str = "letter_length", bins: int = 100) -> DataFrame:
    """Equal-width density histogram of one feature over all rows."""
    out = _histogram(df.select(F.lit(1).alias("_g"), feature), ["_g"], feature, bins)
    return out.drop("_g")


def class_histograms(df: DataFrame, features: Sequence[str] = ("word_count", "word_density", "letter_length"),
                     bins: int = 100) -> DataFrame:
    """Per-class histograms of several features, each over the class's own range."""
    long = df.where(F.col("category").isNotNull()).select(
        "category", F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
        ])).alias("kv")
    ).select("category", "kv.feature", "kv.value")
    return _histogram(long, ["category", "feature"], "value", bins).select(
        "category", "feature", "bin", "lower", "upper", "n", "density"
    )


def feature_density(df: DataFrame, feature: str = "letter_length", points: int = 100,
                    by: str | None = "category") -> DataFrame:
    """Gaussian kernel density curve per scope ('*' and each class).

    Bandwidth ``h = s * n^(-1/5)`` with the sample deviation ``s``; the grid
    runs from ``min - 3h`` to ``max + 3h`` in ``points`` steps.  The sum over
    letters is a partial aggregate per (scope, point) over the distinct values
    of each scope, each meeting the ``points`` grid positions of its scope, so
    work is (distinct values) x points with no pairing of letters.
    """
    x = F.col(feature).cast("double")
    scopes = df.select(F.lit("*").alias("scope"), x.alias("x"))
    if by:
        scopes = scopes.unionByName(df.where(F.col(by).isNotNull()).select(F.col(by).alias("scope"), x.alias("x")))
    scopes = scopes.where(F.col("x").isNotNull())
    stats = scopes.groupBy("scope").agg(
        F.count("*").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.where((F.col("n") >= 2) & (F.col("h") > 0))
    step = (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(float(points - 1))
    grid = stats.select(
        "scope", "n", "h",
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
        F.col("lo"), step.alias("step"),
    ).select("scope", "n", "h", "point", (F.col("lo") - 3 * F.col("h") + (F.col("point") - 1) * F.col("step")).alias("gx"))
    kernel = F.col("w") * F.exp(-F.pow(F.col("gx") - F.col("x"), 2) / (2 * F.pow(F.col("h"), 2)))
    # Letters of equal value share one kernel term, so the curve is summed over
    # distinct (scope, value) pairs weighted by their counts.  The grid has
    # (classes + 1) x points rows, so it is broadcast and the all-letters scope
    # never gathers in one shuffle partition.
    values = scopes.groupBy("scope", "x").agg(F.count("*").cast("double").alias("w"))
    summed = values.join(F.broadcast(grid), "scope", "inner").groupBy("scope", "point", "gx", "n", "h").agg(F.sum(kernel).alias("k"))
    return summed.select(
        "scope", F.col("point").cast("int").alias("point"), F.col("gx").alias("x"),
        (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def length_tail_report(df: DataFrame, limits: Iterable[int] = (35000, 40000), feature: str = "letter_length") -> DataFrame:
    """Share of letters strictly longer than each limit, and their classes."""
    spark = df.sparkSession
    lim = spark.createDataFrame([(int(v),) for v in limits], "limit_chars bigint")
    n_all = df.count()
    # Each letter meets the few limits it exceeds; the limits list is a parameter.
    over = df.select(feature, "category").join(F.broadcast(lim), F.col(feature) > F.col("limit_chars"), "inner")
    agg = over.groupBy("limit_chars").agg(
        F.count("*").alias("n_over"), F.sort_array(F.collect_set("category")).alias("classes")
    )
    return lim.join(agg, "limit_chars", "left").select(
        "limit_chars",
        F.coalesce("n_over", F.lit(0)).cast("bigint").alias("n_over"),
        round_half_even(F.coalesce("n_over", F.lit(0)) * F.lit(100.0) / F.lit(float(max(n_all, 1)))).alias("pct"),
        F.coalesce(F.col("classes"), F.array().cast("array<string>")).alias("classes"),
    )


def class_share_by_feature(df: DataFrame, features: Sequence[str], classes: Sequence[str] | None = None) -> DataFrame:
    """Per feature value, letters per class and each class's rounded share.

    Every class of ``classes`` (default: the classes of ``df``) gets a row for
    every value, zero-filled.  Values are compared as text; nulls form no group.
    The class list is bounded by the label set and is expanded per value.
    """
    long = df.select("category", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lower(F.col(f).cast("string")).alias("value")) for f in features
    ])).alias("kv")).select("category", "kv.feature", "kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value", "category").agg(F.count("*").alias("n"))
    values = counts.groupBy("feature", "value").agg(F.sum("n").alias("n_value"))
    if classes is None:
        classes = [r.category for r in df.where(F.col("category").isNotNull()).select("category").distinct().collect()]
    grid = values.select("feature", "value", "n_value",
                         F.explode(F.array(*[F.lit(c) for c in sorted(classes)])).alias("category"))
    return grid.join(counts, ["feature", "value", "category"], "left").select(
        "feature", "value", "category",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        round_half_even(F.coalesce("n", F.lit(0)) * F.lit(100.0) / F.col("n_value")).alias("pct"),
    )


def value_counts_by_class(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Letters per (feature, class, integer value) that occur together."""
    long = df.where(F.col("category").isNotNull()).select("category", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("bigint").alias("value")) for f in features
    ])).alias("kv")).select("category", "kv.feature", "kv.value").where(F.col("value").isNotNull())
    return long.groupBy("feature", "category", "value").agg(F.count("*").cast("bigint").alias("n"))


def repeated_enumerations_by_class(df: DataFrame) -> DataFrame:
    """Letters with a repeated item number per class that enumerates at all."""
    per = df.where(F.col("category").isNotNull() & F.col("enumeration_presence")).groupBy("category").agg(
        F.count_if(F.col("enumeration_repeated")).cast("bigint").alias("n_repeated")
    )
    total = F.sum("n_repeated").over(Window.partitionBy())
    return per.select(
        "category", "n_repeated",
        F.when(total == 0, F.lit(None).cast("double"))
        .otherwise(round_half_even(F.col("n_repeated") * F.lit(100.0) / total)).alias("pct"),
    )


def flag_rate_by_class(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Within each class, letters per flag value and their fraction."""
    long = df.where(F.col("category").isNotNull()).select("category", F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f).cast("boolean").alias("value")) for f in flags
    ])).alias("kv")).select("category", "kv.flag", "kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("flag", "category", "value").agg(F.count("*").alias("n"))
    class_size = df.where(F.col("category").isNotNull()).groupBy("category").agg(F.count("*").alias("n_class"))
    return counts.join(class_size, "category", "inner").select(
        "flag", "category", "value", F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.col("n_class")).alias("fraction"),
    )


def flag_support(df: DataFrame, flags: Sequence[str], category: str = "ACAK") -> DataFrame:
    """Corpus-wide true count of each flag next to one class's size."""
    row = df.agg(
        *[F.count_if(F.col(f)).cast("bigint").alias(f) for f in flags],
        F.count_if(F.col("category") == category).cast("bigint").alias("_class_size"),
    )
    return row.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("n_true")) for f in flags])).alias("kv"),
        F.col("_class_size").alias("class_size"),
    ).select("kv.flag", "kv.n_true", "class_size")


def feature_completeness(corpus: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Per stored feature, corpus letters with a non-null stored value."""
    ids = corpus.select("pk_id")
    n_letters = ids.count()
    parts = []
    for name, table in stored.items():
        counted = ids.join(table.select("pk_id", F.col(name).alias("v")), "pk_id", "inner").agg(
            F.count("v").alias("n_values")
        ).select(F.lit(name).alias("feature"), "n_values")
        parts.append(counted)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "feature", F.col("n_values").cast("bigint").alias("n_values"),
        F.lit(n_letters).cast("bigint").alias("n_letters"),
        (F.col("n_values") == F.lit(n_letters)).alias("complete"),
    )
