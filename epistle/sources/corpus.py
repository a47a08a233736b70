"""Build the letter corpus from a manifest and a file listing.

The corpus has one row per letter that the manifest lists and a file
delivers::

    corpus(pk_id BIGINT, split STRING, category STRING, master_tree STRING,
           file_type STRING, text STRING)

Everything that does not fit lands in the quarantine table with a reason, so
that every source row is accounted for exactly once:

* ``conflicting_manifest`` - a pk_id whose manifest rows still disagree after
  cleaning (relabelled, or listed in both splits), and the files pairing it;
* ``missing_file``  - an accepted manifest row without a file in its folder;
* ``bad_path``      - a file whose path is not ``<split>_set/<digits>.txt``;
* ``superseded``    - a file that lost to a newer one of the same folder and id;
* ``unlisted_file`` - a winning file that no accepted manifest row lists.

The work is a handful of shuffles keyed by ``pk_id``: a distinct and a
group-by over the manifest, one window over the files per (split, pk_id) and
an equi-join; no step gathers more than one letter's files in one group.  The
texts are shuffled once, and the quarantine is found without reading them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CORPUS_COLUMNS = ["pk_id", "split", "category", "master_tree", "file_type", "text"]
QUARANTINE_COLUMNS = ["source", "pk_id", "split", "path", "modified", "reason"]

# A delivered file path: the split folder, decimal digits, ".txt" in any case.
FILE_PATH_PATTERN = r"^(train|test)_set/([0-9]+)\.[tT][xX][tT]$"


def _trim(c):
    """Without the space characters around it, no-break spaces included."""
    return F.regexp_replace(c, r"^\p{Zs}+|\p{Zs}+\z", "")


def _blank_to_null(c):
    return F.when(_trim(c) == "", F.lit(None)).otherwise(c)


def clean_manifest(manifest: DataFrame) -> DataFrame:
    """Trim and case-normalise the manifest values; blanks become null.

    ``category`` is upper-cased, ``file_type`` lower-cased, both trimmed.
    Exact repeats of the cleaned rows are kept once.
    """
    return manifest.select(
        F.col("pk_id").cast("bigint").alias("pk_id"),
        F.col("split"),
        _blank_to_null(F.upper(_trim(F.col("category")))).alias("category"),
        _blank_to_null(F.col("master_tree")).alias("master_tree"),
        _blank_to_null(F.lower(_trim(F.col("file_type")))).alias("file_type"),
    ).distinct()


def normalize_text(text):
    """Drop one leading U+FEFF and turn ``\\r\\n`` and lone ``\\r`` into ``\\n``."""
    return F.regexp_replace(F.regexp_replace(text, "^\ufeff", ""), "\r\n?", "\n")


def parse_file_paths(files: DataFrame) -> DataFrame:
    """Add ``split`` and ``pk_id`` parsed from the path (null for a bad path)."""
    ok = F.col("path").rlike(FILE_PATH_PATTERN)
    pk = F.expr(f"try_cast(regexp_extract(path, '{FILE_PATH_PATTERN}', 2) AS BIGINT)")
    valid = ok & pk.isNotNull()
    return files.select(
        "*",
        F.when(valid, F.regexp_extract("path", FILE_PATH_PATTERN, 1)).alias("file_split"),
        F.when(valid, pk).alias("file_pk_id"),
    )


def rank_files(files: DataFrame) -> DataFrame:
    """Deduplicate copies and rank each folder-and-id's files, newest first.

    Rows equal in ``path`` and ``modified`` are copies of one delivery.  Rank 1
    is the winner: latest ``modified``, ties to the smaller path.  Files with a
    bad path have no id and no rank; each is dealt out by its own path.
    """
    parsed = parse_file_paths(files.dropDuplicates(["path", "modified"]))
    bad_path = F.when(F.col("file_pk_id").isNull(), F.col("path"))
    w = Window.partitionBy("file_split", "file_pk_id", bad_path).orderBy(F.col("modified").desc(), F.col("path").asc())
    return parsed.withColumn(
        "file_rank", F.when(F.col("file_pk_id").isNotNull(), F.row_number().over(w))
    )


def newest_texts(files: DataFrame) -> DataFrame:
    """``split``, ``pk_id`` and ``text`` of the winning file of each folder and id."""
    parsed = parse_file_paths(files).where(F.col("file_pk_id").isNotNull()).select(
        F.col("file_split").alias("split"), F.col("file_pk_id").alias("pk_id"), "path", "modified", "text")
    newest = Window.partitionBy("split", "pk_id").orderBy(F.col("modified").desc(), F.col("path").asc())
    return (parsed.withColumn("file_rank", F.row_number().over(newest)).where(F.col("file_rank") == 1)
            .select("split", "pk_id", "text"))


def _split_manifest(manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaned manifest rows of ids whose rows agree, and those of the others."""
    rows = clean_manifest(manifest)
    conflicting = rows.groupBy("pk_id").count().where(F.col("count") > 1).select("pk_id")
    return rows.join(conflicting, "pk_id", "left_anti"), rows.join(conflicting, "pk_id", "left_semi")


def build_corpus(manifest: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(corpus, quarantine)`` for a manifest and a file listing.

    ``manifest`` has ``pk_id, category, master_tree, file_type, split``;
    ``files`` has ``path, modified, length, text`` (one row per delivered file).
    """
    accepted, _ = _split_manifest(manifest)
    corpus = accepted.join(newest_texts(files), ["split", "pk_id"], "inner").select(
        "pk_id", "split", "category", "master_tree", "file_type", normalize_text(F.col("text")).alias("text")
    )
    return corpus, find_rejects(manifest, files)


def find_rejects(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """The quarantine rows of a manifest and of ``files``, of which only ``path`` and ``modified`` are read."""
    accepted, rejected_rows = _split_manifest(manifest)
    ranked = rank_files(files.select("path", "modified"))
    winners = ranked.where(F.col("file_rank") == 1).select(
        F.col("file_split").alias("split"), F.col("file_pk_id").alias("pk_id"), "path", "modified"
    )

    def manifest_rows(df: DataFrame, reason: str) -> DataFrame:
        return df.select(
            F.lit("manifest").alias("source"), "pk_id", "split",
            F.lit(None).cast("string").alias("path"), F.lit(None).cast("timestamp").alias("modified"),
            F.lit(reason).alias("reason"),
        )

    missing = accepted.join(winners.select("split", "pk_id"), ["split", "pk_id"], "left_anti")

    bad_paths = ranked.where(F.col("file_pk_id").isNull()).select(
        F.lit("file").alias("source"), F.lit(None).cast("bigint").alias("pk_id"),
        F.lit(None).cast("string").alias("split"), "path", "modified", F.lit("bad_path").alias("reason"),
    )
    superseded = ranked.where(F.col("file_rank") > 1).select(
        F.lit("file").alias("source"), F.col("file_pk_id").alias("pk_id"), F.col("file_split").alias("split"),
        "path", "modified", F.lit("superseded").alias("reason"),
    )
    # Winners that pair no accepted row: a rejected id listed in that folder
    # makes them conflicting, anything else is unlisted.
    listed_rejected = rejected_rows.select("split", "pk_id").distinct().withColumn("rejected", F.lit(True))
    unpaired = (
        winners.join(accepted.select("split", "pk_id"), ["split", "pk_id"], "left_anti")
        .join(listed_rejected, ["split", "pk_id"], "left")
        .select(
            F.lit("file").alias("source"), "pk_id", "split", "path", "modified",
            F.when(F.col("rejected"), F.lit("conflicting_manifest")).otherwise(F.lit("unlisted_file")).alias("reason"),
        )
    )

    return (
        manifest_rows(rejected_rows, "conflicting_manifest")
        .unionByName(manifest_rows(missing, "missing_file"))
        .unionByName(bad_paths)
        .unionByName(superseded)
        .unionByName(unpaired)
    )


def unlabelled_letters(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """``pk_id, split, text, reason, listed`` of the winning files that are no corpus letter with a category.

    ``reason`` is ``conflicting_manifest`` for a rejected id, in whichever folder the file
    lies, ``blank_category`` for a corpus letter, else ``unlisted_file``.
    """
    accepted, rejected = _split_manifest(manifest)
    listed = clean_manifest(manifest).groupBy("pk_id").agg(F.array_sort(F.collect_set("category")).alias("listed"))
    reasons = accepted.where(F.col("category").isNull()).select("pk_id", "split", F.lit("blank_category").alias("blank"))
    conflicts = rejected.select("pk_id", F.lit("conflicting_manifest").alias("conflict")).distinct()
    labelled = accepted.where(F.col("category").isNotNull()).select("pk_id", "split")
    return (
        newest_texts(files).join(labelled, ["pk_id", "split"], "left_anti")
        .join(conflicts, "pk_id", "left").join(reasons, ["pk_id", "split"], "left").join(listed, "pk_id", "left")
        .select("pk_id", "split", normalize_text(F.col("text")).alias("text"),
                F.coalesce("conflict", "blank", F.lit("unlisted_file")).alias("reason"),
                F.coalesce("listed", F.array().cast("array<string>")).alias("listed"))
    )


def drop_long_documents(corpus: DataFrame, limit: int = 35000) -> DataFrame:
    """Keep letters with strictly fewer than ``limit`` code points."""
    return corpus.where(F.length("text") < limit)


def untrainable_classes(corpus: DataFrame) -> DataFrame:
    """Non-null categories that some test letter has and no train letter has."""
    test = corpus.where((F.col("split") == "test") & F.col("category").isNotNull()).select("category")
    train = corpus.where((F.col("split") == "train") & F.col("category").isNotNull()).select("category")
    return test.subtract(train)


def training_classes(corpus: DataFrame) -> DataFrame:
    """Distinct non-null categories of the train letters."""
    return corpus.where((F.col("split") == "train") & F.col("category").isNotNull()).select("category").distinct()


def drop_untrainable_classes(corpus: DataFrame) -> DataFrame:
    """Keep letters whose category occurs among the train letters of ``corpus``.

    The class list is a distinct over one column, bounded by the label set;
    Spark broadcasts it when small and shuffles otherwise.
    """
    return corpus.join(training_classes(corpus), "category", "left_semi").select(*corpus.columns)


def head_rows(df: DataFrame, n: int, order_by: str = "pk_id") -> DataFrame:
    """The ``n`` rows of smallest ``order_by`` (a distributed top-k)."""
    return df.orderBy(order_by).limit(n)


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Bag union of two manifests, matched by column name."""
    return train.unionByName(test)
