"""Structured Streaming jobs that keep the corpus, its features and predictions current.

Arriving letter files are read as a stream.  Each micro-batch is validated
with the corpus rules, paired with the (static, cleaned) manifest and written
as that batch's delta: ``<table>/deltas/epoch=<batch id>``.  Writing a delta
overwrites only its own epoch folder, so a batch replayed after a restart
leaves the same files, and the stream checkpoint records which files were
consumed, so a restart neither skips nor repeats one.

The current table is the newest delta row per ``pk_id`` (latest ``modified``,
ties to the smaller path), which is exactly the winner the batch corpus build
picks - whatever order or grouping the files arrived in.  Each batch costs
work in proportion to its own rows; reading the current table is one
group-local window per letter.  ``fold`` gathers the deltas in one table when
there are many.

The paths and times of all arrivals are kept too.  The quarantine is derived
from them by the rules of the batch build, so both list the same rejects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistle.sources import corpus as cp
from epistle.sources.store import list_dirs, path_exists
from epistle.sources.tables import FILES_SCHEMA

FOLD_AFTER = 100  # deltas


def accepted_manifest(manifest: DataFrame) -> DataFrame:
    """Cleaned manifest rows of the ids whose rows agree."""
    rows = cp.clean_manifest(manifest)
    conflicting = rows.groupBy("pk_id").count().where(F.col("count") > 1).select("pk_id")
    return rows.join(conflicting, "pk_id", "left_anti")


def paired_arrivals(batch: DataFrame, accepted: DataFrame) -> DataFrame:
    """Valid arrivals paired with an accepted manifest row in the same folder."""
    parsed = cp.parse_file_paths(batch.dropDuplicates(["path", "modified"]))
    valid = parsed.where(F.col("file_pk_id").isNotNull()).select(
        F.col("file_split").alias("split"), F.col("file_pk_id").alias("pk_id"), "path", "modified",
        cp.normalize_text(F.col("text")).alias("text"))
    return accepted.join(valid, ["split", "pk_id"], "inner").select(
        "pk_id", "split", "category", "master_tree", "file_type", "text", "modified", "path")


def newest_per_letter(deltas: DataFrame) -> DataFrame:
    """The newest row per pk_id: latest modified, ties to the smaller path."""
    w = Window.partitionBy("pk_id").orderBy(F.col("modified").desc(), F.col("path").asc())
    return deltas.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


class UpsertTable:
    """A table kept as per-epoch deltas and read as the newest row of each letter, as ``newest`` picks it."""

    def __init__(self, spark: SparkSession, path: str, newest: Callable[[DataFrame], DataFrame] = newest_per_letter):
        self.spark = spark
        self.path = path.rstrip("/")
        self.newest = newest

    def write_delta(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/deltas/epoch={epoch}")

    def _epochs(self, kind: str) -> list[int]:
        """Epochs of the complete folders of ``kind``, in ascending order."""
        names = list_dirs(self.spark, f"{self.path}/{kind}")
        return sorted(int(n.split("=")[1]) for n in names if path_exists(self.spark, f"{self.path}/{kind}/{n}/_SUCCESS"))

    def _parts(self) -> tuple[list[int], list[int]]:
        """The newest folded epoch, if any, and the epochs of the deltas after it."""
        folded = self._epochs("folded")[-1:]
        return folded, [e for e in self._epochs("deltas") if not folded or e > folded[0]]

    def deltas(self) -> DataFrame:
        """All rows since the last fold, with those that it kept."""
        folded, later = self._parts()
        return self.spark.read.parquet(*[f"{self.path}/folded/epoch={e}" for e in folded],
                                       *[f"{self.path}/deltas/epoch={e}" for e in later])

    def current(self) -> DataFrame:
        return self.newest(self.deltas())

    def fold(self, after: int = FOLD_AFTER) -> None:
        """Once there are ``after`` deltas, write the current rows as one table that later reads start from.

        Call it between runs of the stream, when no batch can be replayed.
        """
        _, later = self._parts()
        if len(later) >= after:
            self.current().write.mode("overwrite").parquet(f"{self.path}/folded/epoch={later[-1]}")


def file_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", bytes_per_batch: int = 256 << 20) -> DataFrame:
    """The letter-file listing of ``folder`` read as a stream of Parquet files."""
    return (
        spark.readStream.schema(FILES_SCHEMA).option("pathGlobFilter", glob)
        .option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)
    )


def run_upsert_stream(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Consume everything available now, calling ``handle(batch, epoch)`` per micro-batch."""
    query = (
        stream.writeStream.foreachBatch(handle).outputMode(mode).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def ingest_stream(stream: DataFrame, manifest: DataFrame, corpus: UpsertTable, arrivals: UpsertTable,
                  checkpoint: str) -> None:
    """Upsert arriving files into the corpus and note the path and time of each in ``arrivals``."""
    accepted = accepted_manifest(manifest).persist()

    def handle(batch: DataFrame, epoch: int) -> None:
        corpus.write_delta(paired_arrivals(batch, accepted), epoch)
        arrivals.write_delta(batch.select("path", "modified"), epoch)

    run_upsert_stream(stream, checkpoint, handle)
    corpus.fold()


def feature_stream(stream: DataFrame, manifest: DataFrame, features: UpsertTable, checkpoint: str,
                   compute: Callable[[DataFrame], DataFrame]) -> None:
    """Recompute the features of each accepted arrival and upsert them by pk_id."""
    accepted = accepted_manifest(manifest).persist()

    def handle(batch: DataFrame, epoch: int) -> None:
        paired = paired_arrivals(batch, accepted)
        features.write_delta(compute(paired), epoch)

    run_upsert_stream(stream, checkpoint, handle)
    features.fold()
