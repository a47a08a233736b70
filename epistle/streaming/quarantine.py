"""The list of rejected manifest rows and files, kept current while files arrive.

Whether a row is rejected depends on the manifest rows and files of one letter
alone.  A stateful stream therefore remembers the path and time of every file
of a letter, and each batch writes the letter's rejects anew.  The newest row of
a letter replaces the older ones, so a rejection that no longer holds is gone:
a missing file that came, or a file that was the newest until a newer one.
Only letters with new files cost work.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from epistle.sources import corpus as cp
from epistle.sources.store import path_exists
from epistle.streaming.letters import UpsertTable, run_upsert_stream

_FILES = "paths array<string>, times array<bigint>"  # of one letter, in any order; times in microseconds
_BEFORE = -1  # the epoch that holds what the manifest alone says


def newest_epoch(deltas: DataFrame) -> DataFrame:
    """The row of the last epoch for each letter."""
    return deltas.groupBy("letter").agg(F.max_by(F.struct("rejects", "epoch"), "epoch").alias("row")).select("letter", "row.*")


def _letter(split: Column, pk_id: Column) -> Column:
    return F.concat(F.lit("letter "), split, F.lit(" "), pk_id.cast("string"))


def manifest_states(manifest: DataFrame) -> DataFrame:
    """Per letter and folder its ``listed`` rows, and whether the rows of its id are ``conflicting``."""
    rows = cp.clean_manifest(manifest)
    conflicts = rows.groupBy("pk_id").agg((F.count("*") > 1).alias("conflicting"))
    return rows.groupBy("split", "pk_id").agg(F.count("*").cast("int").alias("listed")).join(conflicts, "pk_id").withColumn(
        "letter", _letter(F.col("split"), F.col("pk_id")))


def _rejects(files: Column) -> Column:
    """The rejects of one letter; ``files`` are (``path``, ``modified``), the newest first.

    Expects ``split`` and ``pk_id`` (null for a bad path), ``listed`` and ``conflicting``.
    """
    def row(source: str, path: Column, modified: Column, reason: Column) -> Column:
        return F.struct(F.lit(source).alias("source"), F.col("pk_id").alias("pk_id"), F.col("split").alias("split"),
                        path.cast("string").alias("path"), modified.cast("timestamp").alias("modified"), reason.alias("reason"))

    from_manifest = lambda reason: row("manifest", F.lit(None), F.lit(None), F.lit(reason))
    conflicting, listed = F.coalesce("conflicting", F.lit(False)), F.coalesce("listed", F.lit(0))
    wins = F.when(conflicting, "conflicting_manifest").when(listed == 0, "unlisted_file")  # null: the file is in the corpus
    of_files = F.transform(files, lambda f, i: row("file", f["path"], f["modified"], F.when(F.col("pk_id").isNull(), "bad_path").when(
        i > 0, "superseded").otherwise(wins)))
    of_manifest = F.when(conflicting, F.array_repeat(from_manifest("conflicting_manifest"), listed)).when(
        (listed > 0) & (F.size(files) == 0), F.array(from_manifest("missing_file"))).otherwise(F.array().cast(
            "array<struct<source:string,pk_id:bigint,split:string,path:string,modified:timestamp,reason:string>>"))
    return F.concat(of_manifest, F.filter(of_files, lambda r: r["reason"].isNotNull()))


def quarantine_stream(stream: DataFrame, manifest: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Take in all files that have arrived in ``stream`` and return the current rejects, as ``find_rejects`` lists them.

    The table lies at ``path``.  A later call with the same ``path`` and
    ``checkpoint`` goes on where this one stopped.
    """
    table = UpsertTable(stream.sparkSession, path, newest_epoch)
    listed = manifest_states(manifest).persist()
    if not path_exists(stream.sparkSession, f"{table.path}/deltas/epoch={_BEFORE}/_SUCCESS"):
        none = F.array().cast("array<struct<path:string,modified:timestamp>>")
        table.write_delta(listed.select("letter", _rejects(none).alias("rejects"), F.lit(_BEFORE).alias("epoch")), _BEFORE)

    parsed = cp.parse_file_paths(stream.select("path", "modified"))
    letter = F.coalesce(_letter(F.col("file_split"), F.col("file_pk_id")), F.concat(F.lit("path "), "path"))

    def remember(key: tuple, arrivals: Iterator, state) -> Iterator:
        """Add the arrivals of one letter to its files; copies of one delivery count once."""
        import pandas as pd

        files = set(zip(*state.get, strict=True)) if state.exists else set()
        for part in arrivals:
            files |= set(zip(part["path"].tolist(), part["at"].tolist(), strict=True))
        paths, times = (list(c) for c in zip(*sorted(files), strict=True))
        state.update((paths, times))
        yield pd.DataFrame({"letter": [key[0]], "paths": [paths], "times": [times]})

    files = parsed.select(letter.alias("letter"), "path", F.unix_micros("modified").alias("at")).groupBy("letter").applyInPandasWithState(
        remember, f"letter string, {_FILES}", _FILES, "update", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, epoch: int) -> None:
        pairs = F.transform(F.arrays_zip("times", "paths"), lambda f: F.struct((-f["times"]).alias("before"), f["paths"].alias("path")))
        newest = F.transform(F.array_sort(pairs), lambda f: F.struct(f["path"].alias("path"), F.timestamp_micros(-f["before"]).alias("modified")))
        rows = cp.parse_file_paths(batch.select("letter", newest.alias("files"), F.get("paths", F.lit(0)).alias("path"))).select(
            "letter", "files", F.col("file_split").alias("split"), F.col("file_pk_id").alias("pk_id"))
        rows = rows.join(listed.select("letter", "listed", "conflicting"), "letter", "left")
        table.write_delta(rows.select("letter", _rejects(F.col("files")).alias("rejects"), F.lit(epoch).alias("epoch")), epoch)

    run_upsert_stream(files, checkpoint, handle, "update")
    table.fold()
    listed.unpersist()
    return table.current().select(F.explode("rejects").alias("reject")).select("reject.*")
