"""Readers for the delivered inputs, always with an explicit schema.

Two delivery shapes are supported:

* columnar tables (``letter_manifest``, ``letter_files``, ``experiment_grid``
  as Parquet), read by ``read_table``;
* the raw delivery: headed manifest CSVs and a folder tree of text files
  ``<split>_set/<pk_id>.txt``, read by ``scan_manifest_csv`` and
  ``scan_text_files`` into the same shapes.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epistle.sources.store import shared_root

MANIFEST_SCHEMA = T.StructType([
    T.StructField("pk_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("master_tree", T.StringType()),
    T.StructField("file_type", T.StringType()),
    T.StructField("split", T.StringType()),
])

# The columns of one manifest CSV (the split comes from which file it is).
MANIFEST_CSV_SCHEMA = T.StructType([f for f in MANIFEST_SCHEMA.fields if f.name != "split"])

FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("text", T.StringType()),
])

GRID_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("params", T.StringType()),
])

SCHEMAS = {
    "letter_manifest": MANIFEST_SCHEMA,
    "letter_files": FILES_SCHEMA,
    "experiment_grid": GRID_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "letter_manifest")


def read_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "letter_files")


def read_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "experiment_grid")


def scan_manifest_csv(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read one headed manifest CSV and tag its rows with ``split``.

    Quoted values keep their commas, doubled quotes and line breaks; ``""`` is an
    empty value and nothing at all is null.
    """
    # The parser puts the null mark where nothing stands; as "", it would also match empty values.
    return (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", "\x00")
        .schema(MANIFEST_CSV_SCHEMA).csv(path)
        .withColumn("split", F.lit(split))
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` under ``root``, ``modified`` and ``length`` of every file in the folder tree.

    Each folder is listed by a task, level by level, so the driver sees no file.
    Empty files and names that start with a dot or underscore count, too, which
    Spark's own file sources leave out.
    """
    shared_root(spark)  # names the folder that checkpoints go to
    base = _plain(root)

    def look(batches):
        import pyarrow as pa
        from pyarrow import fs

        for batch in batches:
            for folder in batch.column("path").to_pylist():
                store, at = fs.FileSystem.from_uri(f"{base}/{folder}".rstrip("/"))
                found = store.get_file_info(fs.FileSelector(at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{f.base_name}".lstrip("/") for f in found], pa.string()),
                     pa.array([f.mtime_ns // 1000 for f in found], pa.int64()).cast(pa.timestamp("us", "UTC")),
                     pa.array([f.size for f in found], pa.int64()),
                     pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_())],
                    ["path", "modified", "length", "is_folder"])

    folders, files = spark.createDataFrame([("",)], "path string"), []
    while not folders.isEmpty():
        level = folders.repartition("path").mapInArrow(look, "path string, modified timestamp, length bigint, is_folder boolean").checkpoint()
        files.append(level.where(~F.col("is_folder")).drop("is_folder"))
        folders = level.where("is_folder").select("path")
    return reduce(DataFrame.unionByName, files)


def scan_text_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``, as ``list_files`` finds them, with its whole ``text``.

    Files are dealt out over the tasks that read them.  The text is decoded as
    UTF-8; malformed bytes become U+FFFD.  Store the result where several steps
    read it.
    """
    base = _plain(root)

    def read(batches):
        import pyarrow as pa
        from pyarrow import fs

        store, top = fs.FileSystem.from_uri(base)

        def text(path: str) -> str:
            with store.open_input_stream(f"{top}/{path}", compression=None) as file:
                return file.read().decode("utf-8", "replace")

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                yield part.append_column("text", pa.array([text(p) for p in part.column("path").to_pylist()], pa.string()))

    return list_files(spark, root).repartition("path").mapInArrow(read, FILES_SCHEMA)


def _plain(root: str) -> str:
    """``root`` as pyarrow names it: Spark also writes local folders as ``file:/folder``."""
    return re.sub("^file:/+", "/", root.rstrip("/"))
