"""A durable store for derived tables, versioned features and fitted models.

All derived data lives under one root on a shared file system (the folder the
session names in ``spark.checkpoint.dir``, or one given explicitly), so every
stage can be re-read by a later job or after an executor loss, and long
lineages are cut by writing a table rather than by local checkpoints.

Layout under the root::

    tables/<name>/                     derived tables (corpus, quarantine, ...)
    features/<version>/<feature>/      one keyed feature per folder: (pk_id, <feature>)
    vectors/<feature_set>/split=<s>/   long-form vectors (pk_id, category, term, weight)
    models/<name>/                     fitted vectorizers and models
    derived/<name>/<version>/          results of ``materialize_once``
    runs/run_id=<id>/                  the experiment runs table
    reports/<run_id>/<experiment>/     per-run reports

A write replaces only the folder of the table it names.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session runs
    in local mode, a fresh folder is made and set as the checkpoint directory;
    on a cluster an unset value is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for derived tables")
    root = tempfile.mkdtemp(prefix="epistle-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


# Part of the name of lasting stores; raise it when a stage's stored rows change.
FORMAT = 3


def _state(spark: SparkSession, path: str) -> list:
    """What changes when the file or folder at ``path`` is replaced."""
    p, fs = _hadoop_path(spark, path)
    content = fs.getContentSummary(p)
    return [str(fs.makeQualified(p)), fs.getFileStatus(p).getModificationTime(), content.getFileCount(), content.getLength()]


class Store:
    """Derived-data store rooted at ``root``.

    ``Store.for_session(spark)`` opens a new store inside the session's shared
    folder, one per job run, so concurrent runs never overwrite each other.
    ``Store.for_inputs`` opens the lasting store of some input files.  With
    ``reuse``, a table that is already complete is read instead of written.
    """

    def __init__(self, spark: SparkSession, root: str, reuse: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reuse = reuse

    @classmethod
    def for_session(cls, spark: SparkSession, name: str | None = None) -> "Store":
        run = name or uuid.uuid4().hex[:12]
        return cls(spark, f"{shared_root(spark)}/epistle/{run}")

    @classmethod
    def for_inputs(cls, spark: SparkSession, paths: list[str], *purpose: str, reuse: bool = False) -> "Store":
        """The store of what ``purpose`` derives from the files at ``paths``, the same in every run.

        Changed files lead to another store, so no old copy answers for them.
        """
        key = json.dumps([FORMAT, purpose, [_state(spark, path) for path in paths]])
        return cls(spark, f"{shared_root(spark)}/epistle/kept-{hashlib.sha256(key.encode()).hexdigest()[:16]}", reuse)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *[p.strip("/") for p in parts]])

    # -- tables -------------------------------------------------------------
    def write_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                    mode: str = "overwrite") -> DataFrame:
        """Write ``df`` as table ``name`` (replacing it) and return it read back."""
        if self.reuse and self.has_table(name):
            return self.read_table(name, columns=df.columns)
        path = self.path("tables", name)
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.read_table(name, columns=df.columns)

    def read_table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path("tables", name))
        return df.select(*columns) if columns else df

    def has_table(self, name: str) -> bool:
        return path_exists(self.spark, self.path("tables", name, "_SUCCESS"))

    # -- keyed features -----------------------------------------------------
    def write_feature(self, df: DataFrame, feature: str, version: str, key: str = "pk_id") -> None:
        """Store one feature ``(key, feature)`` under ``version``, replacing it."""
        if self.reuse and path_exists(self.spark, self.path("features", version, feature, "_SUCCESS")):
            return
        (df.select(key, feature)
           .repartition(key)
           .write.mode("overwrite")
           .parquet(self.path("features", version, feature)))

    def write_features(self, df: DataFrame, features: list[str], version: str, key: str = "pk_id") -> None:
        """Store each column of ``features`` as its own keyed feature table.

        ``df`` is read once per feature, so pass a stored or persisted frame.
        """
        for feature in features:
            self.write_feature(df, feature, version, key)

    def read_feature(self, feature: str, version: str) -> DataFrame:
        return self.spark.read.parquet(self.path("features", version, feature))

    def attach_features(self, df: DataFrame, requests: Mapping[str, str], key: str = "pk_id") -> DataFrame:
        """Left-join each requested ``{feature: version}`` onto ``df`` by ``key``.

        Stored rows whose key is not in ``df`` add nothing; a letter missing
        from a version gets null.
        """
        out = df
        for feature, version in requests.items():
            out = out.join(self.read_feature(feature, version).select(key, feature), key, "left")
        return out

    # -- long-form vectors --------------------------------------------------
    def write_vectors(self, df: DataFrame, feature_set: str) -> DataFrame:
        """Store the vectors as they are dealt out, each letter in one task."""
        df.write.mode("overwrite").partitionBy("split").parquet(self.path("vectors", feature_set))
        return self.read_vectors(feature_set)

    def has_vectors(self, feature_set: str) -> bool:
        return path_exists(self.spark, self.path("vectors", feature_set, "_SUCCESS"))

    def read_vectors(self, feature_set: str, split: str | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path("vectors", feature_set))
        return df.where(F.col("split") == split) if split else df

    # -- materialize once ---------------------------------------------------
    def materialize_once(self, name: str, version: str, build: Callable[[], DataFrame]) -> tuple[DataFrame, bool]:
        """Return the stored ``name``/``version`` if complete, else build and store it.

        A copy is complete only when its ``_SUCCESS`` marker exists, so a
        partly written copy is rebuilt.  Returns ``(frame, was_stored)``.
        """
        path = self.path("derived", name, version)
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.parquet(path), True
        build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path), False

    # -- CSV export ---------------------------------------------------------
    def export_csv(self, df: DataFrame, name: str) -> str:
        path = self.path("exports", name)
        df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
        return path

