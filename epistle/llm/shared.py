"""Helpers that several text operators share: stored tables, global order, in-row bindings."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.sources.store import shared_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LETTERS_UPPER, LETTERS_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_shipped: set[str] = set()  # applications whose executors have this package

# monotonically_increasing_id() holds the partition above this many bits and the row's place below.
_PLACE_BITS = 33


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and return it read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = f"{shared_root(df.sparkSession)}/epistle-text/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_order(df: DataFrame, *keys: str | Column) -> DataFrame:
    """``df`` sorted over the whole cluster, with columns ``part`` and ``place`` within the part.

    Sampled splitters deal out the rows, so that equal leading keys may span
    several parts and no key can overload a task.  Store the result before
    using the two columns: another run may choose other splitters.
    """
    at = F.monotonically_increasing_id()
    return (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn("part", F.shiftright(at, _PLACE_BITS).cast("int"))
            .withColumn("place", at.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas in ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def with_package(df: DataFrame) -> DataFrame:
    """``df``, after sending this package to the executors, whose Python functions import it."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        root = Path(__file__).resolve().parents[2]
        name = f"{tempfile.mkdtemp(prefix='epistle-')}/epistle-{uuid.uuid4().hex[:8]}"
        context.addPyFile(shutil.make_archive(name, "zip", root, "epistle"))
        _shipped.add(context.applicationId)
    return df
