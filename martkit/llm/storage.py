"""Intermediate results and files in the folder that all executors share."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the
    steps before, and several readers share one computation.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, label: str) -> str:
    """A fresh shared folder as a URI that executors can open with :func:`file_system`."""
    path = new_run_dir(spark, label)
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system (local, HDFS, S3 or GCS) and the path within it that ``uri`` names."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def decided(docs: DataFrame, decisions: DataFrame, key: str) -> DataFrame:
    """``docs`` with the columns of ``decisions`` (one row per key), NULL where there is none.

    A NULL key meets the decision for NULL, and rows that repeat a key share one decision.
    Columns of ``docs`` are kept as they are, so ``decisions`` must use other names.
    """
    right = decisions.withColumnRenamed(key, "_decided_key")
    return docs.join(right, F.col(key).eqNullSafe(F.col("_decided_key")), "left").drop("_decided_key")
