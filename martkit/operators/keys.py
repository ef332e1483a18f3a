"""Surrogate keys and unknown members.

Keys are dense and deterministic.  Instead of a global window, which runs in a
single task, rows are range-partitioned on the ordering column, numbered inside
each partition, and shifted by the row counts of the partitions before them.
Only the per-partition counts (one row per partition) are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import new_run_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _number_rows(df: DataFrame, key: str) -> DataFrame:
    ids = df.withColumn("_id", F.monotonically_increasing_id())
    return _shift_positions(ids.withColumn("_part", F.shiftright("_id", _POS_BITS))
                               .withColumn("_pos", F.col("_id").bitwiseAND((1 << _POS_BITS) - 1))
                               .drop("_id"), key)


def _shift_positions(ids: DataFrame, key: str) -> DataFrame:
    """``key`` = the row's position ``_pos`` in its part ``_part``, after all parts before it."""
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ids.join(F.broadcast(offsets), "_part")
               .withColumn(key, (F.col("_off") + F.col("_pos") + 1).cast("long"))
               .drop("_part", "_pos", "_off"))


def dense_keys(df: DataFrame, order_col: str, key: str, partitions: int | None = None) -> DataFrame:
    """Add ``key`` = rank of ``order_col`` in ascending binary order, from 1.

    ``df`` must hold each ``order_col`` value once (a dimension's natural key).
    Range boundaries come from a sample of the data, so the ranged rows are
    persisted: the row numbering and the per-partition counts then read the very
    same partitions instead of two exchanges that could sample differently.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(order_col).asc_nulls_first()) \
               .sortWithinPartitions(F.col(order_col).asc_nulls_first()) \
               .persist(StorageLevel.MEMORY_AND_DISK)
    return _number_rows(ranged, key)


def sequential_ids(df: DataFrame, key: str) -> DataFrame:
    """Add ``key`` = distinct integers 1..N over the N rows, without a shuffle of
    the rows themselves; which row gets which number is not specified.

    The rows are written once below the shared run folder and numbered by file and
    position as they are read back.  Nothing is cached on executors, and a row keeps
    its number when an executor is lost and its partitions are computed again.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, "numbered")
    df.write.parquet(path)
    rows = spark.read.schema(df.schema).parquet(path)
    return _shift_positions(rows.select("*", F.col("_metadata.file_path").alias("_part"),
                                        F.col("_metadata.row_index").alias("_pos")), key)


def add_unknown_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append the unknown member: one row whose columns take ``values`` (NULL when
    absent), typed like the dimension's columns."""
    spark = dim.sparkSession
    row = spark.range(1).select(*[
        (F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields
    ])
    return dim.unionByName(row)


def first_line_per_key(df: DataFrame, key: Column, columns: list[str], key_name: str) -> DataFrame:
    """One row per ``key``: among the key's lines, the one that sorts first comparing
    ``columns`` left to right in binary order, NULL first.  Map-side combinable."""
    best = F.min(F.struct(*[F.col(c) for c in columns])).alias("_best")
    return df.groupBy(key.alias(key_name)).agg(best) \
             .select(key_name, *[F.col(f"_best.{c}").alias(c) for c in columns if c != key_name])


def assign_surrogate_keys(df: DataFrame, order_by: str, name: str) -> DataFrame:
    """Dense integer keys from 1 in binary order of a unique natural key column."""
    return dense_keys(df, order_by, name)
