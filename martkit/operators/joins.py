"""Joins to dimension-like tables, broadcast only behind a proven size bound."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest size of a lookup table that is broadcast: rows, and bytes of its values as text.
BROADCAST_MAX_ROWS, BROADCAST_MAX_BYTES = 200_000, 64 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Persist ``df``, measure it, and mark it for broadcast only if it has at most
    ``max_rows`` rows and BROADCAST_MAX_BYTES bytes.  Beyond the bound the join stays a shuffle join, which
    adaptive execution can still split when one key is hot.

    The count materialises the persisted rows, so the join that follows reads
    them instead of computing the table again.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    values = F.concat_ws("", *(F.col(c).cast("string") for c in df.columns))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(F.octet_length(values))).first()
    if rows <= max_rows and (size or 0) <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    return df


def prepare_lookup(table: DataFrame, right_on: str, key: str,
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A lookup table reduced to (``_lk``, ``_lv``) and broadcast when bounded."""
    return bounded_broadcast(table.select(F.col(right_on).alias("_lk"), F.col(key).alias("_lv")),
                             max_rows)


def apply_lookup(df: DataFrame, prepared: DataFrame, left_on: str, key: str,
                 default: int = -1) -> DataFrame:
    """Left join to a prepared lookup; ``key`` is ``default`` where nothing matches."""
    joined = df.join(prepared, df[left_on] == prepared["_lk"], "left")
    return joined.withColumn(key, F.coalesce(F.col("_lv"), F.lit(default)).cast("long")) \
                 .drop("_lk", "_lv")


def lookup_key(df: DataFrame, table: DataFrame, left_on: str, right_on: str, key: str,
               default: int = -1, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join ``df`` to a lookup ``table`` unique on ``right_on`` and add its
    ``key``, ``default`` when there is no match.  No row of ``df`` is lost or
    repeated, because the table has one row per ``right_on`` value."""
    return apply_lookup(df, prepare_lookup(table, right_on, key, max_rows), left_on, key, default)
