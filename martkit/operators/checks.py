"""Generic load checks.  Each returns summary rows with an ``ok`` flag; the caller
decides whether a failed check stops the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_key_summary(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Rows, NULL keys, key values held by several rows and the surplus rows.

    One aggregate by key (map-side combined, so a hot key is cheap) and one
    global aggregate over the per-key counts.
    """
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                    F.max(any_null.cast("int")).alias("_null"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count_if((F.col("_null") == 0) & (F.col("_n") > 1)).alias("duplicated_values"),
        F.coalesce(F.sum(F.when((F.col("_null") == 0) & (F.col("_n") > 1), F.col("_n") - 1)),
                   F.lit(0)).alias("surplus_rows"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
             *[F.col(c).cast("long").alias(c) for c in
               ("rows", "null_keys", "duplicated_values", "surplus_rows")],
             ((F.col("null_keys") == 0) & (F.col("surplus_rows") == 0)).alias("ok"))


def foreign_key_summary(fact: DataFrame, references: Sequence[tuple[str, DataFrame, str]],
                        unknown: int = -1) -> DataFrame:
    """NULL, unknown-member and orphan references of each foreign key, given as
    ``(fact column, dimension, its key column)``.

    The fact is read once and reduced to the distinct values of each key with counts
    (map-side combined), so only one row per value meets the dimensions.  A key has its row
    also when the fact is empty, as long as its dimension is not.
    """
    values = F.explode(F.array(*[F.struct(F.lit(fk).alias("foreign_key"), F.col(fk).cast("long").alias("_v"))
                                 for fk, _, _ in references]))
    per_value = fact.select(values.alias("_r")).select("_r.*").groupBy("foreign_key", "_v") \
                    .agg(F.count(F.lit(1)).alias("_n"))
    known = None
    for fk, dim, key in references:
        keys = dim.select(F.lit(fk).alias("foreign_key"), F.col(key).cast("long").alias("_v")).distinct()
        known = keys if known is None else known.unionByName(keys)
    joined = per_value.join(known.withColumn("_known", F.lit(True)), ["foreign_key", "_v"], "full")

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("long")

    return joined.groupBy("foreign_key").agg(
        rows(F.col("_v").isNull()).alias("null_rows"), rows(F.col("_v") == unknown).alias("unknown_rows"),
        rows(F.col("_v").isNotNull() & F.col("_known").isNull()).alias("orphan_rows"),
    ).withColumn("ok", (F.col("null_rows") == 0) & (F.col("orphan_rows") == 0))


def weight_sums(bridge: DataFrame, key: str, weight: str, target: str = "1.0000") -> DataFrame:
    """Per ``key``: rows, exact decimal sum of non-NULL weights, and whether the sum
    is exactly ``target`` (a NULL sum is not ok)."""
    return bridge.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("areas"),
        F.sum(weight).cast("decimal(16,4)").alias("weight_sum"),
    ).withColumn("ok", F.coalesce(F.col("weight_sum") == F.lit(target).cast("decimal(16,4)"),
                                  F.lit(False)))
