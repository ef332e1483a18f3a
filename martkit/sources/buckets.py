"""Catalog tables split by the hash of a key, so that a merge writes only the parts that it changes.

A bucket is a partition of the table, and the catalog knows the folder of each.  A merge writes the
touched buckets to a fresh folder and then lets the catalog point there, bucket by bucket.  If it
stops midway, each bucket is either as before or merged, and merging again completes it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import new_run_dir
from martkit.sources.tables import create_database, plain_schema, read_table, store, table_name

BUCKET = "bucket"
#: Buckets of a table unless it is written with another number; a bucket should hold a few files at least.
BUCKETS = 32


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, name: str, key: str, required: Sequence[str] = (),
                  buckets: int = BUCKETS) -> tuple[DataFrame, int]:
    """Replace table ``name`` by the rows of ``df`` in buckets of ``key``; returns the rows just stored, and
    their number.  With a NULL in a ``required`` column the table stays as it is."""
    spark, table = df.sparkSession, table_name(df.sparkSession, name)
    rows = df.withColumn(BUCKET, _bucket(key, buckets))
    folder, count = store(rows.hint("rebalance", BUCKET), name, required, [BUCKET])
    create_database(spark)
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # its files stay
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({BUCKET}) LOCATION '{folder}' "
              f"TBLPROPERTIES ('buckets' = '{buckets}')")
    spark.catalog.recoverPartitions(table)
    return spark.read.schema(plain_schema(rows)).parquet(folder).drop(BUCKET), count


def merge_buckets(spark: SparkSession, name: str, key: str, changes: DataFrame,
                  merge: Callable[[DataFrame, DataFrame], DataFrame], required: Sequence[str] = ()) -> None:
    """Replace the rows of each bucket that has a key of ``changes`` by ``merge(its rows, changes)``.

    ``merge`` must keep the rows of other keys.  The changes are written once before they are used.
    """
    table, run = table_name(spark, name), new_run_dir(spark, "changes")
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('buckets')").first().value)
    changes.write.parquet(run)
    changes = spark.read.schema(changes.schema).parquet(run)
    touched = [b for (b,) in changes.select(_bucket(key, buckets)).distinct().collect()]  # no more than there are buckets
    rows = read_table(spark, name).filter(F.col(BUCKET).isin(touched)).drop(BUCKET)
    merged = merge(rows, changes).withColumn(BUCKET, _bucket(key, buckets))
    folder, count = store(merged.hint("rebalance", BUCKET), name, required, [BUCKET])
    if not count:
        return
    for (bucket,) in spark.read.parquet(folder).select(BUCKET).distinct().collect():
        part = f"PARTITION ({BUCKET} = {bucket})"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part} LOCATION '{folder}/{BUCKET}={bucket}'")
        spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{folder}/{BUCKET}={bucket}'")
