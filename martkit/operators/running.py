"""Running totals over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import new_run_dir


def running_total(df: DataFrame, order_col: str, value: str, name: str) -> DataFrame:
    """``df`` with ``name`` = the sum of ``value`` over all rows up to and with the row's ``order_col``.

    ``order_col`` must be unique and not NULL.  The rows are written in ranges of it, one to a file; each file
    is added up by itself and shifted by the total of the files before it, so no task sees all rows.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, "ranges")
    df.repartitionByRange(order_col).write.parquet(path)
    rows = spark.read.schema(df.schema).parquet(path).withColumn("_file", F.col("_metadata.file_path"))
    before = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").agg(F.min(order_col).alias("_first"), F.sum(value).alias("_sum")) \
                .select("_file", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_file").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(name, F.sum(value).over(within)).join(F.broadcast(files), "_file") \
               .withColumn(name, F.col(name) + F.col("_before")).drop("_file", "_before")
