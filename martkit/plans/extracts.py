"""Loading delimited extracts into all-text staging tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.staging import read_staging_csv
from martkit.sources.tables import write_table


def load_extracts(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Replace each staging table named in ``paths`` by the lines of its extract; returns the stored tables."""
    return {name: write_table(read_staging_csv(spark, path, name), name)[0] for name, path in paths.items()}


def cell_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, lines, filled, distinct_values)`` for every column of all-text tables:
    its lines, those that are neither NULL nor empty, and how many different values these have, byte
    for byte.  A load that lost or changed a character shows in them."""
    def count(name: str, table: DataFrame) -> DataFrame:
        cell = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in table.columns]))
        values = table.select(cell.alias("cell")).select("cell.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        filled = F.col("value") != ""
        return values.groupBy("column_name").agg(
            F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
            F.count_if(filled).alias("distinct_values")).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, [count(name, table) for name, table in tables.items()])
