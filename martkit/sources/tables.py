"""Modelled tables in the session's catalog, readable by name in plain SQL.

Each write goes to a fresh folder; only when all its rows are written and its required columns
hold no NULL does the catalog's table point there.  So a refresh replaces a table as a whole, a
failed write leaves it as it was, and whoever still reads the earlier rows finds their files.  The
files of earlier loads stay for the owner of the output folder to clean up.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martkit.session import output_root

#: The tables' database, unless the session sets this option.
DATABASE_OPTION, DATABASE = "spark.martkit.database", "mart"


def table_name(spark: SparkSession, name: str) -> str:
    """The table's name with its database, as SQL text."""
    return f"`{spark.conf.get(DATABASE_OPTION, DATABASE)}`.`{name}`"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def store(df: DataFrame, name: str, required: Sequence[str] = (), partition_by: Sequence[str] = ()) -> tuple[str, int]:
    """Write the rows of ``df`` to a fresh folder for table ``name``; returns the folder and their number.

    The rows, and the NULLs of every ``required`` column, are counted while they are written, so ``df`` is
    computed once and not cached.  With any such NULL this raises ``ValueError``.
    """
    seen, folder = Observation(), f"{output_root(df.sparkSession)}/tables/{name}/{uuid.uuid4().hex}"
    df.observe(seen, F.count(F.lit(1)).alias("rows"),
               *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(required)]) \
      .write.partitionBy(*partition_by).parquet(folder)
    stats = seen.get
    bad = {c: stats[f"null_{i}"] for i, c in enumerate(required) if stats.get(f"null_{i}")}
    if bad:
        raise ValueError(f"refusing to write {name}: NULL in required columns {bad}")
    return folder, int(stats.get("rows") or 0)


def plain_schema(df: DataFrame) -> StructType:
    """The columns of ``df``, all of which may be NULL."""
    return StructType([StructField(f.name, f.dataType) for f in df.schema])


def write_table(df: DataFrame, name: str, required: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Replace table ``name`` by the rows of ``df``; returns the rows just stored, and their number.

    With a NULL in a ``required`` column the table stays as it is.  ``df`` may read the table that it replaces.
    """
    spark = df.sparkSession
    folder, rows = store(df, name, required)
    _point(spark, table_name(spark, name), plain_schema(df), folder)
    return spark.read.schema(plain_schema(df)).parquet(folder), rows


def create_database(spark: SparkSession) -> None:
    database = spark.conf.get(DATABASE_OPTION, DATABASE)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{output_root(spark)}/database'")


def _point(spark: SparkSession, table: str, schema: StructType, folder: str) -> None:
    """Let the catalog's table have the rows in ``folder``."""
    create_database(spark)
    if spark.catalog.tableExists(table):
        if spark.table(table).schema == schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            return
        spark.sql(f"DROP TABLE {table}")  # its files stay
    spark.catalog.createTable(table, path=folder, source="parquet", schema=schema)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The current rows of table ``name``."""
    return spark.table(table_name(spark, name))
