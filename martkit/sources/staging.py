"""Staging extracts: every column is nullable text.

The schemas are declared, never inferred, so a column that is blank in one file
does not change type, and the load types values itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

ORDER_COLUMNS = (
    "order_number", "ordered_at", "erp_at", "picked_on", "invoiced_on", "dispatched_on",
    "delivered_on", "store_name", "store_code", "category", "discount", "channel",
    "item_count", "net_amount", "gross_amount", "discount_amount", "returned_units",
    "cancelled_items", "weight_kg", "freight", "delivery_district",
)
ORDER_UPDATE_COLUMNS = (
    "order_number", "extracted_at", "picked_on", "invoiced_on", "dispatched_on", "delivered_on",
)
STORE_COLUMNS = (
    "store_code", "store_name", "city", "state", "region", "population", "floor_area",
    "tier", "format", "depot_code", "updated_on",
)
STORE_AREA_COLUMNS = (
    "store_code", "store_name", "area_code", "area_name", "division", "households", "weight",
)
ALIAS_COLUMNS = ("alias_name", "canonical_name")


def all_text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


STAGING_SCHEMAS = {
    "stg_orders": all_text_schema(ORDER_COLUMNS),
    "stg_order_updates": all_text_schema(ORDER_UPDATE_COLUMNS),
    "stg_stores": all_text_schema(STORE_COLUMNS),
    "stg_store_areas": all_text_schema(STORE_AREA_COLUMNS),
    "store_aliases": all_text_schema(ALIAS_COLUMNS),
}


def read_staging(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one staging table stored as Parquet at ``path`` with its declared schema."""
    return spark.read.schema(STAGING_SCHEMAS[table]).parquet(path)


def read_staging_csv(spark: SparkSession, path: str, table: str, sep: str = ";",
                     encoding: str = "UTF-8", header: bool = True,
                     source_columns=None) -> DataFrame:
    """Read a headed, delimited text extract as all-text columns.

    ``source_columns`` lists the file's own header names in file order (they may
    hold spaces, dots or ``(R$)``); they are renamed positionally to the table's
    column names right after the read.  A wrong ``encoding`` multiplies spellings,
    so it is explicit.  Quoted cells may hold separators, doubled quotes, backslashes and line breaks, and
    no cell is trimmed.  Because of the line breaks a file is read by one task: large extracts should
    come in several files, ``path`` being their folder.
    """
    target = STAGING_SCHEMAS[table]
    names = list(source_columns) if source_columns else target.fieldNames()
    df = (spark.read.schema(all_text_schema(names))
          .options(header=str(header).lower(), sep=sep, encoding=encoding, mode="FAILFAST", multiLine="true", **CELLS)
          .csv(path))
    return df.toDF(*target.fieldNames())


def write_staging_csv(df: DataFrame, path: str, sep: str = ";", encoding: str = "UTF-8",
                      lines_per_file: int = 200_000) -> None:
    """Write an all-text table as headed, delimited files that :func:`read_staging_csv` reads back as they were.

    NULL and empty cells both become empty ones.  A file has at most ``lines_per_file`` lines, since one task
    reads it as a whole: a larger table gives more files, not larger ones.
    """
    df.write.options(maxRecordsPerFile=lines_per_file, header="true", sep=sep, encoding=encoding, quoteAll="true", emptyValue="", nullValue="", **CELLS).csv(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch input over the cluster when its scan yields too few splits.

    A Parquet file is split by row group, so one small file with one row group is
    read by a single task and everything computed per line before the first
    shuffle runs on one core.  When the scan has fewer partitions than the
    session's default parallelism, the lines are dealt round-robin to that many
    partitions, or to four for each split if that is more, so that partitions do
    not grow with the input; a large input already arriving in many splits is left
    as it is, so no shuffle is added at scale.  Streaming inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < target:
        return df.repartition(max(target, 4 * splits))
    return df


#: How cells of delimited files are quoted.
CELLS = {"quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass(frozen=True)
class Staging:
    """The staging tables of one load."""

    orders: DataFrame
    order_updates: DataFrame
    stores: DataFrame
    store_areas: DataFrame
    aliases: DataFrame


def load_staging(spark: SparkSession, folder: str, spread_lines: bool = True) -> Staging:
    """Read the staging tables kept as ``<folder>/<table>.parquet``.

    With ``spread_lines`` the two line-level extracts (orders and milestone
    updates) go through :func:`spread`; the small register tables do not.
    """
    def r(name):
        return read_staging(spark, f"{folder.rstrip('/')}/{name}.parquet", name)

    def lines(name):
        df = r(name)
        return spread(df) if spread_lines else df

    return Staging(
        orders=lines("stg_orders"),
        order_updates=lines("stg_order_updates"),
        stores=r("stg_stores"),
        store_areas=r("stg_store_areas"),
        aliases=r("store_aliases"),
    )
