"""Streaming loads of order-extract and milestone-extract lines.

* :func:`start_order_fact_stream` appends typed, keyed fact rows batch by batch
  through the file sink, whose commit log makes the output exactly-once.
* :func:`start_order_state_stream` keeps the latest milestone state per order in
  Spark's state store (no watermark: late lines still count).  Each batch replaces the rows
  of the orders it touched in a table with one row per order.
* :func:`start_completeness_stream` keeps the six completeness counters in a
  global streaming aggregate and writes the six-row report every batch;
  :func:`read_completeness_report` returns the newest one.

Reports go to ``batch=<id>/attempt=<uuid>`` folders and nothing is
overwritten: a batch replayed after a restart writes a second attempt with the
same rows (the state store replays from its committed version), and readers
use one attempt of the newest batch.

Dimensions used by the streams are built beforehand and stay fixed while the
stream runs (stream-static joins).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.functions import parse as P
from martkit.functions.sql import col
from martkit.operators.joins import prepare_lookup
from martkit.operators.latest import pack, unpack_date
from martkit.plans.reports import completeness_counts, completeness_from_counts
from martkit.plans.updates import MILESTONES
from martkit.plans.warehouse import (
    Star,
    category_lookup,
    fact_projection,
    order_lines,
    store_lookup,
    with_category_key,
    with_store_key,
)
from martkit.session import checkpoint_root
from martkit.sources.buckets import merge_buckets, write_buckets
from martkit.sources.staging import STAGING_SCHEMAS
from martkit.sources.tables import read_table, table_name


def read_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one staging table in ``folder`` with its all-text schema.

    The table is one file or a folder of part files, named ``<table>.parquet`` and
    perhaps more; ``glob`` names it otherwise.  New files that land later are picked up.
    """
    reader = spark.readStream.schema(STAGING_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{glob or table + '.parquet*'}")


def _run(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# -- order fact ------------------------------------------------------------------

def fixed_lookups(star: Star) -> tuple[DataFrame, DataFrame]:
    """Store and category lookups built beforehand from the whole tables and
    checkpointed to the shared checkpoint folder: the stream joins against these
    fixed rows, and their lineage does not reach into the stream's plan."""
    checkpoint_root(star.staging.orders.sparkSession)
    stores = store_lookup(star.store_dim, star.staging.aliases).checkpoint(eager=True)
    cats = category_lookup(star.category_dim).checkpoint(eager=True)
    return (prepare_lookup(stores, "name", "store_key"),
            prepare_lookup(cats, "category_fold", "category_key"))


def keyed_order_lines(lines_stream: DataFrame, star: Star) -> DataFrame:
    """Fact rows of streamed lines, keyed against dimensions built beforehand."""
    stores, cats = fixed_lookups(star)
    lines = order_lines(lines_stream)
    return fact_projection(with_category_key(with_store_key(lines, stores), cats))


def start_order_fact_stream(orders_stream: DataFrame, star: Star, output: str, checkpoint: str,
                            available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Append fact rows for every arriving order line to Parquet at ``output``."""
    writer = keyed_order_lines(orders_stream, star).writeStream.format("parquet") \
        .outputMode("append").option("checkpointLocation", checkpoint).option("path", output)
    return _run(writer, available_now, processing_time)


# -- latest milestone state ----------------------------------------------------------

STATE_COLUMNS = ("order_number", "picked_on", "invoiced_on", "dispatched_on", "delivered_on",
                 "last_extracted_at")


def order_state_updates(updates_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per order, the (extract time, date) maximum of each
    reported milestone, packed into one long, and the latest extract time.  Max is order-insensitive and
    idempotent, so late, reordered and repeated lines all give the same state."""
    base = updates_stream.select(F.trim("order_number").alias("order_number"),
                                 col(P.iso_timestamp("extracted_at")).alias("_at"),
                                 *[col(P.iso_date(raw)).alias(raw) for _, raw in MILESTONES]) \
        .where(F.col("_at").isNotNull())
    aggs = [F.max(F.when(F.col(raw).isNotNull(), pack(F.col("_at"), F.col(raw)))).alias(raw)
            for _, raw in MILESTONES]
    return base.groupBy("order_number").agg(*aggs, F.max("_at").alias("last_extracted_at"))


def start_order_state_stream(updates_stream: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Keep the latest milestone state per order current in the catalog table ``table``, one row per order.

    A batch has the whole new state of its orders, which takes the place of their rows, so a
    batch that is repeated after a stop changes nothing.  The table is created if it is missing.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("order_number", *[unpack_date(F.col(raw)).alias(raw) for _, raw in MILESTONES], "last_extracted_at")
        spark = batch.sparkSession
        if not spark.catalog.tableExists(table_name(spark, table)):
            write_buckets(new.limit(0), table, "order_number")
        merge_buckets(spark, table, "order_number", new, lambda old, new: old.join(new, "order_number", "left_anti").unionByName(new))

    writer = order_state_updates(updates_stream).writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _run(writer, available_now, processing_time)


def read_order_state(spark: SparkSession, table: str) -> DataFrame:
    """Current state, one row per order."""
    return read_table(spark, table).select(*STATE_COLUMNS)


# -- completeness report -------------------------------------------------------------------

def start_completeness_stream(orders_stream: DataFrame, star: Star, report: str, checkpoint: str,
                              available_now: bool = True,
                              processing_time: str | None = None) -> StreamingQuery:
    """Keep the six-item completeness report current at ``report``.  The counters
    are one global streaming aggregate; each batch replaces the six-row table."""
    stores, _ = fixed_lookups(star)
    fact = with_store_key(order_lines(orders_stream), stores)

    def replace(batch: DataFrame, batch_id: int) -> None:
        completeness_from_counts(batch).write.mode("errorifexists").parquet(
            f"{report}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    writer = completeness_counts(fact).writeStream.outputMode("complete") \
        .option("checkpointLocation", checkpoint).foreachBatch(replace)
    return _run(writer, available_now, processing_time)


def read_completeness_report(spark: SparkSession, report: str) -> DataFrame:
    """The six-row report written by the newest batch (one of its attempts)."""
    df = spark.read.parquet(report)
    newest = df.agg(F.max(F.struct("batch", "attempt")).alias("_n"))
    return df.join(F.broadcast(newest), (df["batch"] == newest["_n.batch"])
                   & (df["attempt"] == newest["_n.attempt"])).select("item", "orders", "pct")
