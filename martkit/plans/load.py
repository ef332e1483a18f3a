"""Loads that write tables: dimensions, the fact, the whole warehouse, its checks,
category extension, the quarantine side table and the milestone merge.

Every write replaces a table of the catalog as a whole (see :mod:`martkit.sources.tables`),
and a table with a NULL in a required key column is refused.  Staging tables are only read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import parse as P
from martkit.functions import text as T
from martkit.functions.sql import col
from martkit.operators.keys import dense_keys, sequential_ids
from martkit.plans.checks import Tables, run_checks
from martkit.plans.quarantine import failed_rules
from martkit.plans.updates import (
    MERGED_COLUMNS,
    latest_order_state,
    merge_milestones,
    unknown_order_updates,
)
from martkit.plans.warehouse import (
    Star,
    category_dimension,
    category_spellings,
    classify_spellings,
    fact_projection,
    store_area_bridge,
)
from martkit.sources.buckets import merge_buckets, write_buckets
from martkit.sources.tables import read_table, write_table

FACT_ORDER = ("order_key", "order_number", "order_date_key", "delivery_date_key", "store_key",
              "category_key", "discount", "channel", "ordered_at", "item_count", "net_amount",
              "days_to_pick", "days_to_invoice", "days_to_dispatch", "days_to_deliver", "days_total")
#: Stored with the fact, so that later extracts can be merged into it.
FACT_MILESTONES = ("erp_day", "picked", "invoiced", "dispatched", "delivered")
FACT_REQUIRED = ("order_date_key", "delivery_date_key", "store_key", "category_key")

KEYS = {"dim_date": ("date_key",), "dim_store": ("store_key", "store_code"),
        "dim_category": ("category_key",), "dim_area": ("area_key", "area_code"),
        "bridge_store_area": ("store_code", "area_key")}


def with_order_key(fact: DataFrame) -> DataFrame:
    return sequential_ids(fact_projection(fact, *FACT_MILESTONES), "order_key").select(*FACT_ORDER, *FACT_MILESTONES)


class WrittenStar(Star):
    """A star whose dimensions are tables already written, so the fact is keyed
    against exactly the rows a reader of those tables sees."""

    def __init__(self, staging, dims: dict[str, DataFrame]):
        super().__init__(staging)
        self._dims = dims

    @property
    def store_dim(self):
        return self._dims["dim_store"]

    @property
    def category_dim(self):
        return self._dims["dim_category"]

    @property
    def area_dim(self):
        return self._dims["dim_area"]

    @property
    def bridge(self):
        return self._dims["bridge_store_area"]

    @property
    def date_dim(self):
        return self._dims["dim_date"]


def write_dimensions(star: Star) -> tuple[dict[str, DataFrame], dict[str, int]]:
    built = {"dim_date": star.date_dim, "dim_store": star.store_dim,
             "dim_category": star.category_dim, "dim_area": star.area_dim}
    tables, counts = {}, {}
    # The four dimensions are independent, so their jobs are submitted together
    # from driver threads and share the cluster instead of running one by one.
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        futures = {name: pool.submit(write_table, df, name, KEYS[name])
                   for name, df in built.items()}
        for name, fut in futures.items():
            tables[name], counts[name] = fut.result()
    bridge = store_area_bridge(star.staging.store_areas, tables["dim_area"])
    tables["bridge_store_area"], counts["bridge_store_area"] = write_table(
        bridge, "bridge_store_area", KEYS["bridge_store_area"])
    return tables, counts


def write_fact(star: Star) -> tuple[DataFrame, int]:
    """Write the fact with its order keys and milestone dates, and read the stored rows back
    without those dates."""
    fact, rows = write_buckets(with_order_key(star.fact()), "fact_order", "order_number", FACT_REQUIRED)
    return fact.select(*FACT_ORDER), rows


def build_warehouse(star: Star, verify: bool = True) -> DataFrame:
    """The whole load: dimensions and bridge first, then the fact keyed against
    the written dimensions, then (optionally) the seven load checks, whose
    summary is written as ``load_checks``.  Returns rows written per table."""
    spark = star.staging.orders.sparkSession
    dims, counts = write_dimensions(star)
    written = WrittenStar(star.staging, dims)
    fact, counts["fact_order"] = write_fact(written)
    if verify:
        verify_tables(written, dims, fact)
    rows = [(name, counts[name]) for name in ("dim_date", "dim_store", "dim_category", "dim_area",
                                              "bridge_store_area", "fact_order")]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def verify_tables(written: Star, dims: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Run the seven checks over written tables and write the summary as
    ``load_checks``; returns the summary rows."""
    tables = Tables(dims["dim_date"], dims["dim_store"], dims["dim_category"],
                    dims["dim_area"], dims["bridge_store_area"], fact)
    return write_table(run_checks(written, tables), "load_checks")[0]


def verify_load(star: Star) -> DataFrame:
    """Build the warehouse, run the checks on the written tables and write the
    summary; returns one row per check."""
    dims, _ = write_dimensions(star)
    written = WrittenStar(star.staging, dims)
    fact, _ = write_fact(written)
    return verify_tables(written, dims, fact)


def extend_category_dimension(star: Star, cutoff: str = "2024-01-01") -> DataFrame:
    """Write the category dimension of the lines ordered before ``cutoff``, then
    append one row per folded spelling it lacks, numbered after its largest key.
    Existing rows, keys included, never change.  The table is one of its own, so the
    warehouse's fact keeps pointing at the categories it was loaded with."""
    orders = star.staging.orders
    early = orders.where(col(P.us_timestamp("ordered_at")) < F.lit(cutoff).cast("timestamp_ntz"))
    existing, _ = write_table(category_dimension(early), "dim_category_extended", required=("category_key",))
    extended = existing.unionByName(append_new_spellings(existing, orders))
    return write_table(extended, "dim_category_extended", required=("category_key",))[0]


def append_new_spellings(existing: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows for folded spellings absent from ``existing``: keys continue after its
    largest key in binary order of the folded spelling."""
    known = existing.where(F.col("category_key") != -1) \
        .select(col(T.fold("raw_category")).alias("category_fold"))
    fresh = category_spellings(orders).join(known, "category_fold", "left_anti")
    top = F.broadcast(existing.agg(F.coalesce(F.max("category_key"), F.lit(0)).alias("_top")))
    keyed = dense_keys(fresh, "category_fold", "_rank").crossJoin(top) \
        .withColumn("category_key", (F.col("_top") + F.col("_rank")).cast("long"))
    return classify_spellings(keyed)


def quarantine_order_rows(star: Star) -> DataFrame:
    df, _ = write_table(failed_rules(star), "quarantine_orders")
    return df


def merge_into_fact(spark: SparkSession, updates: DataFrame) -> DataFrame:
    """Merge the latest milestones of ``updates`` into the written fact by order number.

    Only the milestones, the delivery date key and the lags change; order keys and all other
    columns stay as they were loaded, and merging the same updates again changes nothing.  Only the
    fact's buckets with reported orders are written anew.
    Updates that name no order of the fact go to the side table ``unknown_order_updates``.
    """
    merge_buckets(spark, "fact_order", "order_number", latest_order_state(updates),
                  lambda fact, state: merge_milestones(fact, state).select(fact.columns), FACT_REQUIRED)
    fact = read_table(spark, "fact_order")
    write_table(unknown_order_updates(updates, fact), "unknown_order_updates")
    return fact


def merge_order_updates(star: Star) -> DataFrame:
    """Load the fact and merge the later milestone extracts into it; merged keys and lags."""
    write_fact(star)
    return merge_into_fact(star.staging.orders.sparkSession, star.staging.order_updates).select(*MERGED_COLUMNS)
