"""Versions of each store's franchise tier, with the days on which they held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import parse as P
from martkit.functions.numeric import round_money, share_pct
from martkit.functions.sql import as_, col
from martkit.functions.text import trim_spaces
from martkit.operators.keys import add_unknown_member, dense_keys, first_line_per_key
from martkit.plans import rules as R
from martkit.plans.warehouse import Star
from martkit.sources.staging import STORE_COLUMNS
from martkit.sources.tables import write_table

TABLE = "store_history"
COLUMNS = ["version_key", "store_code", "tier", "valid_from", "valid_to"]


def register_snapshot(stores: DataFrame) -> DataFrame:
    """``(store_code, tier, updated_on)`` of each register store, from the line that the store dimension uses."""
    first = first_line_per_key(stores, col(trim_spaces("store_code")), list(STORE_COLUMNS), "store_code")
    return first.selectExpr("store_code", as_(trim_spaces("tier"), "tier"), as_(P.day_first_date("updated_on"), "updated_on"))


def first_history(snapshot: DataFrame, day: str) -> DataFrame:
    """The history of a register first seen on ``day``: one open version per store, and the unknown member."""
    keyed = dense_keys(snapshot.select("store_code", "tier"), "store_code", "version_key")
    history = keyed.select("version_key", "store_code", "tier", F.lit(day).cast("date").alias("valid_from"),
                           F.lit(None).cast("date").alias("valid_to"))
    return add_unknown_member(history, {"version_key": -1, "store_code": R.UNKNOWN_CODE, "tier": R.UNKNOWN,
                                        "valid_from": day})


def with_snapshot(history: DataFrame, snapshot: DataFrame, day: str) -> DataFrame:
    """``history`` after a register snapshot of ``day``.

    Where a store's tier differs from its open version, that version ends the day before the
    store's ``updated_on``, and a new one starts then; ``day`` counts where that date is missing or not
    after the open version's first day.  New stores start at ``day``.  Versions keep their keys, new ones are
    numbered after the largest, and stores missing from the snapshot stay open.  The same snapshot
    again changes nothing.
    """
    day = F.lit(day).cast("date")
    opened = history.filter("valid_to IS NULL AND version_key <> -1") \
                    .select("store_code", F.col("tier").alias("old_tier"), F.col("valid_from").alias("since"))
    met = snapshot.join(opened, "store_code", "left")
    changed = met.filter(F.col("since").isNull() | ~F.col("tier").eqNullSafe(F.col("old_tier"))).select(
        "store_code", F.col("tier"), F.when(F.col("updated_on") > F.col("since"), F.col("updated_on")).otherwise(day).alias("start"))
    top = F.broadcast(history.agg(F.greatest(F.max("version_key"), F.lit(0)).alias("top")))
    added = dense_keys(changed, "store_code", "rank").crossJoin(top).select(
        (F.col("top") + F.col("rank")).alias("version_key"), "store_code", "tier", F.col("start").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"))
    ended = history.join(changed.select("store_code", "start"), "store_code", "left").withColumn(
        "valid_to", F.when(F.col("valid_to").isNull() & (F.col("version_key") != -1), F.date_sub("start", 1)).otherwise(F.col("valid_to")))
    return ended.select(COLUMNS).unionByName(added)


def write_history(history: DataFrame) -> DataFrame:
    """Replace the stored history."""
    return write_table(history.select(COLUMNS), TABLE, ("version_key", "store_code", "valid_from"))[0]


def revenue_by_tier_at_order(star: Star, history: DataFrame) -> DataFrame:
    """Orders and revenue per tier that a store held on the order date, and tier that it has now.

    The fact is first added up per store and day.  Each of these rows meets its store's few
    versions as one array, so none can be counted twice or lost.
    """
    per_day = star.fact(store=True, category=False).groupBy("store_key", F.to_date("ordered_at").alias("day")) \
                  .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("revenue"))
    versions = history.filter("version_key <> -1").groupBy("store_code").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "tier")).alias("versions"))
    stores = star.store_dim.select("store_key", "store_code", F.col("tier").alias("tier_now")).join(versions, "store_code", "left")
    held = F.expr("filter(versions, v -> v.valid_from <= day AND (v.valid_to IS NULL OR day <= v.valid_to))")
    sums = per_day.join(stores, "store_key") \
                  .groupBy(F.coalesce(F.get(held, F.lit(0))["tier"], F.lit(R.UNKNOWN)).alias("tier_at_order"), "tier_now") \
                  .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    total = F.broadcast(sums.agg(F.sum("revenue").alias("total")))
    return sums.crossJoin(total).select("tier_at_order", "tier_now", F.col("orders").cast("long"),
                                        round_money(F.col("revenue")).alias("revenue"),
                                        share_pct(F.col("revenue"), F.col("total")).alias("pct_of_total"))
