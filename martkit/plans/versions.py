"""Orders loaded more than once: how their lines differ, and which one counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import parse as P
from martkit.functions.sql import as_, col
from martkit.plans.updates import latest_order_state, merge_milestones
from martkit.plans.warehouse import Star, category_name, order_lines, with_store_key
from martkit.sources.tables import write_table

CURRENT_COLUMNS = ("order_number", "load_sequence", "order_date_key", "delivery_date_key", "store_key", "category_name",
                   "discount", "channel", "item_count", "net_amount", "days_to_pick", "days_to_invoice", "days_to_dispatch",
                   "days_to_deliver", "days_total")


def current_lines(loads: DataFrame) -> DataFrame:
    """Of each order's lines in the load log the one loaded last, whole: what it lacks stays missing.

    The newest line is picked with partial aggregation, so an order with very many lines is no
    hot key.
    """
    rest = [c for c in loads.columns if c not in ("order_number", "load_sequence")]
    last = F.max(F.struct("load_sequence", *rest)).alias("last")
    return loads.groupBy(F.trim("order_number").alias("order_number")).agg(last).select("order_number", "last.*")


def current_order_fact(star: Star, loads: DataFrame) -> DataFrame:
    """One typed and keyed row per order, from its newest line and the later milestone reports; stored
    as ``fact_current_order``."""
    lines = current_lines(loads).withColumn("store_code", F.lit(None).cast("string"))
    typed = order_lines(lines, "load_sequence")
    merged = with_store_key(merge_milestones(typed, latest_order_state(star.staging.order_updates)), star.store_lookup)
    fact = merged.withColumn("category_name", F.expr(category_name("category_fold")))
    return write_table(fact.select(*CURRENT_COLUMNS), "fact_current_order", ("order_date_key", "delivery_date_key", "store_key"))[0]


def repeated_order_versions(loads: DataFrame) -> DataFrame:
    """One row per order number on several lines of the load log.

    ``versions`` counts its lines, ``amounts`` and ``delivery_dates`` their distinct values
    (NULL is one), and the ``kept_`` columns come whole from the line loaded last.
    """
    lines = loads.select(F.trim("order_number").alias("order_number"), "load_sequence",
                         col(P.money("net_amount")).alias("amount"), col(P.iso_date("delivered_on")).alias("delivered_on"))
    last = F.max(F.struct("load_sequence", "amount", "delivered_on"))
    # A struct is never NULL itself, so a NULL inside it is counted as a value.
    return lines.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("versions"), F.count_distinct(F.struct("amount")).alias("amounts"),
        F.count_distinct(F.struct("delivered_on")).alias("delivery_dates"), last.alias("last")) \
        .filter("versions > 1").select(
            "order_number", "versions", "amounts", "delivery_dates", F.col("last.load_sequence").alias("kept_sequence"),
            F.col("last.amount").alias("kept_amount"), F.col("last.delivered_on").alias("kept_delivered_on"))
