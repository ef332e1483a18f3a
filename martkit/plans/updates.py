"""Later milestone extracts: reduce them to the latest state per order and merge
that state into the order fact so open deliveries close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import parse as P
from martkit.functions.sql import col
from martkit.operators.latest import latest_reported
from martkit.plans import rules as R
from martkit.plans.warehouse import lag_columns

MILESTONES = (("picked", "picked_on"), ("invoiced", "invoiced_on"),
              ("dispatched", "dispatched_on"), ("delivered", "delivered_on"))


def latest_order_state(updates: DataFrame) -> DataFrame:
    """One row per trimmed order number: for each milestone the date reported by
    the latest extract that reported it (the later date on ties) and the latest
    extract time.  Order and repeats of lines do not matter."""
    values = [(raw, col(P.iso_date(raw))) for _, raw in MILESTONES]
    return latest_reported(updates, F.trim(F.col("order_number")),
                           col(P.iso_timestamp("extracted_at")), values,
                           key_name="order_number", at_name="last_extracted_at")


MERGED_COLUMNS = ("order_number", "delivery_date_key", *R.LAGS)


def merge_milestones(lines: DataFrame, state: DataFrame) -> DataFrame:
    """Order lines with every milestone the state reports replacing their own,
    then the delivery date key and lags recomputed.  One row per line: the state
    has one row per order number, so the left join never repeats a line."""
    s = state.select(F.col("order_number").alias("_on"),
                     *[F.col(raw).alias(f"_u_{name}") for name, raw in MILESTONES])
    merged = lines.join(s, lines["order_number"] == s["_on"], "left")
    for name, _ in MILESTONES:
        merged = merged.withColumn(name, F.coalesce(F.col(f"_u_{name}"), F.col(name)))
    merged = merged.drop("_on", *[f"_u_{n}" for n, _ in MILESTONES], *R.LAGS,
                         "delivery_date_key")
    return merged.select("*", col(P.date_key("delivered")).alias("delivery_date_key"),
                         *lag_columns())


def unknown_order_updates(updates: DataFrame, fact: DataFrame) -> DataFrame:
    """Update lines whose order number is on no row of the fact: the side table."""
    known = fact.select("order_number").distinct()
    return updates.join(known, F.trim(updates["order_number"]) == known["order_number"], "left_anti")
