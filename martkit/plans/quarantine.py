"""Validation of order lines: which lines break which rule.  The fact keeps every
line regardless; this side table tells the source owners what to fix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.plans import rules as R
from martkit.plans.warehouse import Star

REASONS = ("bad_order_time", "no_store_name", "unknown_store", "bad_amount", "negative_lag",
           "milestone_gap", "repeated_order")


def failed_rules(star: Star) -> DataFrame:
    """One row per (line, failed rule), repeats kept: (order_number, reason).

    Repeated order numbers are found with an aggregate by order number joined
    back to the lines; a hot order number is split by adaptive skew handling
    rather than gathered in one task.
    """
    f = star.fact(store=True, category=False)
    repeated = star.lines.groupBy("order_number").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > 1).select("order_number", F.lit(True).alias("_repeated"))
    f = f.join(repeated, "order_number", "left")
    negative = None
    for lag in R.LAGS:
        cond = F.col(lag) < 0
        negative = cond if negative is None else (negative | cond)
    p, i, d, v = (F.col(c).isNull() for c in ("picked", "invoiced", "dispatched", "delivered"))
    gap = ((F.col("invoiced").isNotNull() & p)
           | (F.col("dispatched").isNotNull() & (p | i))
           | (F.col("delivered").isNotNull() & (p | i | d)))
    checks = [
        ("bad_order_time", F.col("ordered_at").isNull()),
        ("no_store_name", F.col("store_match_name").isNull()),
        ("unknown_store", F.col("store_match_name").isNotNull() & (F.col("store_key") == -1)),
        ("bad_amount", F.col("amount_text").isNotNull() & ~F.col("amount_text").isin("", "-")
         & F.col("net_amount").isNull()),
        ("negative_lag", F.coalesce(negative, F.lit(False))),
        ("milestone_gap", gap),
        ("repeated_order", F.coalesce(F.col("_repeated"), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return f.select("order_number", F.explode(reasons).alias("reason"))
