"""Analyses that question the reports: open orders, order size, missing measures, new spellings, amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions import parse as P
from martkit.functions import text as T
from martkit.functions.numeric import mean_of, round_money, share_pct
from martkit.functions.sql import as_, col, lit
from martkit.operators.keys import first_line_per_key
from martkit.operators.running import running_total
from martkit.plans import rules as R
from martkit.plans.warehouse import Star, category_name, discount_label
from martkit.sources.staging import STORE_COLUMNS


def delivery_time_with_open_orders(star: Star) -> DataFrame:
    """Product-limit estimate of the share of orders still undelivered after each number of days.

    An open order counts as long as it has been watched: up to the latest order date.  The estimate
    is taken from a histogram of days, for the network and for each store size band.
    """
    fact = star.fact(store=True, category=False)
    end = F.broadcast(star.lines.agg(F.max(F.to_date("ordered_at")).alias("end")))
    days = F.when(F.col("delivered").isNotNull(), F.col("days_total")).otherwise(F.datediff("end", "erp_day"))
    seen = fact.select("store_key", "delivered", "days_total", "erp_day").crossJoin(end) \
               .groupBy("store_key", days.alias("days")) \
               .agg(F.count(F.lit(1)).alias("rows"), F.count("delivered").alias("delivered")).filter("days >= 0")
    by_band = seen.join(star.store_dim.select("store_key", "size_band"), "store_key") \
                  .withColumn("segment", F.explode(F.array(F.lit(R.NETWORK), "size_band"))) \
                  .groupBy("segment", "days").agg(F.sum("rows").alias("rows"), F.sum("delivered").alias("delivered"))
    later = Window.partitionBy("segment").orderBy(F.desc("days"))
    at_risk = by_band.withColumn("at_risk", F.sum("rows").over(later)).filter("delivered > 0")
    earlier = Window.partitionBy("segment").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.product(1 - F.col("delivered") / F.col("at_risk")).over(earlier)
    return at_risk.select("segment", F.col("days").cast("int"), "at_risk", "delivered", (100 * left).alias("pct_undelivered"))


def backlog_by_day(star: Star) -> DataFrame:
    """Orders that wait at the end of each day, by the store's depot and the last stage reached by then.

    An order waits from its ERP entry until the day before its delivery, and days end with the latest
    order date.  Each order adds one where it enters a stage and takes one away where it leaves, so its
    waiting days are never listed: the changes are added up per store and day, then per depot.
    """
    # A later stage counts even if an earlier one has no date, so each ends where any later one begins.
    stages = ("erp_day", "picked", "invoiced", "dispatched", "delivered")
    labels = ("none", *stages[1:4])
    far = F.lit("9999-12-31").cast("date")
    stays = F.array(*[F.struct(F.lit(label).alias("last_stage"), F.greatest("erp_day", stage).alias("start"),
                               F.least(far, *stages[at + 1:]).alias("stop"), F.col(stage).isNotNull().alias("reached"))
                      for at, (label, stage) in enumerate(zip(labels, stages))])
    entry = F.unix_date("erp_day").cast("long")
    changes = star.fact(store=True, category=False).filter("erp_day IS NOT NULL") \
        .select("store_key", entry.alias("entry"), F.explode(stays).alias("s")).filter("s.reached AND s.start < s.stop") \
        .select("store_key", "entry", "s.last_stage", F.explode(F.array(
            F.struct(F.col("s.start").alias("day"), F.lit(1).alias("n")), F.struct(F.col("s.stop").alias("day"), F.lit(-1).alias("n")))).alias("c")) \
        .groupBy("store_key", "last_stage", "c.day").agg(F.sum("c.n").alias("n"), F.sum(F.col("c.n") * F.col("entry")).alias("entries"))

    register = first_line_per_key(star.staging.stores, col(T.trim_spaces("store_code")), list(STORE_COLUMNS), "store_code")
    depots = star.store_dim.select("store_key", "store_code").join(
        register.selectExpr("store_code", as_(f"nullif({T.trim_spaces('depot_code')}, '')", "depot")), "store_code", "left")
    cells = changes.join(depots, "store_key").groupBy(F.coalesce("depot", F.lit(R.UNKNOWN)).alias("depot_code"), "last_stage", "day") \
                   .agg(F.sum("n").alias("n"), F.sum("entries").alias("entries"))
    # A depot's stage has one row per day at most.  What holds after a change holds until the next.
    in_order = Window.partitionBy("depot_code", "last_stage").orderBy("day")
    end = F.broadcast(star.lines.agg(F.max(F.to_date("ordered_at")).alias("end")))
    levels = cells.select("depot_code", "last_stage", "day", F.sum("n").over(in_order).alias("orders"),
                          F.sum("entries").over(in_order).alias("entries"), F.lead("day").over(in_order).alias("next")) \
                  .crossJoin(end).filter("orders > 0 AND day <= end")
    days = F.sequence("day", F.least(F.date_sub("next", 1), "end"))
    waited = F.col("orders") * F.unix_date("day") - F.col("entries")
    return levels.select("depot_code", "last_stage", "orders", "entries", F.explode(days).alias("day")) \
                 .select("day", "depot_code", "last_stage", "orders", mean_of(waited, F.col("orders")).alias("avg_days_open"))


def discount_by_order_size(orders: DataFrame) -> DataFrame:
    """Discount rate and mean tickets for each tenth of the order lines, by gross amount.

    Lines are first added up per amount, so equal amounts share a tenth, and ranks come from running
    totals over the amounts.
    """
    lines = orders.selectExpr(as_(P.money("gross_amount"), "gross"), as_(P.money("net_amount"), "net"),
                              as_(discount_label("discount"), "label")).filter("gross IS NOT NULL")
    groups = {"discounted": F.col("label") == R.YES, "full": F.col("label") == R.NO}
    amounts = lines.groupBy("gross").agg(
        F.count(F.lit(1)).alias("n"),
        *[f(F.when(test, F.col("net"))).alias(f"{f.__name__}_{g}") for g, test in groups.items() for f in (F.sum, F.count)],
        *[F.count_if(test).alias(g) for g, test in groups.items()])
    ranked = running_total(amounts, "gross", "n", "up_to")
    total = F.broadcast(ranked.agg(F.sum("n").alias("all")))
    tenth = F.expr("(10 * up_to + all - 1) div all").cast("int")
    sums = ranked.crossJoin(total).groupBy(tenth.alias("size_decile")).agg(
        F.min("gross").alias("min_gross"), F.max("gross").alias("max_gross"), F.sum("n").alias("orders"),
        *[F.sum(c).alias(c) for g in groups for c in (g, f"sum_{g}", f"count_{g}")])
    return sums.select("size_decile", "min_gross", "max_gross", "orders", F.col("discounted").alias("discounted_orders"),
                       F.col("full").alias("full_orders"),
                       share_pct(F.col("discounted"), F.col("discounted") + F.col("full")).alias("pct_discounted"),
                       *[mean_of(F.col(f"sum_{g}"), F.col(f"count_{g}")).alias(f"avg_ticket_{g}") for g in groups])


def missing_measure_bias(star: Star) -> DataFrame:
    """How far each store's and channel's rate of missing item counts and amounts lies from that of all
    orders, in standard errors of a group of its size."""
    cells = star.fact(store=True, category=False).groupBy("store_key", "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("item_count").isNull()).alias("no_item_count"),
        F.count_if(F.col("net_amount").isNull()).alias("no_net_amount"))
    counts = ["orders", "no_item_count", "no_net_amount"]
    of = F.explode(F.array(F.struct(F.lit("store").alias("dimension"), F.col("store_code").alias("value")),
                           F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("value"))))
    groups = cells.join(star.store_dim.select("store_key", "store_code"), "store_key").withColumn("of", of) \
                  .groupBy("of.dimension", "of.value").agg(*[F.sum(c).alias(c) for c in counts])
    total = F.broadcast(cells.agg(*[F.sum(c).alias(f"all_{c}") for c in counts]))

    def z(missing: str) -> Column:
        n, all_n, all_missing = (F.col(c).cast("double") for c in ("orders", "all_orders", f"all_{missing}"))
        spread = F.sqrt(all_missing * (all_n - all_missing) * n)
        return F.when(spread > 0, F.round((F.col(missing) * all_n - all_missing * n) / spread, 4))

    return groups.crossJoin(total).select("dimension", "value", *counts, z("no_item_count").alias("items_z"),
                                          z("no_net_amount").alias("amount_z"))


def category_mix_by_month(star: Star, new_from: str = "2024-02-01") -> DataFrame:
    """Each category's share of a month's revenue, and the part of it from spellings without a dated order
    before ``new_from``."""
    month = F.coalesce(F.date_format("ordered_at", "yyyy-MM"), F.lit(R.UNKNOWN_CODE))
    cells = star.lines.groupBy("category_fold", month.alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("revenue"), F.min("ordered_at").alias("first"))
    first = F.min("first").over(Window.partitionBy("category_fold"))
    fresh = F.col("category_fold").isNotNull() & F.coalesce(first >= F.lit(new_from).cast("timestamp_ntz"), F.lit(True))
    sums = cells.withColumn("fresh", fresh).groupBy("year_month", F.expr(category_name("category_fold")).alias("category_name")) \
                .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
                     F.coalesce(F.sum(F.when(F.col("fresh"), F.col("revenue"))), F.lit(0)).alias("fresh"))
    of_month = F.sum("revenue").over(Window.partitionBy("year_month"))  # one row per category name
    return sums.select("year_month", "category_name", "orders", round_money(F.col("revenue")).alias("revenue"),
                       share_pct(F.col("revenue"), of_month).alias("pct_of_month"),
                       share_pct(F.col("fresh"), of_month).alias("pct_new_spellings"))


AMOUNT_STATUSES = ("agrees", "agrees_as_thousands", "not_checkable", "disagrees")


def reconcile_order_amounts(orders: DataFrame) -> DataFrame:
    """Order lines by whether the net amount is gross less discount, read as it is or with its dots as
    thousands marks, and the revenue before and after that is settled."""
    text = P.money_text("net_amount")
    lines = orders.selectExpr(
        as_(P.money("net_amount"), "net"), as_(P.money("net_amount", dot="thousands"), "grouped"),
        as_(f"{P.money('gross_amount')} - {P.money('discount_amount')}", "expected"),
        as_(f"{text} RLIKE {lit(P.AMBIGUOUS_AMOUNT)}", "ambiguous"))
    status = F.when(F.col("net") == F.col("expected"), "agrees") \
              .when(F.col("ambiguous") & (F.col("grouped") == F.col("expected")), "agrees_as_thousands") \
              .when(F.col("net").isNull() | F.col("expected").isNull(), "not_checkable").otherwise("disagrees")
    settled = F.when(F.col("status") == "agrees_as_thousands", F.col("expected")).otherwise(F.col("net"))
    sums = lines.withColumn("status", status).groupBy("status").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net").alias("revenue"), F.sum(settled).alias("settled"))
    every = orders.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, AMOUNT_STATUSES))).alias("status"))
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)")
    return every.join(sums, "status", "left").select("status", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                                                     money("revenue").alias("revenue"), money("settled").alias("settled_revenue"))
