"""Business reports over the star.

Every report aggregates the fact first -- by store, category, date key or
channel, with map-side partial aggregation so a hot store costs nothing extra --
and only then joins the small aggregated rows to dimensions.  Sums and counts
stay exact until the final projection, where means, shares and money are
rounded half up once.  Shares always divide by the whole fact's revenue or
rows, including rows no dimension reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.numeric import mean_of, round_money, round_ratio, share_pct
from martkit.operators.aggregate import means, resum, sum_count, unpivot_row
from martkit.plans import rules as R
from martkit.plans.warehouse import Star, category_group, category_name

LAGS = list(R.LAGS)
STAGE_LAGS = [lag for _, lag in R.STAGES]


def _total(df: DataFrame, col: str, alias: str) -> DataFrame:
    """A one-row total to cross join (one row, so its broadcast is bounded)."""
    return F.broadcast(df.agg(F.sum(col).alias(alias)))


# ------------------------------------------------------------- store level


def store_measures(star: Star) -> DataFrame:
    """One row per store key reached by the fact with exact sums and counts."""
    def build():
        f = star.fact(store=True, category=False)
        return f.groupBy("store_key").agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("item_count").alias("items"),
            F.sum("net_amount").alias("revenue"),
            F.count("net_amount").alias("n_amount"),
            F.count_if(F.col("delivery_date_key") == -1).alias("open"),
            *sum_count(LAGS))
    return star.memo("store_measures", build)


def _store_attrs(star: Star, *cols: str) -> DataFrame:
    return star.store_dim.select("store_key", *cols)


# ------------------------------------------------------------- lead time


def lead_time_overall(star: Star) -> DataFrame:
    f = star.fact(store=False, category=False)
    agg = f.agg(F.count(F.lit(1)).alias("orders"), *sum_count(LAGS))
    return agg.select(F.lit(R.NETWORK).alias("segment"), F.col("orders").cast("long"), *means(LAGS))


def _by_band(star: Star) -> DataFrame:
    per_store = store_measures(star)
    return per_store.join(_store_attrs(star, "size_band"), "store_key") \
        .groupBy("size_band").agg(F.sum("orders").alias("orders"), *resum(LAGS),
                                  F.sum("open").alias("open"))


def lead_time_by_size_band(star: Star) -> DataFrame:
    out = _by_band(star).select("size_band", F.col("orders").cast("long"), *means(LAGS))
    return out.orderBy(F.col("avg_days_total").desc_nulls_last(), "size_band")


def lead_time_populations(star: Star) -> DataFrame:
    f = star.fact(store=False, category=False)
    agg = f.agg(F.count(F.lit(1)).alias("_rows"),
                *[F.count(c).alias(f"_m_{c}") for c in LAGS],
                *[F.count_if(F.col(c) < 0).alias(f"_neg_{c}") for c in LAGS])
    items = [(c, [F.col(f"_m_{c}").cast("long"), share_pct(F.col(f"_m_{c}"), F.col("_rows")),
                  F.col(f"_neg_{c}").cast("long")]) for c in LAGS]
    return unpivot_row(agg, "lag", items, ["measured", "pct_measured", "negative"])


def _slowest_stage(prefix: str = "s_", count_prefix: str = "n_") -> Column:
    """Struct (stage, s, n) of the stage with the largest mean s/n; earlier stage on
    ties; NULL when no stage has a value.

    The stages are folded left to right with the ``aggregate`` higher-order
    function, comparing means exactly by cross multiplication in decimals, so the
    expression grows linearly with the number of stages.
    """
    cands = ", ".join(
        f"CASE WHEN `{count_prefix}{lag}` > 0 THEN named_struct('stage', '{stage}', "
        f"'s', CAST(`{prefix}{lag}` AS decimal(38,0)), 'n', CAST(`{count_prefix}{lag}` AS decimal(38,0))) END"
        for stage, lag in R.STAGES)
    return F.expr(
        f"aggregate(array({cands}), CAST(NULL AS struct<stage: string, s: decimal(38,0), n: decimal(38,0)>), "
        "(best, x) -> CASE WHEN x IS NULL THEN best WHEN best IS NULL THEN x "
        "WHEN x.s * best.n > best.s * x.n THEN x ELSE best END)")


def _bottleneck_rows(df: DataFrame, segment: Column) -> DataFrame:
    b = _slowest_stage()
    st, tn = F.col("s_days_total").cast("decimal(38,0)"), F.col("n_days_total").cast("decimal(38,0)")
    return df.select(segment.alias("segment"), b.alias("_b"), "s_days_total", "n_days_total") \
        .where(F.col("_b").isNotNull()) \
        .select("segment", F.col("_b.stage").alias("stage"),
                mean_of(F.col("_b.s"), F.col("_b.n")).alias("avg_days"),
                mean_of(F.col("s_days_total"), F.col("n_days_total")).alias("avg_days_total"),
                round_ratio(F.col("_b.s") * tn * 100, F.col("_b.n") * st).alias("pct_of_total"))


def bottleneck_stage(star: Star) -> DataFrame:
    """Network and per-band rows from one ``rollup`` over the per-store sums, so the
    fact is aggregated once for both levels."""
    per_store = store_measures(star).join(_store_attrs(star, "size_band"), "store_key")
    rolled = per_store.rollup("size_band").agg(*resum(LAGS), F.grouping_id().alias("_g"))
    segment = F.when(F.col("_g") == 1, F.lit(R.NETWORK)).otherwise(F.col("size_band"))
    return _bottleneck_rows(rolled, segment)


def lead_time_percentiles(star: Star, quantiles=(0.5, 0.9)) -> DataFrame:
    """Exact percentiles of total days from a histogram.

    Delivery days are small integers, so the fact is reduced to counts per
    (store, days) with map-side combining, mapped to bands, and the value at
    position ``ceil(q * n)`` is found from running counts over the few distinct
    day values of each segment: exact, and the rows never gather in one task.
    """
    f = star.fact(store=True, category=False)
    per_store = f.groupBy("store_key", "days_total").agg(F.count(F.lit(1)).alias("n")) \
        .join(_store_attrs(star, "size_band"), "store_key")
    # One rollup gives both the per-band and the network histogram.
    rolled = per_store.rollup("days_total", "size_band").agg(F.sum("n").alias("n"),
                                                             F.grouping_id().alias("_g"))
    h = rolled.where(F.col("_g") != 3).select(
        F.when(F.col("_g") == 1, F.lit(R.NETWORK)).otherwise(F.col("size_band")).alias("segment"),
        "days_total", "n")
    # A segment without deliveries keeps its row: open orders stay in, but count for nothing.
    h = h.withColumn("n", F.when(F.col("days_total").isNotNull(), F.col("n")).otherwise(0))
    w = Window.partitionBy("segment")
    h = h.select("segment", "days_total", "n",
                 F.sum("n").over(w.orderBy("days_total").rowsBetween(
                     Window.unboundedPreceding, Window.currentRow)).alias("cum"),
                 F.sum("n").over(w).alias("delivered"))
    picks = []
    for q in quantiles:
        k = F.ceil(F.col("delivered") * F.lit(q).cast("decimal(10,4)"))
        picks.append(F.min(F.when(F.col("cum") >= k, F.col("days_total")))
                     .cast("int").alias(f"p{int(round(q * 100))}_days_total"))
    return h.groupBy("segment").agg(F.max("delivered").cast("long").alias("delivered"), *picks)


# ------------------------------------------------------------- revenue mix


def _category_sums(star: Star) -> DataFrame:
    """Orders, items and revenue per category spelling, with the spelling's category.  The
    rules run once per spelling, and the order lines are read once."""
    per_spelling = star.lines.groupBy("category_fold").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("item_count").alias("items"),
        F.sum("net_amount").alias("revenue"))
    return per_spelling.select("orders", "items", "revenue",
                               F.expr(category_name("category_fold")).alias("category_name"),
                               F.expr(category_group("category_fold")).alias("category_group"))


def revenue_by_category(star: Star) -> DataFrame:
    grouped = _category_sums(star).groupBy("category_name", "category_group").agg(
        F.sum("orders").alias("orders"), F.sum("items").alias("items"),
        F.sum("revenue").alias("revenue"))
    # Category names come from a fixed rule list, so this window sees a handful of rows.
    total = F.sum("revenue").over(Window.partitionBy())
    return grouped.select(
        "category_name", "category_group", F.col("orders").cast("long"),
        F.col("items").cast("long"), round_money(F.col("revenue")).alias("revenue"),
        share_pct(F.col("revenue"), total).alias("pct_of_total"),
        F.col("revenue").alias("_rev")).orderBy(F.col("_rev").desc_nulls_last()).drop("_rev")


def _size_category(star: Star) -> DataFrame:
    f = star.fact(store=True, category=True)
    per_key = f.groupBy("store_key", "category_key").agg(F.sum("net_amount").alias("revenue"))
    return per_key.join(_store_attrs(star, "size_band"), "store_key") \
        .join(star.category_dim.select("category_key", "category_name"), "category_key") \
        .groupBy("size_band", "category_name").agg(F.sum("revenue").alias("revenue"))


def revenue_by_size_category(star: Star) -> DataFrame:
    return _size_category(star).select(
        "size_band", "category_name", round_money(F.col("revenue")).alias("revenue"),
        F.col("revenue").alias("_rev")) \
        .orderBy("size_band", F.col("_rev").desc_nulls_last()).drop("_rev")


def category_rank_by_size(star: Star) -> DataFrame:
    w = Window.partitionBy("size_band").orderBy(F.col("revenue").desc_nulls_last())
    return _size_category(star).select(
        "size_band", "category_name", round_money(F.col("revenue")).alias("revenue"),
        F.rank().over(w).cast("int").alias("rank")) \
        .withColumn("is_leader", F.col("rank") == 1)


def category_rollup(star: Star) -> DataFrame:
    rolled = _category_sums(star).rollup("category_group", "category_name").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
        F.grouping_id().alias("_g"))
    all_rows = F.sum(F.when(F.col("_g") == 3, F.col("orders"))).over(Window.partitionBy())
    all_rev = F.sum(F.when(F.col("_g") == 3, F.col("revenue"))).over(Window.partitionBy())
    level = F.when(F.col("_g") == 0, "category").when(F.col("_g") == 1, "group").otherwise("total")
    return rolled.select(
        level.alias("level"), "category_group", "category_name", F.col("orders").cast("long"),
        round_money(F.col("revenue")).alias("revenue"),
        share_pct(F.col("orders"), all_rows).alias("pct_orders"),
        share_pct(F.col("revenue"), all_rev).alias("pct_revenue"))


# ------------------------------------------------------------- channels


def _channel_sums(star: Star) -> DataFrame:
    f = star.fact(store=False, category=False)
    yes, no = F.col("discount") == R.YES, F.col("discount") == R.NO
    return f.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("revenue"),
        F.count_if(yes).alias("discounted_orders"),
        F.sum(F.when(yes, F.col("net_amount"))).alias("s_yes"),
        F.count(F.when(yes, F.col("net_amount"))).alias("n_yes"),
        F.sum(F.when(no, F.col("net_amount"))).alias("s_no"),
        F.count(F.when(no, F.col("net_amount"))).alias("n_no"))


def discount_effect_by_channel(star: Star) -> DataFrame:
    c = _channel_sums(star)
    # Channel labels come from a fixed rule list: the window sees at most six rows.
    total = F.sum("revenue").over(Window.partitionBy())
    sy, ny = F.col("s_yes"), F.col("n_yes").cast("decimal(38,0)")
    sn, nn = F.col("s_no"), F.col("n_no").cast("decimal(38,0)")
    diff = round_ratio(sy * nn - sn * ny, ny * nn)
    return c.select(
        "channel", F.col("orders").cast("long"), round_money(F.col("revenue")).alias("revenue"),
        share_pct(F.col("revenue"), total).alias("pct_of_revenue"),
        F.col("discounted_orders").cast("long"),
        mean_of(sy, F.col("n_yes")).alias("avg_ticket_discounted"),
        mean_of(sn, F.col("n_no")).alias("avg_ticket_full"),
        diff.alias("ticket_difference"), F.col("revenue").alias("_rev")) \
        .orderBy(F.col("_rev").desc_nulls_last()).drop("_rev")


def channel_comparison(star: Star) -> DataFrame:
    c = _channel_sums(star)
    group = F.when(F.col("channel").isin(list(R.DIGITAL_CHANNELS)), R.DIGITAL_GROUP) \
        .otherwise(F.col("channel"))
    c = c.withColumn("channel_group", group)
    total = F.sum("revenue").over(Window.partitionBy())
    group_rev = F.sum("revenue").over(Window.partitionBy("channel_group"))
    sy, ny = F.col("s_yes"), F.col("n_yes").cast("decimal(38,0)")
    sn, nn = F.col("s_no"), F.col("n_no").cast("decimal(38,0)")
    ratio = F.when((ny > 0) & (nn > 0), round_ratio(sy * nn, ny * sn))
    return c.select("channel", "channel_group", ratio.alias("ticket_ratio"),
                    share_pct(F.col("revenue"), total).alias("pct_of_revenue"),
                    share_pct(group_rev, total).alias("group_pct_of_revenue"))


# ------------------------------------------------------------- allocation


def store_area_contributions(star: Star) -> DataFrame:
    """(store_key, store_code, area_key, weight, store revenue, allocated) for every
    bridge row of a register store that has fact rows."""
    per_store = store_measures(star).where(F.col("store_key") != -1) \
        .select("store_key", "revenue")
    codes = _store_attrs(star, "store_code").where(F.col("store_key") != -1)
    return per_store.join(codes, "store_key").join(star.bridge, "store_code") \
        .select("store_key", "store_code", "area_key", "weight", "revenue",
                (F.col("revenue") * F.col("weight")).alias("allocated"))


def _allocated_by_area(star: Star) -> DataFrame:
    return store_area_contributions(star).groupBy("area_key") \
        .agg(F.sum("allocated").alias("allocated"))


def allocated_revenue_by_area(star: Star) -> DataFrame:
    total = _total(store_measures(star), "revenue", "_total")
    areas = star.area_dim.where(F.col("area_key") != -1)
    out = _allocated_by_area(star).join(areas, "area_key").crossJoin(total)
    return out.select(
        F.col("area_key").cast("long"), "area_name", "division", "households",
        round_money(F.col("allocated")).alias("allocated_revenue"),
        share_pct(F.col("allocated"), F.col("_total")).alias("pct_of_total"),
        round_ratio(F.col("allocated"), F.col("households")).alias("revenue_per_household"),
        F.col("allocated").alias("_a")).orderBy(F.col("_a").desc_nulls_last()).drop("_a")


def allocated_revenue_rollup(star: Star) -> DataFrame:
    total = _total(store_measures(star), "revenue", "_total")
    contrib = store_area_contributions(star).join(
        star.area_dim.select("area_key", "area_code", "division"), "area_key")
    rolled = contrib.rollup("division", "area_code").agg(
        F.sum("allocated").alias("allocated"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "area").when(F.col("_g") == 1, "division").otherwise("total")
    return rolled.crossJoin(total).select(
        level.alias("level"), "division", "area_code",
        round_money(F.col("allocated")).alias("allocated_revenue"),
        share_pct(F.col("allocated"), F.col("_total")).alias("pct_of_total"))


def area_store_contributions(star: Star) -> DataFrame:
    contrib = store_area_contributions(star)
    by_area = contrib.groupBy("area_key").agg(F.sum("allocated").alias("_area_total"))
    return contrib.join(by_area, "area_key") \
        .join(star.area_dim.select("area_key", "area_code", "area_name"), "area_key") \
        .select("area_code", "store_code", "area_name", F.col("weight").cast("decimal(6,4)"),
                round_money(F.col("revenue")).alias("store_revenue"),
                round_money(F.col("allocated")).alias("allocated_revenue"),
                share_pct(F.col("allocated"), F.col("_area_total")).alias("pct_of_area"))


def market_gap(star: Star) -> DataFrame:
    """Areas ranked by how far their share of pet households exceeds their share
    of revenue.  Totals are one-row aggregates; only the rank is a window over all areas."""
    total = _total(store_measures(star), "revenue", "T")
    areas = star.area_dim.where(F.col("area_key") != -1) \
        .select("area_key", "area_code", "area_name", "households")
    alloc = _allocated_by_area(star).withColumn("_reached", F.lit(True))
    households = areas.agg(F.sum("households").alias("H"))
    a = areas.join(alloc, "area_key", "left").crossJoin(total).crossJoin(households)
    a = a.withColumn("A", F.when(F.col("_reached"), F.col("allocated"))
                     .otherwise(F.lit(0).cast("decimal(38,6)")))
    hh = F.col("households").cast("decimal(38,0)")
    H = F.col("H").cast("decimal(38,0)")
    T, A = F.col("T"), F.col("A")
    # gap = 100*hh/H - 100*A/T = 100*(hh*T - A*H) / (H*T); ranked on that exact value.
    gap_num = (hh * T - A * H) * 100
    gap_den = H * T
    rank_key = F.when(hh.isNotNull() & (gap_den != 0), gap_num * F.signum(gap_den))
    a = a.withColumn("_rk", rank_key)
    ranked = a.withColumn("gap_rank", F.when(
        F.col("_rk").isNotNull(),
        F.rank().over(Window.orderBy(F.col("_rk").desc_nulls_last()))).cast("int"))
    return ranked.select(
        "area_code", "area_name", round_money(A).alias("allocated_revenue"),
        share_pct(A, T).alias("pct_revenue"),
        share_pct(hh, H).alias("pct_households"),
        round_ratio(A, hh).alias("revenue_per_household"),
        F.when(hh.isNotNull(), round_ratio(T, H)).alias("network_per_household"),
        F.when(hh.isNotNull(), round_ratio(gap_num, gap_den)).alias("gap"),
        "gap_rank")


def bridge_coverage(star: Star) -> DataFrame:
    per_area = star.bridge.groupBy("area_key").agg(
        F.count_distinct("store_code").alias("stores_serving"), F.max("weight").alias("max_weight"))
    areas = star.area_dim.where(F.col("area_key") != -1).select("area_key", "area_code", "area_name")
    out = areas.join(per_area, "area_key", "left")
    return out.select(
        "area_code", "area_name",
        F.coalesce("stores_serving", F.lit(0)).cast("long").alias("stores_serving"),
        F.col("max_weight").cast("decimal(6,4)"),
        F.coalesce(F.col("max_weight") > F.lit(R.DEDICATED_WEIGHT).cast("decimal(6,4)"),
                   F.lit(False)).alias("has_dedicated_store"))


def reconcile_allocation(star: Star) -> DataFrame:
    per_store = store_measures(star).select("store_key", "revenue")
    codes = _store_attrs(star, "store_code")
    bridged = star.bridge.select("store_code").distinct()
    with_code = per_store.join(codes, "store_key", "left")
    unallocated = with_code.join(bridged, "store_code", "left_anti").where(F.col("store_key") != -1) \
        .unionByName(with_code.where(F.col("store_key") == -1)) \
        .agg(F.sum("revenue").alias("unallocated"))
    allocated = store_area_contributions(star).agg(F.sum("allocated").alias("allocated"))
    total = per_store.agg(F.sum("revenue").alias("total"))
    row = total.crossJoin(allocated).crossJoin(unallocated)
    diff = (F.coalesce(F.col("allocated"), F.lit(0)) + F.coalesce(F.col("unallocated"), F.lit(0))
            - F.coalesce(F.col("total"), F.lit(0)))
    return row.select(
        F.col("total").cast("decimal(38,2)").alias("total_revenue"),
        F.col("allocated").cast("decimal(38,6)").alias("allocated_revenue"),
        F.col("unallocated").cast("decimal(38,2)").alias("unallocated_revenue"),
        diff.cast("decimal(38,6)").alias("difference"),
        (diff == 0).alias("ok"))


# ------------------------------------------------------------- stores


def _penetration(star: Star) -> DataFrame:
    per_store = store_measures(star).where(F.col("store_key") != -1)
    stores = _store_attrs(star, "store_code", "store_name", "city", "size_band", "population")
    return per_store.join(stores, "store_key")


def _rate(items: Column, population: Column) -> Column:
    return round_ratio(items * 1000, population)


def store_penetration(star: Star) -> DataFrame:
    p = _penetration(star)
    return p.select(
        "store_code", "store_name", "city", "size_band", "population",
        F.col("items").cast("long").alias("items_sold"),
        _rate(F.col("items"), F.col("population")).alias("items_per_1000"),
        round_money(F.col("revenue")).alias("revenue"),
        mean_of(F.col("s_days_total"), F.col("n_days_total")).alias("avg_days_total"),
    ).orderBy(F.col("items_per_1000").asc_nulls_last(), "store_code")


def penetration_extremes(star: Star, low: int = 6, high: int = 5) -> DataFrame:
    """Both ends of the penetration ranking.  ``orderBy().limit(k)`` plans a
    distributed top-k (each task keeps k rows), so no stage sorts every store."""
    p = _penetration(star).where(F.col("population").isNotNull() & (F.col("population") != 0)
                                 & F.col("items").isNotNull())
    p = p.withColumn("_r", F.col("items").cast("double") / F.col("population").cast("double"))
    cols = ["store_code", "store_name", "city", "size_band", "population",
            F.col("items").cast("long").alias("items_sold"),
            _rate(F.col("items"), F.col("population")).alias("items_per_1000"),
            mean_of(F.col("s_days_total"), F.col("n_days_total")).alias("avg_days_total")]
    lo = p.orderBy(F.col("_r").asc(), "store_code").limit(low).select("_r", *cols) \
        .withColumn("end", F.lit("low")) \
        .withColumn("position", F.row_number().over(Window.orderBy(F.col("_r").asc(), "store_code")))
    hi = p.orderBy(F.col("_r").desc(), "store_code").limit(high).select("_r", *cols) \
        .withColumn("end", F.lit("high")) \
        .withColumn("position", F.row_number().over(Window.orderBy(F.col("_r").desc(), "store_code")))
    out = ["end", F.col("position").cast("int"), "store_code", "store_name", "city", "size_band",
           "population", "items_sold", "items_per_1000", "avg_days_total"]
    return lo.select(*out).unionByName(hi.select(*out))


def revenue_by_tier(star: Star) -> DataFrame:
    per_store = store_measures(star).select("store_key", "orders", "revenue")
    joined = per_store.join(_store_attrs(star, "store_code", "tier"), "store_key")
    by_tier = joined.groupBy("tier").agg(F.count_distinct("store_code").alias("stores"),
                                         F.sum("orders").alias("orders"),
                                         F.sum("revenue").alias("revenue"))
    # Tiers are a handful of franchise levels, so this window sees a handful of rows.
    total = F.sum("revenue").over(Window.partitionBy())
    return by_tier.select("tier", F.col("stores").cast("long"), F.col("orders").cast("long"),
                          round_money(F.col("revenue")).alias("revenue"),
                          share_pct(F.col("revenue"), total).alias("pct_of_total"),
                          F.col("revenue").alias("_rev")) \
        .orderBy(F.col("_rev").desc_nulls_last()).drop("_rev")


def store_scorecard(star: Star) -> DataFrame:
    stores = star.store_dim.where(F.col("store_key") != -1) \
        .select("store_key", "store_code", "size_band", "population")
    s = stores.join(store_measures(star), "store_key", "left")
    stage = _slowest_stage()
    return s.select(
        "store_code", "size_band", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        round_money(F.col("revenue")).alias("revenue"),
        share_pct(F.col("open"), F.col("orders")).alias("pct_open"),
        mean_of(F.col("s_days_to_dispatch"), F.col("n_days_to_dispatch")).alias("avg_days_to_dispatch"),
        mean_of(F.col("s_days_total"), F.col("n_days_total")).alias("avg_days_total"),
        _rate(F.col("items"), F.col("population")).alias("items_per_1000"),
        stage["stage"].alias("bottleneck_stage"))


# ------------------------------------------------------------- network


def completeness_report(star: Star) -> DataFrame:
    f = star.fact(store=True, category=False)
    return completeness_from_fact(f)


COMPLETENESS_ITEMS = ("no_store", "open_delivery", "no_item_count", "no_net_amount", "no_channel",
                      "no_discount_flag")


def completeness_conditions() -> list[tuple[str, Column]]:
    """The six overlapping reasons a fact row is left out of some report."""
    return [
        ("no_store", F.col("store_key") == -1),
        ("open_delivery", F.col("delivery_date_key") == -1),
        ("no_item_count", F.col("item_count").isNull()),
        ("no_net_amount", F.col("net_amount").isNull()),
        ("no_channel", F.col("channel") == R.UNKNOWN),
        ("no_discount_flag", F.col("discount") == R.UNKNOWN),
    ]


def completeness_counts(fact: DataFrame) -> DataFrame:
    """One row: all rows and the rows meeting each completeness item."""
    return fact.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(cond).alias(f"_{name}") for name, cond in completeness_conditions()])


def completeness_from_counts(counts: DataFrame) -> DataFrame:
    items = [(name, [F.col(f"_{name}").cast("long"), share_pct(F.col(f"_{name}"), F.col("_rows"))])
             for name in COMPLETENESS_ITEMS]
    return unpivot_row(counts, "item", items, ["orders", "pct"])


def completeness_from_fact(fact: DataFrame) -> DataFrame:
    return completeness_from_counts(completeness_counts(fact))


def network_totals(star: Star) -> DataFrame:
    s = store_measures(star)
    return s.agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("items").cast("long").alias("items"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        (F.sum("orders") - F.sum("open")).cast("long").alias("delivered_orders"),
        F.sum("open").cast("long").alias("open_orders"),
        F.count_if(F.col("store_key") != -1).cast("long").alias("stores_with_orders"),
        mean_of(F.sum("revenue"), F.sum("n_amount")).alias("avg_ticket"))


def _by_date_key(star: Star, key: str, where: Column | None = None) -> DataFrame:
    f = star.fact(store=False, category=False)
    if where is not None:
        f = f.where(where)
    return f.groupBy(F.col(key).alias("date_key")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("revenue"),
        F.count("net_amount").alias("n_amount"),
        F.count_if(F.col("discount") == R.YES).alias("discounted"), *sum_count(LAGS))


def revenue_by_month(star: Star) -> DataFrame:
    per_day = _by_date_key(star, "order_date_key")
    months = per_day.join(star.date_dim.select("date_key", "year_month"), "date_key") \
        .groupBy("year_month").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
                                   F.sum("n_amount").alias("n"), F.sum("discounted").alias("d"))
    return months.select("year_month", F.col("orders").cast("long"),
                         round_money(F.col("revenue")).alias("revenue"),
                         mean_of(F.col("revenue"), F.col("n")).alias("avg_ticket"),
                         F.col("d").cast("long").alias("discounted_orders")).orderBy("year_month")


def deliveries_by_month(star: Star) -> DataFrame:
    per_day = _by_date_key(star, "delivery_date_key", F.col("delivery_date_key") != -1)
    months = per_day.join(star.date_dim.select("date_key", "year_month"), "date_key") \
        .groupBy("year_month").agg(F.sum("orders").alias("orders"),
                                   *resum(["days_total", "days_to_deliver"]))
    return months.select("year_month", F.col("orders").cast("long").alias("delivered_orders"),
                         *means(["days_total", "days_to_deliver"])).orderBy("year_month")


def orders_by_weekday(star: Star) -> DataFrame:
    per_day = _by_date_key(star, "order_date_key")
    days = per_day.join(star.date_dim.select("date_key", "weekday_name", "is_weekend"), "date_key") \
        .groupBy("weekday_name", "is_weekend").agg(
            F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
            F.sum("n_amount").alias("n"))
    # At most eight weekday labels, so the window sees at most eight rows.
    all_rows = F.sum("orders").over(Window.partitionBy())
    return days.select("weekday_name", "is_weekend", F.col("orders").cast("long"),
                       round_money(F.col("revenue")).alias("revenue"),
                       share_pct(F.col("orders"), all_rows).alias("pct_orders"),
                       mean_of(F.col("revenue"), F.col("n")).alias("avg_ticket"))


def open_orders_by_stage(star: Star) -> DataFrame:
    f = star.fact(store=True, category=False)
    last = (F.when(F.col("dispatched").isNotNull(), "dispatched")
             .when(F.col("invoiced").isNotNull(), "invoiced")
             .when(F.col("picked").isNotNull(), "picked").otherwise("none"))
    open_rows = F.col("delivery_date_key") == -1
    per_store = f.groupBy("store_key", F.when(open_rows, last).alias("last_stage")) \
        .agg(F.count(F.lit(1)).alias("n"))
    banded = per_store.join(_store_attrs(star, "size_band"), "store_key") \
        .groupBy("size_band", "last_stage").agg(F.sum("n").alias("n"))
    # One row per (band, stage): a handful of rows per band.
    band_rows = F.sum("n").over(Window.partitionBy("size_band"))
    return banded.select("size_band", "last_stage", F.col("n").cast("long").alias("orders"),
                         share_pct(F.col("n"), band_rows).alias("pct_of_band")) \
        .where(F.col("last_stage").isNotNull())


AGE_BUCKETS = ((7, "0-7"), (14, "8-14"), (30, "15-30"))  # (inclusive upper days, label)
AGE_OLDEST = "31+"


def open_orders_aging(star: Star) -> DataFrame:
    """How long open deliveries have been waiting, per store size band.

    For every fact row still open (delivery date key -1), the age is the number
    of days from its last reached milestone (dispatch, invoice, pick, ERP entry,
    else the order date) to the extract's cut-off, the latest valid order date
    of the whole extract.  Ages fall in buckets 0-7, 8-14, 15-30 and 31+ days;
    a row with no date at all is 'unknown'.  pct_of_open is the bucket's share
    of the band's open rows.  The cut-off is a one-row aggregate joined to every
    row; the rows are counted per (store, bucket) before the store dimension is
    joined.
    """
    f = star.fact(store=True, category=False)
    cutoff = F.broadcast(star.lines.agg(F.max(F.to_date("ordered_at")).alias("_cutoff")))
    last = F.coalesce("dispatched", "invoiced", "picked", "erp_day", F.to_date("ordered_at"))
    age = F.datediff(F.col("_cutoff"), last)
    bucket = F.when(age.isNull(), F.lit("unknown"))
    for upper, label in AGE_BUCKETS:
        bucket = bucket.when(age <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(AGE_OLDEST))
    per_store = f.where(F.col("delivery_date_key") == -1).crossJoin(cutoff) \
        .groupBy("store_key", bucket.alias("age_bucket")).agg(F.count(F.lit(1)).alias("n"))
    banded = per_store.join(_store_attrs(star, "size_band"), "store_key") \
        .groupBy("size_band", "age_bucket").agg(F.sum("n").alias("n"))
    # A handful of buckets per band, so the band window sees a handful of rows.
    band_open = F.sum("n").over(Window.partitionBy("size_band"))
    return banded.select("size_band", "age_bucket", F.col("n").cast("long").alias("orders"),
                         share_pct(F.col("n"), band_open).alias("pct_of_open"))
