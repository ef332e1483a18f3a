"""The star schema: calendar, store, category and area dimensions, the weighted
store-area bridge and the order fact, all derived from the staging extracts.

Each builder is lazy.  :class:`Star` ties them together for one load so the
reports and checks can share them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import parse as P
from martkit.functions import text as T
from martkit.functions.sql import as_, col, lit
from martkit.operators.joins import apply_lookup, bounded_broadcast, prepare_lookup
from martkit.operators.keys import add_unknown_member, dense_keys, first_line_per_key
from martkit.plans import rules as R
from martkit.sources.staging import STORE_COLUMNS, Staging

# ---------------------------------------------------------------- line cleaning
# Rules as SQL text over an input expression; see martkit.functions.


def discount_label(x: str) -> str:
    return T.match_flag(x, R.DISCOUNT_SETS, R.UNKNOWN)


def channel_label(x: str) -> str:
    return T.classify_keywords(T.fold(T.trim_spaces(x)), R.CHANNEL_RULES, R.UNKNOWN)


def category_name(folded: str) -> str:
    return T.classify_keywords(folded, R.CATEGORY_RULES, R.UNKNOWN, 0)


def category_group(folded: str) -> str:
    return T.classify_keywords(folded, R.CATEGORY_RULES, R.UNKNOWN, 1)


def store_match_name(x: str) -> str:
    return T.clean_name(x, R.STORE_NAME_STRIP)


def size_band(floor_area: str) -> str:
    return (f"CASE WHEN {floor_area} < {R.SMALL_BELOW} THEN {lit(R.SIZE_SMALL)} "
            f"WHEN {floor_area} <= {R.MEDIUM_UP_TO} THEN {lit(R.SIZE_MEDIUM)} "
            f"WHEN {floor_area} > {R.MEDIUM_UP_TO} THEN {lit(R.SIZE_LARGE)} "
            f"ELSE {lit(R.UNKNOWN)} END")


MILESTONE_EXPRS = (
    as_(f"to_date({P.us_timestamp('erp_at')})", "erp_day"),
    as_(P.iso_date("picked_on"), "picked"),
    as_(P.iso_date("invoiced_on"), "invoiced"),
    as_(P.iso_date("dispatched_on"), "dispatched"),
    as_(P.iso_date("delivered_on"), "delivered"),
)

#: Whole calendar days between consecutive milestones and from ERP entry to
#: delivery; NULL when either end is missing, negative values kept.
LAG_EXPRS = (
    "datediff(picked, erp_day) AS days_to_pick",
    "datediff(invoiced, picked) AS days_to_invoice",
    "datediff(dispatched, invoiced) AS days_to_dispatch",
    "datediff(delivered, dispatched) AS days_to_deliver",
    "datediff(delivered, erp_day) AS days_total",
)


def lag_columns() -> list[Column]:
    return [F.expr(e) for e in LAG_EXPRS]


def milestone_columns(df: DataFrame) -> list[Column]:
    """ERP day and the four milestone dates of an order line."""
    return [F.expr(e) for e in MILESTONE_EXPRS]


def order_lines(orders: DataFrame, *more: str) -> DataFrame:
    """Every order line typed, one row per line, without dimension keys; the columns ``more`` stay as they are.

    Columns: order_number, ordered_at, erp_day, picked, invoiced, dispatched,
    delivered, store_name (raw), store_code (raw), store_match_name, category
    (raw), category_fold, discount, channel, item_count, net_amount, amount_text
    (symbol and spaces removed), order_date_key, delivery_date_key and the five
    lags.  Unused columns are pruned by the optimizer, so a report pays only for
    what it reads.  Both projections are SQL text, parsed in one call each.
    """
    typed = orders.selectExpr(
        as_(T.trim_spaces("order_number"), "order_number"),
        as_(P.us_timestamp("ordered_at"), "ordered_at"),
        *MILESTONE_EXPRS,
        "store_name",
        "store_code",
        as_(store_match_name("store_name"), "store_match_name"),
        "category",
        as_(T.fold("category"), "category_fold"),
        as_(discount_label("discount"), "discount"),
        as_(channel_label("channel"), "channel"),
        as_(P.integer("item_count"), "item_count"),
        as_(P.money("net_amount"), "net_amount"),
        as_(P.money_text("net_amount"), "amount_text"),
        *more,
    )
    return typed.selectExpr(
        "*",
        as_(P.date_key("to_date(ordered_at)"), "order_date_key"),
        as_(P.date_key("delivered"), "delivery_date_key"),
        *LAG_EXPRS,
    )


# ------------------------------------------------------------------ dimensions


def date_dimension_between(spark, lo: Column, hi: Column, bounds: DataFrame) -> DataFrame:
    days = bounds.select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("date"))
    month_names = F.array(*[F.lit(m) for m in R.MONTH_NAMES])
    weekday_names = F.array(*[F.lit(d) for d in R.WEEKDAY_NAMES])
    dim = days.select(
        F.expr(P.date_key("date", None)).cast("int").alias("date_key"),
        F.col("date"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        F.element_at(month_names, F.month("date")).alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.element_at(weekday_names, F.weekday("date") + 1).alias("weekday_name"),
        F.when(F.weekday("date") >= 5, R.WEEKEND_YES).otherwise(R.WEEKEND_NO).alias("is_weekend"),
    )
    return add_unknown_member(dim, {
        "date_key": -1, "year_month": R.UNKNOWN_CODE, "month_name": R.UNKNOWN,
        "weekday_name": R.UNKNOWN, "is_weekend": R.UNKNOWN_CODE})


def date_dimension(lines: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest valid order or delivery
    date, days without orders included, plus the unknown member (-1).

    The range comes from one global min/max aggregate (partial per task), and the
    days are generated from that single row, so the work is bounded by the
    calendar span, not by the number of orders.
    """
    bounds = lines.agg(
        F.least(F.min(F.to_date("ordered_at")), F.min("delivered")).alias("lo"),
        F.greatest(F.max(F.to_date("ordered_at")), F.max("delivered")).alias("hi"))
    return date_dimension_between(lines.sparkSession, F.col("lo"), F.col("hi"), bounds)


def store_dimension(stores: DataFrame) -> DataFrame:
    """One row per distinct trimmed store code plus the unknown member.

    Repeated lines of a code collapse to the one that sorts first column by column
    (a map-side combined ``min`` of a struct).  ``store_key`` is the rank of the
    code; ``match_key`` the cleaned name that order lines are matched on.
    """
    first = first_line_per_key(stores, col(T.trim_spaces("store_code")), list(STORE_COLUMNS),
                               "store_code")
    floor_area = P.integer("floor_area")
    typed = first.selectExpr(
        "store_code",
        as_(store_match_name("store_name"), "match_key"),
        *[as_(T.trim_spaces(c), c) for c in ("store_name", "city", "state", "region")],
        as_(P.grouped_integer("population"), "population"),
        as_(floor_area, "floor_area"),
        as_(size_band(floor_area), "size_band"),
        as_(T.trim_spaces("tier"), "tier"),
        as_(T.trim_spaces("format"), "format"),
    )
    keyed = dense_keys(typed, "store_code", "store_key")
    dim = keyed.select("store_key", "store_code", "match_key", "store_name", "city", "state",
                       "region", "population", "floor_area", "size_band", "tier", "format")
    return add_unknown_member(dim, {
        "store_key": -1, "store_code": R.UNKNOWN_CODE, "match_key": R.UNKNOWN.upper(),
        "store_name": R.UNKNOWN, "city": R.UNKNOWN, "state": R.UNKNOWN_CODE,
        "region": R.UNKNOWN, "size_band": R.UNKNOWN, "tier": R.UNKNOWN, "format": R.UNKNOWN})


def category_spellings(orders: DataFrame) -> DataFrame:
    """Distinct folded non-NULL categories with their binary-smallest raw spelling."""
    # A min over strings plans a sort-based aggregate, so the order lines are first
    # reduced to distinct (fold, spelling) pairs by a keys-only hash aggregate.
    # ``min_by(x, x)`` equals ``min(x)``; it is used because the optimizer drops a
    # distinct below a plain ``min`` as redundant, which would sort every line.
    pairs = orders.where(F.col("category").isNotNull()) \
        .select(col(T.fold("category")).alias("category_fold"), "category").distinct()
    return pairs.groupBy("category_fold").agg(
        F.min_by("category", "category").alias("raw_category"))


def classify_spellings(spellings: DataFrame) -> DataFrame:
    return spellings.selectExpr("category_key", "raw_category",
                                as_(category_name("category_fold"), "category_name"),
                                as_(category_group("category_fold"), "category_group"))


def category_dimension(orders: DataFrame) -> DataFrame:
    """One row per folded raw spelling, classified once per spelling by the
    ordered keyword rules, plus the unknown member (-1).

    The spellings are reduced with a map-side combined aggregate before any rule
    runs, so the rules run once per spelling instead of once per order line.
    """
    keyed = dense_keys(category_spellings(orders), "category_fold", "category_key")
    return add_unknown_member(classify_spellings(keyed), {
        "category_key": -1, "raw_category": R.UNKNOWN_CODE,
        "category_name": R.UNKNOWN, "category_group": R.UNKNOWN})


def area_dimension(store_areas: DataFrame) -> DataFrame:
    """Collapse the repeated store-area lines into one row per trimmed area code:
    the largest name, division and household count among its lines."""
    grouped = store_areas.selectExpr(
        as_(T.trim_spaces("area_code"), "area_code"), as_(T.trim_spaces("area_name"), "area_name"),
        as_(T.trim_spaces("division"), "division"),
        as_(P.grouped_integer("households"), "households"),
    ).groupBy("area_code").agg(F.max("area_name").alias("area_name"),
                               F.max("division").alias("division"),
                               F.max("households").alias("households"))
    keyed = dense_keys(grouped, "area_code", "area_key")
    dim = keyed.select("area_key", "area_code", "area_name", "division", "households")
    return add_unknown_member(dim, {"area_key": -1, "area_code": R.UNKNOWN_CODE,
                                    "area_name": R.UNKNOWN, "division": R.UNKNOWN})


def store_area_bridge(store_areas: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Weighted many-to-many link from natural store code to area key.

    Repeated lines of a pair give one row with the largest weight.  Store codes
    missing from the register stay, and weights are not renormalised.
    """
    areas = area_dim.where(F.col("area_key") != -1).select("area_code", "area_key")
    lines = store_areas.selectExpr(as_(T.trim_spaces("store_code"), "store_code"),
                                   as_(T.trim_spaces("area_code"), "area_code"),
                                   as_(P.decimal("weight", 6, 4), "weight"))
    return lines.join(bounded_broadcast(areas), "area_code") \
        .groupBy("store_code", "area_key").agg(F.max("weight").alias("weight")) \
        .select("store_code", F.col("area_key").cast("long"), F.col("weight").cast("decimal(6,4)"))


# ------------------------------------------------------------------------ fact


def store_lookup(store_dim: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cleaned store name -> store key, with the alias map folded in.

    A name that is an alias resolves to its canonical name's store; any other
    name to the store whose match key it is (the smallest key if several).  The
    result has one row per name, so joining order lines to it never repeats a line.
    """
    keys = store_dim.where((F.col("store_key") != -1) & F.col("match_key").isNotNull()) \
        .groupBy("match_key").agg(F.min("store_key").alias("store_key"))
    alias = aliases.select("alias_name", "canonical_name").where(F.col("alias_name").isNotNull())
    via_alias = alias.join(keys, alias["canonical_name"] == keys["match_key"], "left") \
        .select(F.col("alias_name").alias("name"), "store_key")
    direct = keys.join(alias, keys["match_key"] == alias["alias_name"], "left_anti") \
        .select(F.col("match_key").alias("name"), "store_key")
    return direct.unionByName(via_alias)


def category_lookup(category_dim: DataFrame) -> DataFrame:
    """Folded spelling -> category key, unknown member excluded."""
    return category_dim.where(F.col("category_key") != -1) \
        .selectExpr(as_(T.fold("raw_category"), "category_fold"), "category_key")


FACT_COLUMNS = ("order_number", "order_date_key", "delivery_date_key", "store_key",
                "category_key", "discount", "channel", "ordered_at", "item_count", "net_amount",
                "days_to_pick", "days_to_invoice", "days_to_dispatch", "days_to_deliver",
                "days_total")


def with_store_key(lines: DataFrame, prepared: DataFrame) -> DataFrame:
    """Store key of the line's cleaned name (aliases applied); -1 when none."""
    return apply_lookup(lines, prepared, "store_match_name", "store_key")


def with_category_key(lines: DataFrame, prepared: DataFrame) -> DataFrame:
    """Category key of the line's folded spelling; -1 when the category is NULL."""
    return apply_lookup(lines, prepared, "category_fold", "category_key")


def fact_projection(fact: DataFrame, *more: str) -> DataFrame:
    """The columns of the order fact, and ``more``."""
    return fact.select(
        "order_number", F.col("order_date_key").cast("int"), F.col("delivery_date_key").cast("int"),
        F.col("store_key").cast("long"), F.col("category_key").cast("long"), "discount", "channel",
        "ordered_at", "item_count", "net_amount", "days_to_pick", "days_to_invoice",
        "days_to_dispatch", "days_to_deliver", "days_total", *more)


class Star:
    """The dimensions and fact of one load, built lazily from its staging tables.

    ``fact(store=..., category=...)`` adds only the keys a caller needs: a report
    that never reads the category does not pay for the category lookup.
    """

    def __init__(self, staging: Staging):
        self.staging = staging
        self._memo: dict = {}

    def memo(self, key, build):
        """Build a derived DataFrame once per star (e.g. per-store sums shared by
        several parts of one report)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @cached_property
    def lines(self) -> DataFrame:
        return order_lines(self.staging.orders)

    @cached_property
    def store_dim(self) -> DataFrame:
        return store_dimension(self.staging.stores)

    @cached_property
    def category_dim(self) -> DataFrame:
        return category_dimension(self.staging.orders)

    @cached_property
    def area_dim(self) -> DataFrame:
        return area_dimension(self.staging.store_areas)

    @cached_property
    def bridge(self) -> DataFrame:
        return store_area_bridge(self.staging.store_areas, self.area_dim)

    @cached_property
    def date_dim(self) -> DataFrame:
        return date_dimension(self.lines)

    @cached_property
    def store_lookup(self) -> DataFrame:
        return prepare_lookup(store_lookup(self.store_dim, self.staging.aliases), "name",
                              "store_key")

    @cached_property
    def _category_lookup(self) -> DataFrame:
        return prepare_lookup(category_lookup(self.category_dim), "category_fold", "category_key")

    def fact(self, store: bool = True, category: bool = True) -> DataFrame:
        """Order lines with the requested dimension keys (and all line columns)."""
        def build():
            df = self.lines
            if store:
                df = with_store_key(df, self.store_lookup)
            if category:
                df = with_category_key(df, self._category_lookup)
            return df
        return self.memo(("fact", store, category), build)

    def order_fact(self) -> DataFrame:
        """The order fact's columns (without ``order_key``, added when written)."""
        return fact_projection(self.fact())
