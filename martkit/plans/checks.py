"""Load checks of the star.  Each returns summary rows with an ``ok`` column and
never fails the job; :func:`verify_load` counts what each check flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import text as T
from martkit.functions.sql import col
from martkit.operators.checks import foreign_key_summary, unique_key_summary, weight_sums
from martkit.plans import rules as R
from martkit.plans.reports import reconcile_allocation
from martkit.plans.warehouse import Star, store_match_name

TABLES = ("dim_date", "dim_store", "dim_category", "dim_area", "bridge_store_area", "fact_order")


class Tables:
    """The six modelled tables, either computed from a :class:`Star` or read back."""

    def __init__(self, dim_date, dim_store, dim_category, dim_area, bridge_store_area, fact_order):
        self.dim_date = dim_date
        self.dim_store = dim_store
        self.dim_category = dim_category
        self.dim_area = dim_area
        self.bridge_store_area = bridge_store_area
        self.fact_order = fact_order

    @classmethod
    def from_star(cls, star: Star, fact: DataFrame | None = None) -> "Tables":
        return cls(star.date_dim, star.store_dim, star.category_dim, star.area_dim, star.bridge,
                   fact if fact is not None else star.order_fact())


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def expected_row_counts(star: Star) -> DataFrame:
    """Row counts the staging tables imply, in one row."""
    s = star.staging
    lines = star.lines
    dates = lines.agg(F.least(F.min(F.to_date("ordered_at")), F.min("delivered")).alias("lo"),
                      F.greatest(F.max(F.to_date("ordered_at")), F.max("delivered")).alias("hi"),
                      F.count(F.lit(1)).alias("fact_order"))
    dates = dates.select(F.coalesce(F.datediff("hi", "lo") + 1, F.lit(0)).alias("days"), "fact_order")
    stores = s.stores.agg(F.count_distinct(F.trim("store_code")).alias("stores"))
    cats = s.orders.where(F.col("category").isNotNull()) \
        .agg(F.count_distinct(col(T.fold("category"))).alias("cats"))
    areas = s.store_areas.agg(F.count_distinct(F.trim("area_code")).alias("areas"))
    pairs = s.store_areas.agg(F.count_distinct(F.trim("store_code"),
                                               F.trim("area_code")).alias("pairs"))
    return dates.crossJoin(stores).crossJoin(cats).crossJoin(areas).crossJoin(pairs).select(
        (F.col("days") + 1).alias("dim_date"), (F.col("stores") + 1).alias("dim_store"),
        (F.col("cats") + 1).alias("dim_category"), (F.col("areas") + 1).alias("dim_area"),
        F.col("pairs").alias("bridge_store_area"), "fact_order")


def check_row_counts(star: Star, tables: Tables | None = None) -> DataFrame:
    t = tables or Tables.from_star(star)
    actual = None
    for name in TABLES:
        c = _count(getattr(t, name), name)
        actual = c if actual is None else actual.crossJoin(c)
    expected = expected_row_counts(star)
    row = actual.select(*[F.col(n).alias(f"a_{n}") for n in TABLES]).crossJoin(expected)
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("table_name"), F.col(f"a_{n}").cast("long").alias("actual_rows"),
                 F.col(n).cast("long").alias("expected_rows")) for n in TABLES]))
    return row.select(rows.alias("_r")).select("_r.*") \
        .withColumn("ok", F.col("actual_rows") == F.col("expected_rows"))


def check_unique_keys(star: Star, tables: Tables | None = None) -> DataFrame:
    t = tables or Tables.from_star(star)
    fact = t.fact_order
    if "order_key" not in fact.columns:
        from martkit.operators.keys import sequential_ids
        fact = sequential_ids(fact, "order_key")
    specs = [
        (fact, "fact_order", ["order_key"]),
        (fact, "fact_order", ["order_number"]),
        (t.dim_date, "dim_date", ["date_key"]),
        (t.dim_store, "dim_store", ["store_key"]),
        (t.dim_store, "dim_store", ["match_key"]),
        (t.dim_category, "dim_category", ["category_key"]),
        (t.dim_area, "dim_area", ["area_key"]),
        (t.bridge_store_area, "bridge_store_area", ["store_code", "area_key"]),
    ]
    out = None
    for df, name, keys in specs:
        r = unique_key_summary(df, name, keys)
        out = r if out is None else out.unionByName(r)
    return out


def check_foreign_keys(star: Star, tables: Tables | None = None) -> DataFrame:
    t = tables or Tables.from_star(star)
    return foreign_key_summary(t.fact_order, [
        ("order_date_key", t.dim_date, "date_key"), ("delivery_date_key", t.dim_date, "date_key"),
        ("store_key", t.dim_store, "store_key"), ("category_key", t.dim_category, "category_key")])


def check_bridge_weights(star: Star, tables: Tables | None = None) -> DataFrame:
    t = tables or Tables.from_star(star)
    return weight_sums(t.bridge_store_area, "store_code", "weight")


def check_classification(star: Star, tables: Tables | None = None) -> DataFrame:
    t = tables or Tables.from_star(star)
    dim = t.dim_category
    unclassified = dim.where((F.col("category_key") != -1) & (F.col("category_name") == R.UNKNOWN))
    orders = t.fact_order.groupBy("category_key").agg(F.count(F.lit(1)).alias("orders"))
    names = F.broadcast(dim.agg(F.count_distinct("category_name").alias("distinct_names")))
    return unclassified.join(orders, "category_key", "left").crossJoin(names).select(
        F.col("category_key").cast("long"), "raw_category",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.col("distinct_names").cast("long"), F.lit(False).alias("ok"))


def check_fact_invariants(star: Star, tables: Tables | None = None) -> DataFrame:
    t = tables or Tables.from_star(star)
    f = t.fact_order
    negative = None
    for lag in R.LAGS:
        cond = F.col(lag) < 0
        negative = cond if negative is None else (negative | cond)
    return f.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min(F.to_date("ordered_at")).alias("min_order_date"),
        F.max(F.to_date("ordered_at")).alias("max_order_date"),
        F.count_if(F.col("order_date_key") == -1).cast("long").alias("bad_order_dates"),
        F.count_if(negative).cast("long").alias("negative_lag_rows"),
        F.count_if(F.col("delivery_date_key") == -1).cast("long").alias("open_deliveries"),
        F.count_if(F.col("channel") == "WhatsApp").cast("long").alias("whatsapp_orders"),
    ).withColumn("ok", (F.col("bad_order_dates") == 0) & (F.col("negative_lag_rows") == 0))


def check_store_matching(star: Star) -> DataFrame:
    """Rule coverage of store-name cleaning, computed per distinct raw spelling
    (map-side combined) so each spelling is cleaned and matched once."""
    s = star.staging
    spellings = s.orders.groupBy("store_name").agg(F.count(F.lit(1)).alias("n")) \
        .select("n", col(store_match_name("store_name")).alias("pre"))
    keys = star.store_dim.where(F.col("store_key") != -1).select(F.col("match_key").alias("k")) \
        .where(F.col("k").isNotNull()).distinct()
    aliases = s.aliases.select(F.col("alias_name").alias("pre"), F.col("canonical_name").alias("post"), F.lit(True).alias("aliased"))
    named = spellings.join(aliases, "pre", "left").withColumn("post", F.coalesce(F.col("post"), F.col("pre")))
    m = named.join(keys.select(F.col("k").alias("post"), F.lit(True).alias("matched")), "post", "left")
    group = F.when(F.col("pre").isNull(), "blank_names").when(F.col("matched").isNull(), "unmatched") \
             .when(F.col("aliased"), "alias_matches").otherwise("direct_matches")
    m = m.withColumn("group", group)
    lines = lambda *groups: F.coalesce(F.sum(F.when(F.col("group").isin(*groups), F.col("n"))), F.lit(0))
    groups = ("blank_names", "direct_matches", "alias_matches", "unmatched")
    out = m.agg(lines(*groups).alias("lines"), *[lines(g).alias(g) for g in groups])
    return out.select(*[F.col(c).cast("long") for c in
                        ("lines", "blank_names", "direct_matches", "alias_matches", "unmatched")],
                      (F.col("unmatched") == 0).alias("ok"))


CHECKS = ("check_row_counts", "check_unique_keys", "check_foreign_keys", "check_bridge_weights",
          "check_classification", "reconcile_allocation", "check_fact_invariants")


def run_checks(star: Star, tables: Tables) -> DataFrame:
    """The seven load checks summarised: rows each returns and rows not ok."""
    results = {
        "check_row_counts": check_row_counts(star, tables),
        "check_unique_keys": check_unique_keys(star, tables),
        "check_foreign_keys": check_foreign_keys(star, tables),
        "check_bridge_weights": check_bridge_weights(star, tables),
        "check_classification": check_classification(star, tables),
        "reconcile_allocation": reconcile_allocation(_star_over(star, tables)),
        "check_fact_invariants": check_fact_invariants(star, tables),
    }
    out = None
    for name in CHECKS:
        r = results[name].agg(F.count(F.lit(1)).cast("long").alias("checked_rows"),
                              F.count_if(~F.col("ok")).cast("long").alias("violations")) \
            .select(F.lit(name).alias("check_name"), "checked_rows", "violations",
                    (F.col("violations") == 0).alias("passed"))
        out = r if out is None else out.unionByName(r)
    return out


class _TableStar(Star):
    """A star whose dimensions and fact are the written tables."""

    def __init__(self, staging, tables: Tables):
        super().__init__(staging)
        self._tables = tables

    @property
    def store_dim(self):
        return self._tables.dim_store

    @property
    def area_dim(self):
        return self._tables.dim_area

    @property
    def bridge(self):
        return self._tables.bridge_store_area

    def fact(self, store=True, category=True):
        return self._tables.fact_order


def _star_over(star: Star, tables: Tables) -> Star:
    return _TableStar(star.staging, tables)
