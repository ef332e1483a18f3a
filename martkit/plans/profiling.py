"""Profiling the order extract before the load, and the store-name worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import parse as PA
from martkit.functions.sql import col
from martkit.operators import profile as P
from martkit.operators.nearmatch import nearest_within
from martkit.plans import rules as R
from martkit.plans.warehouse import Star, channel_label, discount_label, store_match_name
from martkit.sources.staging import ORDER_COLUMNS

PROFILED = ("store_name", "category", "discount", "channel")


def spelling_profile(star: Star) -> DataFrame:
    return P.spelling_profile(star.staging.orders, PROFILED)


def approx_spelling_profile(star: Star) -> DataFrame:
    return P.approx_spelling_profile(star.staging.orders, PROFILED, rsd=0.01)


def blank_profile(star: Star) -> DataFrame:
    return P.blank_profile(star.staging.orders, ORDER_COLUMNS)


def date_mask_audit(star: Star) -> DataFrame:
    return P.date_mask_audit(star.staging.orders, "ordered_at",
                             lambda c: PA.us_timestamp(c),
                             lambda c: PA.us_timestamp(c, day_first=True))


def _raw_counts(star: Star, col: str) -> DataFrame:
    """Distinct raw values of one order column (NULL included) with line counts."""
    return star.staging.orders.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("orders"))


def discount_flag_map(star: Star) -> DataFrame:
    return _raw_counts(star, "discount").select(
        F.col("discount").alias("raw_discount"), col(discount_label("discount")).alias("discount"),
        "orders")


def channel_map(star: Star) -> DataFrame:
    return _raw_counts(star, "channel").select(
        F.col("channel").alias("raw_channel"), col(channel_label("channel")).alias("channel"),
        "orders")


def _with_aliases(df: DataFrame, star: Star, pre: str, out: str) -> DataFrame:
    aliases = star.staging.aliases.select(F.col("alias_name").alias("_alias"),
                                          F.col("canonical_name").alias("_canon"))
    return df.join(aliases, df[pre] == aliases["_alias"], "left") \
        .withColumn(out, F.coalesce(F.col("_canon"), F.col(pre))).drop("_alias", "_canon")


def store_name_map(star: Star) -> DataFrame:
    """Each raw store-name spelling with its cleaned match name (aliases applied).
    Cleaning runs once per distinct spelling, after a map-side combined count."""
    raw = _raw_counts(star, "store_name").withColumn("_pre", col(store_match_name("store_name")))
    return _with_aliases(raw, star, "_pre", "cleaned_name").select(
        F.col("store_name").alias("raw_store_name"), "cleaned_name", "orders")


def unmatched_store_names(star: Star) -> DataFrame:
    names = store_name_map(star)
    keys = star.store_dim.where(F.col("store_key") != -1) \
        .select(F.col("match_key").alias("cleaned_name"))
    return names.where(F.col("cleaned_name").isNotNull()).join(keys, "cleaned_name", "left_anti") \
        .groupBy("cleaned_name").agg(F.sum("orders").cast("long").alias("orders"),
                                     F.min("raw_store_name").alias("raw_example"))


def suggest_store_aliases(star: Star, max_edits: int = 2) -> DataFrame:
    """Nearest register name within ``max_edits`` for each unmatched name, found
    with an exact deletion-neighbourhood join instead of comparing every pair."""
    unmatched = unmatched_store_names(star)
    keys = star.store_dim.where(F.col("store_key") != -1).select("match_key")
    near = nearest_within(unmatched, "cleaned_name", keys, "match_key", max_edits)
    return unmatched.join(near, "cleaned_name", "left").select(
        "cleaned_name", "orders", "suggestion", "distance",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))


def ambiguous_amount_audit(star: Star) -> DataFrame:
    amb = star.staging.orders.select(col(PA.money_text("net_amount")).alias("_s"),
                                     col(PA.money("net_amount")).alias("_dec")) \
        .where(F.col("_s").rlike(PA.AMBIGUOUS_AMOUNT))
    thousands = F.replace(F.col("_s"), F.lit("."), F.lit("")).try_cast("decimal(38,0)")
    out = amb.agg(F.count(F.lit(1)).alias("n"), F.sum("_dec").alias("d"), F.sum(thousands).alias("t"))
    dec = F.coalesce(F.col("d"), F.lit(0)).cast("decimal(38,2)")
    tho = F.coalesce(F.col("t"), F.lit(0)).cast("decimal(38,2)")
    return out.select(F.col("n").cast("long").alias("ambiguous_lines"), dec.alias("as_decimal"),
                      tho.alias("as_thousands"), (tho - dec).cast("decimal(38,2)").alias("difference"))


STORE_CODE_STATUSES = ("no_code", "agree", "disagree", "rescuable", "unknown_code")


def _normal_code(c):
    return F.upper(F.replace(F.replace(c, F.lit(" "), F.lit("")), F.lit("-"), F.lit("")))


def store_code_crosscheck(star: Star) -> DataFrame:
    """Store code on the line against the store matched by name.  Lines are first
    counted per (store key, normalised code), so only those pairs meet the
    register."""
    f = star.fact(store=True, category=False)
    blank = F.col("store_code").isNull() | (F.trim(F.col("store_code")) == "")
    pairs = f.groupBy("store_key", F.when(~blank, _normal_code(F.col("store_code"))).alias("code")) \
        .agg(F.count(F.lit(1)).alias("n"))
    register = star.store_dim.where(F.col("store_key") != -1) \
        .select("store_key", _normal_code(F.col("store_code")).alias("reg_code"))
    known = register.select(F.col("reg_code").alias("code"), F.lit(True).alias("in_register")) \
        .distinct()
    m = pairs.join(register, "store_key", "left").join(known, "code", "left")
    status = (F.when(F.col("code").isNull(), "no_code")
               .when((F.col("store_key") != -1) & (F.col("code") == F.col("reg_code")), "agree")
               .when(F.col("store_key") != -1, "disagree")
               .when(F.col("in_register"), "rescuable").otherwise("unknown_code"))
    counted = m.groupBy(status.alias("status")).agg(F.sum("n").alias("lines"))
    statuses = star.staging.orders.sparkSession.createDataFrame(
        [(s,) for s in STORE_CODE_STATUSES], "status string")
    return statuses.join(counted, "status", "left") \
        .select("status", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def order_measures(star: Star) -> DataFrame:
    return star.lines.select("order_number", "item_count", "net_amount")


def milestone_lags(star: Star) -> DataFrame:
    return star.lines.select("order_number", *R.LAGS)
