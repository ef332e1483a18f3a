"""Runnable jobs: each takes a SparkSession and the folder holding the staging
tables (``stg_orders.parquet``, ``stg_order_updates.parquet``,
``stg_stores.parquet``, ``stg_store_areas.parquet``, ``store_aliases.parquet``)
and returns a DataFrame.  Jobs whose name says they load or write something
write tables under the output folder first (see :mod:`martkit.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import analyses as A
from martkit.plans import checks as C
from martkit.plans import load as L
from martkit.plans import profiling as P
from martkit.plans import publish as Pb
from martkit.plans import reports as Rp
from martkit.plans import updates as U
from martkit.plans import versions as V
from martkit.plans.warehouse import Star
from martkit.sources.staging import load_staging


def star(spark: SparkSession, folder: str) -> Star:
    """The lazily built star of the staging tables in ``folder``."""
    return Star(load_staging(spark, folder))


# -- loading the star ---------------------------------------------------------

def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar of every order and delivery day, written as ``dim_date``."""
    return L.write_table(star(spark, folder).date_dim, "dim_date", L.KEYS["dim_date"])[0]


def store_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Typed store register with match key and size band, written as ``dim_store``."""
    return L.write_table(star(spark, folder).store_dim, "dim_store", L.KEYS["dim_store"])[0]


def category_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One classified row per raw category spelling, written as ``dim_category``."""
    return L.write_table(star(spark, folder).category_dim, "dim_category",
                         L.KEYS["dim_category"])[0]


def area_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per service area, written as ``dim_area``."""
    return L.write_table(star(spark, folder).area_dim, "dim_area", L.KEYS["dim_area"])[0]


def store_area_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted store-to-area bridge, written as ``bridge_store_area``."""
    return L.write_table(star(spark, folder).bridge, "bridge_store_area",
                         L.KEYS["bridge_store_area"])[0]


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """One typed, keyed row per order line, written as ``fact_order``."""
    return L.write_fact(star(spark, folder))[0]


def order_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Order number, item count and net amount of every line, typed."""
    return P.order_measures(star(spark, folder))


def milestone_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Days between consecutive delivery milestones of every line."""
    return P.milestone_lags(star(spark, folder))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole star and its check summary; rows written per table."""
    return L.build_warehouse(star(spark, folder))


def verify_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star, then count what each of the seven load checks flags."""
    return L.verify_load(star(spark, folder))


def extend_category_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Append new category spellings to an earlier dimension without renumbering."""
    return L.extend_category_dimension(star(spark, folder))


def quarantine_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that fail validation, with the rule, written as a side table."""
    return L.quarantine_order_rows(star(spark, folder))


def latest_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reported date of each milestone per order from the later extracts."""
    return U.latest_order_state(star(spark, folder).staging.order_updates)


def merge_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the later milestone extracts into the fact; merged keys and lags."""
    return L.merge_order_updates(star(spark, folder))


# -- profiling and cleaning rules ---------------------------------------------

def spelling_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct spellings byte for byte versus ignoring case and accents."""
    return P.spelling_profile(star(spark, folder))


def approx_spelling_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling profile from HyperLogLog sketches, in one pass."""
    return P.approx_spelling_profile(star(spark, folder))


def blank_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Blank or placeholder cells per column of the order extract."""
    return P.blank_profile(star(spark, folder))


def date_mask_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Order times read month-first against day-first."""
    return P.date_mask_audit(star(spark, folder))


def store_name_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw store-name spelling with its cleaned match name."""
    return P.store_name_map(star(spark, folder))


def unmatched_store_names(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned store names that match no register store."""
    return P.unmatched_store_names(star(spark, folder))


def suggest_store_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest register name (within two edits) for each unmatched store name."""
    return P.suggest_store_aliases(star(spark, folder))


def discount_flag_map(spark: SparkSession, folder: str) -> DataFrame:
    """Raw discount spellings mapped to Sim, Nao or unknown."""
    return P.discount_flag_map(star(spark, folder))


def channel_map(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales-channel spellings mapped to standard channels."""
    return P.channel_map(star(spark, folder))


def ambiguous_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How much revenue hangs on reading '1.200' as cents or as thousands."""
    return P.ambiguous_amount_audit(star(spark, folder))


def store_code_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Store code on order lines against the store found by name."""
    return P.store_code_crosscheck(star(spark, folder))


# -- reports ------------------------------------------------------------------

def lead_time_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Network order count and mean days per delivery stage."""
    return Rp.lead_time_overall(star(spark, folder))


def lead_time_by_size_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days per delivery stage per store size band, slowest first."""
    return Rp.lead_time_by_size_band(star(spark, folder))


def lead_time_populations(spark: SparkSession, folder: str) -> DataFrame:
    """Measured, missing and negative values behind each lead-time mean."""
    return Rp.lead_time_populations(star(spark, folder))


def lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of total delivery days, network and per band."""
    return Rp.lead_time_percentiles(star(spark, folder))


def bottleneck_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Slowest delivery stage and its share of the total, network and per band."""
    return Rp.bottleneck_stage(star(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, items, revenue and share per standard category."""
    return Rp.revenue_by_category(star(spark, folder))


def revenue_by_size_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store size band and standard category."""
    return Rp.revenue_by_size_category(star(spark, folder))


def category_rank_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Category revenue rank within each size band."""
    return Rp.category_rank_by_size(star(spark, folder))


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Category revenue with group subtotals and a grand total."""
    return Rp.category_rollup(star(spark, folder))


def discount_effect_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: revenue share and mean ticket with and without discount."""
    return Rp.discount_effect_by_channel(star(spark, folder))


def channel_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Discounted-to-full ticket ratio and channel-group revenue shares."""
    return Rp.channel_comparison(star(spark, folder))


def allocated_revenue_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue allocated to service areas through the weighted bridge."""
    return Rp.allocated_revenue_by_area(star(spark, folder))


def allocated_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated revenue by area, by regional division and in total."""
    return Rp.allocated_revenue_rollup(star(spark, folder))


def area_store_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's part of each area's allocated revenue."""
    return Rp.area_store_contributions(star(spark, folder))


def market_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Share of households against share of revenue per area, ranked."""
    return Rp.market_gap(star(spark, folder))


def bridge_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Stores serving each area and whether one is dedicated to it."""
    return Rp.bridge_coverage(star(spark, folder))


def store_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Items sold per 1,000 residents per store, lowest first."""
    return Rp.store_penetration(star(spark, folder))


def penetration_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The six lowest and five highest stores by items per 1,000 residents."""
    return Rp.penetration_extremes(star(spark, folder))


def revenue_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Stores, orders, revenue and share per franchise tier."""
    return Rp.revenue_by_tier(star(spark, folder))


def store_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One scorecard row per register store."""
    return Rp.store_scorecard(star(spark, folder))


def completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders the reports leave out, per reason."""
    return Rp.completeness_report(star(spark, folder))


def network_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the whole order fact."""
    return Rp.network_totals(star(spark, folder))


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue, mean ticket and discounted orders per order month."""
    return Rp.revenue_by_month(star(spark, folder))


def deliveries_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders and mean delivery times per delivery month."""
    return Rp.deliveries_by_month(star(spark, folder))


def orders_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and mean ticket per weekday of the order date."""
    return Rp.orders_by_weekday(star(spark, folder))


def open_orders_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Open deliveries per size band and last milestone reached."""
    return Rp.open_orders_by_stage(star(spark, folder))


# -- load checks --------------------------------------------------------------

def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each modelled table against the count staging implies."""
    return C.check_row_counts(star(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and repeated keys of the modelled tables."""
    return C.check_unique_keys(star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, orphan and unknown references of each fact foreign key."""
    return C.check_foreign_keys(star(spark, folder))


def check_bridge_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Stores whose bridge weights do or do not add up to one."""
    return C.check_bridge_weights(star(spark, folder))


def check_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Category spellings no rule classifies."""
    return C.check_classification(star(spark, folder))


def reconcile_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated plus unallocated revenue against total revenue."""
    return Rp.reconcile_allocation(star(spark, folder))


def check_fact_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Date range, negative lags and expected counts of the fact."""
    return C.check_fact_invariants(star(spark, folder))


def check_store_matching(spark: SparkSession, folder: str) -> DataFrame:
    """How order-line store names match the register, directly or by alias."""
    return C.check_store_matching(star(spark, folder))


# -- streams ------------------------------------------------------------------

def stream_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the milestone extract into the latest-state table; final state."""
    from martkit.session import new_run_dir
    from martkit.streaming import orders as S
    run = new_run_dir(spark, "order-state")
    table = "order_state_" + run.rsplit("-", 1)[1]  # a new stream starts with an empty table
    q = S.start_order_state_stream(S.read_stream(spark, folder, "stg_order_updates"), table, f"{run}/checkpoint")
    q.awaitTermination()
    return S.read_order_state(spark, table)


def stream_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order extract into the fact table; the appended rows."""
    from martkit.session import new_run_dir
    from martkit.streaming import orders as S
    run = new_run_dir(spark, "order-fact")
    q = S.start_order_fact_stream(S.read_stream(spark, folder, "stg_orders"), star(spark, folder),
                                  f"{run}/fact", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/fact")


def stream_completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order extract into the completeness report; the final report."""
    from martkit.session import new_run_dir
    from martkit.streaming import orders as S
    run = new_run_dir(spark, "completeness")
    q = S.start_completeness_stream(S.read_stream(spark, folder, "stg_orders"),
                                    star(spark, folder), f"{run}/report", f"{run}/checkpoint")
    q.awaitTermination()
    return S.read_completeness_report(spark, f"{run}/report")


def open_orders_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Open deliveries per size band by days waited since the last milestone."""
    return Rp.open_orders_aging(star(spark, folder))


def repeated_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Orders on several lines of the load log ``stg_order_loads``, and the version that counts."""
    return V.repeated_order_versions(spark.read.parquet(f"{folder}/stg_order_loads.parquet"))


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse, then publish the directors' nine reports from its stored tables."""
    L.build_warehouse(star(spark, folder), verify=False)
    return Pb.publish_reports(spark)


def current_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order of the load log: its newest line, with later milestone reports merged in."""
    return V.current_order_fact(star(spark, folder), spark.read.parquet(f"{folder}/stg_order_loads.parquet"))


# -- analyses -----------------------------------------------------------------

def delivery_time_with_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders still undelivered after each number of days, open orders included."""
    return A.delivery_time_with_open_orders(star(spark, folder))


def backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders waiting at the end of each day, per depot and delivery stage."""
    return A.backlog_by_day(star(spark, folder))


def discount_by_order_size(spark: SparkSession, folder: str) -> DataFrame:
    """Discount rate and mean tickets per tenth of the order lines by gross amount."""
    return A.discount_by_order_size(star(spark, folder).staging.orders)


def missing_measure_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Whether missing item counts and amounts cluster in some stores or channels."""
    return A.missing_measure_bias(star(spark, folder))


def category_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Category shares of each month's revenue, and what new spellings bring."""
    return A.category_mix_by_month(star(spark, folder))


def reconcile_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Net amounts against gross less discount."""
    return A.reconcile_order_amounts(star(spark, folder).staging.orders)
