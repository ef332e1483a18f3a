"""Each load check passes on a good star and fires on a deliberately broken one."""

from pyspark.sql import functions as F

from conftest import data_dir
from martkit.plans import checks as C
from martkit.plans.reports import reconcile_allocation
from martkit.plans.warehouse import Star
from martkit.sources.staging import load_staging


def star(spark):
    return Star(load_staging(spark, data_dir("sf0.001")))


def test_row_counts_and_keys_on_good_star(spark):
    s = star(spark)
    assert all(r.ok for r in C.check_row_counts(s).collect())
    keys = {(r.table_name, r.key_columns): r.ok for r in C.check_unique_keys(s).collect()}
    assert keys[("fact_order", "order_key")] and keys[("dim_store", "store_key")]
    assert all(r.ok for r in C.check_foreign_keys(s).collect())


def test_checks_fire_on_broken_tables(spark):
    s = star(spark)
    good = C.Tables.from_star(s)
    # A fact that lost a row, repeats a key and points at a missing store.
    broken_fact = good.fact_order.limit(10).unionByName(good.fact_order.limit(1)) \
        .withColumn("store_key", F.lit(99999).cast("long"))
    broken = C.Tables(good.dim_date, good.dim_store.unionByName(good.dim_store.limit(1)),
                      good.dim_category, good.dim_area,
                      good.bridge_store_area.withColumn("weight", F.col("weight") / 2), broken_fact)
    assert not all(r.ok for r in C.check_row_counts(s, broken).collect())
    uk = {(r.table_name, r.key_columns): r for r in C.check_unique_keys(s, broken).collect()}
    assert not uk[("dim_store", "store_key")].ok and uk[("dim_store", "store_key")].surplus_rows == 1
    fk = {r.foreign_key: r for r in C.check_foreign_keys(s, broken).collect()}
    assert fk["store_key"].orphan_rows >= 1 and not fk["store_key"].ok
    assert not all(r.ok for r in C.check_bridge_weights(s, broken).collect())


def test_fact_invariants_flag_negative_lags(spark):
    s = star(spark)
    fact = s.order_fact().withColumn("days_to_pick", F.lit(-1))
    tables = C.Tables(s.date_dim, s.store_dim, s.category_dim, s.area_dim, s.bridge, fact)
    row = C.check_fact_invariants(s, tables).first()
    assert row.negative_lag_rows == row.rows and not row.ok


def test_reconcile_exposes_unbalanced_weights(spark):
    s = star(spark)
    row = reconcile_allocation(s).first()
    assert row.difference == row.allocated_revenue + row.unallocated_revenue - row.total_revenue


def test_store_matching_adds_up(spark):
    r = C.check_store_matching(star(spark)).first()
    assert r.blank_names + r.direct_matches + r.alias_matches + r.unmatched == r.lines
