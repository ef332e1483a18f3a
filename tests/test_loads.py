"""Loads write full refreshes, refuse NULL keys and can be rerun."""

import pytest

import martkit.jobs as J
from conftest import data_dir
from martkit.plans import load as L
from martkit.plans.warehouse import category_dimension
from martkit.sources.staging import load_staging
from martkit.sources.buckets import merge_buckets, write_buckets
from martkit.sources.tables import read_table, write_table


def test_build_warehouse_rerun_replaces_tables(spark):
    folder = data_dir("sf0.001")
    first = {r.table_name: r.row_count for r in J.build_warehouse(spark, folder).collect()}
    second = {r.table_name: r.row_count for r in J.build_warehouse(spark, folder).collect()}
    assert first == second
    fact = read_table(spark, "fact_order")
    assert fact.count() == first["fact_order"] == spark.read.parquet(f"{folder}/stg_orders.parquet").count()
    keys = [r.order_key for r in fact.select("order_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    checks = read_table(spark, "load_checks")
    assert checks.count() == 7


def test_write_refuses_null_required_keys(spark):
    good = spark.createDataFrame([(1,), (2,)], "k int")
    write_table(good, "numbers", required=("k",))
    bad = spark.createDataFrame([(1,), (None,)], "k int")
    with pytest.raises(ValueError):
        write_table(bad, "numbers", required=("k",))
    assert read_table(spark, "numbers").count() == 2


def test_refresh_replaces_the_whole_table(spark):
    path = "refreshed"
    write_table(spark.createDataFrame([(1,), (2,)], "k int"), path)
    write_table(spark.createDataFrame([(3,)], "k int"), path)
    assert sorted(r.k for r in read_table(spark, path).collect()) == [3]
    write_table(read_table(spark, path).union(spark.createDataFrame([(4,)], "k int")), path)
    assert sorted(r.k for r in spark.sql("SELECT k FROM mart.refreshed").collect()) == [3, 4]
    write_table(spark.createDataFrame([("x", 1)], "name string, k int"), path)
    assert read_table(spark, path).columns == ["name", "k"]
    empty = spark.createDataFrame([], "k int")
    write_table(empty, path)
    assert read_table(spark, path).count() == 0


def test_new_spellings_are_numbered_after_existing_keys(spark):
    def orders(*categories):
        return spark.createDataFrame([(c,) for c in categories], "category string")

    existing = category_dimension(orders("banho", "Banho", "tosa", None))
    assert {r.category_key for r in existing.collect()} == {-1, 1, 2}
    # Only spellings that differ beyond case and accents are new.
    new = L.append_new_spellings(existing, orders("TOSA", "racao", "Ração", "areia", None)).collect()
    assert {(r.category_key, r.raw_category) for r in new} == {(3, "areia"), (4, "Ração")}


def test_merge_changes_only_milestones_of_the_written_fact(spark):
    folder = data_dir("sf0.001")
    J.order_fact(spark, folder)
    path = "fact_order"
    updates = load_staging(spark, folder).order_updates
    changing = {*L.FACT_MILESTONES, *L.MERGED_COLUMNS} - {"order_number"}

    def stored():
        return {r.order_key: r.asDict() for r in read_table(spark, path).collect()}

    before = stored()
    L.merge_into_fact(spark, updates)
    merged = stored()
    assert merged.keys() == before.keys() and merged != before
    for key, row in before.items():
        assert {c: v for c, v in row.items() if c not in changing} == {c: v for c, v in merged[key].items() if c not in changing}
    L.merge_into_fact(spark, updates)
    assert stored() == merged
    orders = {r["order_number"] for r in before.values()}
    unknown = read_table(spark, "unknown_order_updates").collect()
    assert unknown and not any(r.order_number.strip() in orders for r in unknown)
    assert sum(r["delivery_date_key"] == -1 for r in merged.values()) < sum(r["delivery_date_key"] == -1 for r in before.values())


def test_a_merge_writes_only_the_buckets_that_it_touches(spark):
    rows = [(str(i), 0) for i in range(200)]
    write_buckets(spark.createDataFrame(rows, "name string, n int"), "counted", "name", buckets=8)

    def files():
        return {f for (f,) in spark.sql("SELECT DISTINCT _metadata.file_path FROM mart.counted").collect()}

    before, changes = files(), spark.createDataFrame([("7", 5), ("new", 6)], "name string, n int")

    def upsert(old, new):
        return old.join(new, "name", "left_anti").unionByName(new)

    for _ in range(2):
        merge_buckets(spark, "counted", "name", changes, upsert)
        found = sorted((r.name, r.n) for r in read_table(spark, "counted").collect())
        assert found == sorted({**dict(rows), "7": 5, "new": 6}.items())
    assert len(before & files()) >= 6
