"""Values at the edge of a rule, tables stored as folders, and what a load must not touch."""

import datetime as dt
from decimal import Decimal

import pytest

import martkit.jobs as J
from conftest import data_dir
from martkit.functions import parse as P
from martkit.functions import text as T
from martkit.functions.sql import col
from martkit.plans import load as L
from martkit.plans import reports as Rp
from martkit.plans.versions import repeated_order_versions
from martkit.plans.warehouse import Star
from martkit.sources.tables import read_table
from test_star import staging


@pytest.mark.parametrize("parse, text, expected", [
    (P.iso_timestamp, "2024-04-01 10:00:59", dt.datetime(2024, 4, 1, 10, 0, 59)),
    (P.iso_timestamp, "2024-04-01 10:00:60", None),
    (P.money, "0.00499999999999", Decimal("0.00")),
    (P.money, "0,005", Decimal("0.01")),
    (P.money, "R$ 1.850,00", Decimal("1850.00")),
    (T.fold, "йод άλφα Ção", "ИОД ΑΛΦΑ CAO"),
])
def test_values(spark, parse, text, expected):
    assert spark.createDataFrame([(text,)], "x string").select(col(parse("x"))).first()[0] == expected


def test_percentiles_keep_segments_without_deliveries(spark):
    store = {"city": "C", "state": "SC", "region": "R", "tier": "Ouro", "format": "Padrao"}
    stores = [dict(store, store_code="LJ-1", store_name="Um", floor_area="100"),
              dict(store, store_code="LJ-2", store_name="Dois", floor_area="500")]
    order = {"ordered_at": "02/01/2024 10:00 AM", "erp_at": "02/01/2024 10:00 AM"}
    orders = [dict(order, order_number=str(i), store_name="Um", delivered_on=f"2024-02-{1 + i:02}") for i in range(1, 5)]
    orders.append(dict(order, order_number="9", store_name="Dois"))
    found = {r[0]: tuple(r)[1:] for r in Rp.lead_time_percentiles(Star(staging(spark, orders, stores))).collect()}
    assert found == {"REDE": (4, 2, 4), "Pequena": (4, 2, 4), "Grande": (0, None, None)}


def test_extending_categories_leaves_the_warehouse_alone(spark):
    folder = data_dir("sf0.001")
    J.build_warehouse(spark, folder).collect()

    def categories():
        fact = read_table(spark, "fact_order").select("order_key", "category_key")
        dim = read_table(spark, "dim_category").select("category_key", "raw_category", "category_name")
        return sorted(map(str, fact.join(dim, "category_key").collect()))

    before = categories()
    J.extend_category_dimension(spark, folder).collect()
    assert categories() == before


def test_streams_read_tables_of_many_files(spark, scratch_dir):
    folder = data_dir("sf0.001")
    for table in ("stg_orders", "stg_order_updates", "stg_stores", "stg_store_areas", "store_aliases"):
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    for job in (J.stream_completeness_report, J.stream_order_updates):
        one, many = (sorted(map(str, job(spark, f).collect())) for f in (folder, scratch_dir))
        assert one == many and one


def test_repeated_order_versions(spark):
    rows = [("03", " A ", "1.850,00", "2024-01-02"), ("01", "A", "1850.00", None), ("02", "A", None, None), ("04", "B", "1", None),
            ("05", "C", "2", "2024-01-01"), ("06", "C", None, " ")]
    loads = spark.createDataFrame(rows, "load_sequence string, order_number string, net_amount string, delivered_on string")
    assert sorted(tuple(r) for r in repeated_order_versions(loads).collect()) == [
        ("A", 3, 2, 2, "03", Decimal("1850.00"), dt.date(2024, 1, 2)), ("C", 2, 2, 2, "06", None, None)]
