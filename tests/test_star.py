"""The star on small hand-made staging rows: lags, calendar, unknown members."""

import datetime as dt

from pyspark.sql import functions as F

from martkit.plans import reports as Rp
from martkit.plans.warehouse import Star
from martkit.sources.staging import STAGING_SCHEMAS, Staging


def staging(spark, orders, stores=(), areas=(), aliases=(), updates=()):
    def df(name, rows):
        cols = STAGING_SCHEMAS[name].fieldNames()
        full = [tuple(r.get(c) for c in cols) for r in rows]
        return spark.createDataFrame(full, STAGING_SCHEMAS[name])
    return Staging(df("stg_orders", orders), df("stg_order_updates", updates),
                   df("stg_stores", stores), df("stg_store_areas", areas), df("store_aliases", aliases))


def test_milestone_lags_from_erp_entry(spark):
    row = {"order_number": " PED-1 ", "ordered_at": "02/27/2024 10:00 PM", "erp_at": "02/27/2024 11:50 PM",
           "picked_on": "2024-02-28", "invoiced_on": "2024-02-28", "dispatched_on": "2024-03-02",
           "delivered_on": " 2024-03-04"}
    gap = dict(row, order_number="PED-2", invoiced_on=None)
    star = Star(staging(spark, [row, gap]))
    got = {r.order_number: r for r in star.lines.collect()}
    one = got["PED-1"]
    assert (one.days_to_pick, one.days_to_invoice, one.days_to_dispatch, one.days_to_deliver,
            one.days_total) == (1, 0, 3, 2, 6)
    two = got["PED-2"]
    assert (two.days_to_pick, two.days_to_invoice, two.days_to_dispatch, two.days_to_deliver,
            two.days_total) == (1, None, None, 2, 6)
    assert one.delivery_date_key == 20240304 and one.order_date_key == 20240227


def test_calendar_span_and_labels(spark):
    rows = [{"order_number": "A", "ordered_at": "09/01/2023 08:00 AM", "delivered_on": "2024-04-22"}]
    dim = Star(staging(spark, rows)).date_dim
    assert dim.count() == 235 + 1
    first = dim.where(F.col("date_key") == 20230901).first()
    assert (first.weekday_name, first.is_weekend, first.month_name, first.quarter) == (
        "Sexta", "Nao", "Setembro", 3)
    assert dim.where(F.col("date_key") == 20240229).count() == 1
    unknown = dim.where(F.col("date_key") == -1).first()
    assert (unknown.year_month, unknown.is_weekend, unknown.month_name, unknown.date) == (
        "N/I", "N/I", "Nao Informado", None)


def test_unknown_category_spelling_and_store(spark):
    rows = [{"order_number": "A", "ordered_at": "09/01/2023 08:00 AM", "category": "N/I",
             "store_name": "Nowhere"},
            {"order_number": "B", "ordered_at": "09/01/2023 08:00 AM", "category": None}]
    stores = [{"store_code": "LJ-1", "store_name": "Loja Um", "city": "C", "state": "SC",
               "region": "R", "tier": "Ouro", "format": "Padrao", "floor_area": "150"}]
    star = Star(staging(spark, rows, stores=stores))
    fact = {r.order_number: r for r in star.order_fact().collect()}
    assert len(fact) == 2
    assert fact["A"].store_key == -1 and fact["A"].category_key > 0
    assert fact["B"].category_key == -1


def test_small_star_reports(spark):
    """Store X sends 0.75 to area P and 0.25 to Q; store Y sends all to Q."""
    stores = [{"store_code": "X", "store_name": "Loja X", "city": "C", "state": "SC", "region": "R",
               "tier": "Ouro", "format": "Padrao", "floor_area": "100", "population": "1.000"},
              {"store_code": "Y", "store_name": "Loja Y", "city": "C", "state": "SC", "region": "R",
               "tier": "Prata", "format": "Padrao", "floor_area": "500", "population": "2.000"}]
    areas = [{"store_code": "X", "area_code": "P", "area_name": "P", "division": "D",
              "households": "100", "weight": "0.75"},
             {"store_code": "X", "area_code": "Q", "area_name": "Q", "division": "D",
              "households": "50", "weight": "0.25"},
             {"store_code": "Y", "area_code": "Q", "area_name": "Q", "division": "D",
              "households": "50", "weight": "1.00"}]

    def order(n, store, channel, discount, amount, total):
        row = {"order_number": str(n), "ordered_at": "09/01/2023 08:00 AM",
               "erp_at": "09/01/2023 08:00 AM", "store_name": store, "channel": channel,
               "discount": discount, "net_amount": amount, "category": "Racao", "item_count": "1"}
        if total is not None:
            row.update(picked_on="2023-09-01", invoiced_on="2023-09-01", dispatched_on="2023-09-01",
                       delivered_on=(dt.date(2023, 9, 1) + dt.timedelta(days=total)).isoformat())
        return row

    orders = [order(1, "Loja X", "App", "Sim", "300.00", 6), order(2, "Loja X", "App", "Nao", "100.00", None),
              order(3, "Loja Y", "App", "?", "500.00", 9), order(4, "Loja Y", "Site", "Sim", None, None),
              order(5, "Nowhere", "Site", "Nao", "100.00", 3)]
    star = Star(staging(spark, orders, stores=stores, areas=areas))
    overall = Rp.lead_time_overall(star).first()
    assert overall.orders == 5 and overall.avg_days_total == 6.0
    ch = {r.channel: r for r in Rp.discount_effect_by_channel(star).collect()}
    assert (ch["App"].revenue, ch["App"].pct_of_revenue, ch["App"].avg_ticket_discounted,
            ch["App"].avg_ticket_full, ch["App"].ticket_difference) == (900.0, 90.0, 300.0, 100.0, 200.0)
    assert ch["Site"].discounted_orders == 1 and ch["Site"].avg_ticket_discounted is None
    assert ch["Site"].ticket_difference is None
    area = {r.area_name: r for r in Rp.allocated_revenue_by_area(star).collect()}
    assert (area["Q"].allocated_revenue, area["Q"].pct_of_total, area["Q"].revenue_per_household) == (
        600.0, 60.0, 12.0)
    assert (area["P"].allocated_revenue, area["P"].pct_of_total, area["P"].revenue_per_household) == (
        300.0, 30.0, 3.0)
    rec = Rp.reconcile_allocation(star).first()
    assert rec.ok and float(rec.allocated_revenue) == 900.0 and float(rec.unallocated_revenue) == 100.0
