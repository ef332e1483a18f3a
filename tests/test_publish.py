"""Reports from the stored warehouse, and analyses that SQL states badly."""

from collections import Counter

import pytest

import martkit.jobs as J
from conftest import data_dir
from martkit.operators.running import running_total
from martkit.plans import analyses, publish
from martkit.sources.staging import STAGING_SCHEMAS, Staging
from martkit.plans.warehouse import Star


def test_published_reports_equal_those_from_staging(spark):
    folder = data_dir("sf0.001")
    found = J.publish_reports(spark, folder)
    assert found.columns == ["report", "row_label", "measure", "value"]
    cells = {tuple(r)[:3]: r.value for r in found.collect()}
    expected = {}
    for name, key in publish.REPORTS.items():
        for row in getattr(J, name)(spark, folder).collect():
            label = " | ".join(str(row[k]) for k in key)
            expected |= {(name, label, m): None if v is None else float(v) for m, v in row.asDict().items()
                         if m not in key and (name, m) not in {("store_penetration", "store_name"), ("store_penetration", "city"),
                                                               ("store_penetration", "size_band"), ("allocated_revenue_by_area", "area_name"),
                                                               ("allocated_revenue_by_area", "division")}}
    assert cells == expected
    by_name = spark.sql("SELECT sum(orders) AS n FROM mart.revenue_by_tier").first().n
    assert by_name == spark.sql("SELECT count(*) AS n FROM mart.fact_order").first().n
    assert J.publish_reports(spark, folder).count() == len(cells)


def test_share_undelivered_counts_open_orders(spark):
    # Made-up orders of one unknown store: delivered after 1, 2 and 2 days, and open for 1, 2 and 4 days.
    orders = [("1", "01/01/2024 10:00 AM", "01/01/2024 10:00 AM", d) for d in ("2024-01-02", "2024-01-03", "2024-01-03")]
    orders += [("2", f"0{d}/01/2024 01:00 PM".replace(f"0{d}/01", f"01/0{d}"), f"01/0{d}/2024 01:00 PM", None) for d in (4, 3, 1)]
    orders += [("3", "01/05/2024 01:00 AM", None, None)]
    names = STAGING_SCHEMAS["stg_orders"].names
    at = {"order_number": 0, "ordered_at": 1, "erp_at": 2, "delivered_on": 3}
    rows = [tuple(o[at[n]] if n in at else None for n in names) for o in orders]
    empty = {n: spark.createDataFrame([], STAGING_SCHEMAS[n]) for n in STAGING_SCHEMAS}
    staging = Staging(spark.createDataFrame(rows, STAGING_SCHEMAS["stg_orders"]), empty["stg_order_updates"], empty["stg_stores"],
                      empty["stg_store_areas"], empty["store_aliases"])
    found = {(r.segment, r.days): (r.at_risk, r.delivered, r.pct_undelivered)
             for r in analyses.delivery_time_with_open_orders(Star(staging)).collect()}
    share = pytest.approx(100 * 5 / 6), pytest.approx(100 * 5 / 6 * 2 / 4)
    assert found == {(s, d): (n, k, p) for s in ("REDE", "Nao Informado") for d, n, k, p in ((1, 6, 1, share[0]), (2, 4, 2, share[1]))}


def test_running_totals_over_many_files(spark):
    rows = [(i * 7 % 101, i) for i in range(101)]
    found = running_total(spark.createDataFrame(rows, "k int, v int").repartition(5), "k", "v", "total").collect()
    total, expected = 0, Counter()
    for k, v in sorted(rows):
        total += v
        expected[k] = total
    assert {r.k: r.total for r in found} == expected
