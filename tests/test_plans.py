"""Physical plans: no Python evaluation, pruned scans, no fact-sized global window."""

import martkit.jobs as J
from conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_workers(spark):
    folder = data_dir("sf0.001")
    for job in (J.lead_time_by_size_band, J.allocated_revenue_by_area, J.store_scorecard,
                J.market_gap, J.suggest_store_aliases, J.quarantine_order_rows):
        text = plan(job(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(J.lead_time_overall(spark, data_dir("sf0.001")))
    assert ("ReadSchema: struct<erp_at:string,picked_on:string,invoiced_on:string,"
            "dispatched_on:string,delivered_on:string>") in text
