"""Every job against its reference SQL in DuckDB over the same staging tables:
the smallest scale and the copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

import martkit.jobs as J
import martkit.plans.reference_sql as S
from conftest import data_dir
from oracle import compare

# order_fact leaves open which line gets which order_key; it is tested below.
JOBS = sorted(n.lower() for n in dir(S)
              if n.isupper() and n not in ("STAR", "ORDER_FACT") and callable(getattr(J, n.lower(), None)))
FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, job, folder):
    path = data_dir(folder)
    problems = compare(getattr(J, job)(spark, path), path, getattr(S, job.upper()))
    assert not problems, problems


ORDERED = ["lead_time_by_size_band", "revenue_by_category", "discount_effect_by_channel",
           "allocated_revenue_by_area", "store_penetration", "revenue_by_tier"]


@pytest.mark.parametrize("job", ORDERED)
def test_sorted_reports_keep_their_order(spark, job):
    path = data_dir("sf0.001")
    assert not compare(getattr(J, job)(spark, path), path, getattr(S, job.upper()), ordered=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_fact_rows_and_keys(spark, folder):
    path = data_dir(folder)
    fact = J.order_fact(spark, path).collect()
    keys = sorted(r.order_key for r in fact)
    assert keys == list(range(1, len(fact) + 1))
    without_key = spark.createDataFrame([r[1:] for r in fact], J.order_fact(spark, path).schema[1:])
    assert not compare(without_key, path, S.STREAM_ORDER_FACT)
