"""Streams give the batch result whatever the batching, and survive a restart."""

import os

from pyspark.sql import functions as F

import martkit.jobs as J
from conftest import data_dir
from martkit.plans import reports as Rp
from martkit.plans.updates import latest_order_state
from martkit.sources.staging import STAGING_SCHEMAS, load_staging
from martkit.plans.warehouse import Star
from martkit.streaming import orders as S


def split_files(spark, src, table, out, parts):
    """Write ``table`` as ``parts`` files of one folder, lines shuffled."""
    df = spark.read.schema(STAGING_SCHEMAS[table]).parquet(src)
    shuffled = df.withColumn("_r", F.rand(7)).orderBy("_r").drop("_r")
    shuffled.repartition(parts).write.mode("overwrite").parquet(out)
    return sorted(f for f in os.listdir(out) if f.endswith(".parquet"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_state_stream_restart(spark, scratch_dir):
    folder = data_dir("sf0.001")
    src = f"{scratch_dir}/all"
    files = split_files(spark, f"{folder}/stg_order_updates.parquet", "stg_order_updates", src, 4)
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    for f in files[:2]:
        os.link(f"{src}/{f}", f"{landing}/{f}")
    ck, state = f"{scratch_dir}/ck", "order_state_restarted"
    stream = S.read_stream(spark, landing, "stg_order_updates", glob="*.parquet", max_files_per_trigger=1)
    S.start_order_state_stream(stream, state, ck).awaitTermination()
    for f in files[2:]:
        os.link(f"{src}/{f}", f"{landing}/{f}")
    # The stream goes on from its checkpoint.
    stream = S.read_stream(spark, landing, "stg_order_updates", glob="*.parquet", max_files_per_trigger=1)
    S.start_order_state_stream(stream, state, ck).awaitTermination()
    expected = latest_order_state(load_staging(spark, folder).order_updates)
    assert rows(S.read_order_state(spark, state).select(*expected.columns)) == rows(expected)
    stored = spark.table(f"mart.{state}")
    assert stored.count() == stored.select("order_number").distinct().count()


def test_fact_stream_equals_batch_fact(spark, scratch_dir):
    folder = data_dir("sf0.001")
    src = f"{scratch_dir}/orders"
    split_files(spark, f"{folder}/stg_orders.parquet", "stg_orders", src, 3)
    star = Star(load_staging(spark, folder))
    stream = S.read_stream(spark, src, "stg_orders", glob="*.parquet", max_files_per_trigger=1)
    S.start_order_fact_stream(stream, star, f"{scratch_dir}/fact", f"{scratch_dir}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/fact")
    assert rows(got) == rows(star.order_fact())


def test_completeness_stream_equals_batch(spark, scratch_dir):
    folder = data_dir("sf0.001")
    src = f"{scratch_dir}/orders"
    split_files(spark, f"{folder}/stg_orders.parquet", "stg_orders", src, 3)
    star = Star(load_staging(spark, folder))
    stream = S.read_stream(spark, src, "stg_orders", glob="*.parquet", max_files_per_trigger=1)
    S.start_completeness_stream(stream, star, f"{scratch_dir}/report", f"{scratch_dir}/ck").awaitTermination()
    got = S.read_completeness_report(spark, f"{scratch_dir}/report")
    assert rows(got) == rows(Rp.completeness_report(star))


def test_stream_jobs_run_on_a_staging_folder(spark):
    folder = data_dir("sf0.001")
    assert J.stream_order_fact(spark, folder).count() == load_staging(spark, folder).orders.count()
