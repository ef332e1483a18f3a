"""Delimited extracts: no task has to read more when a table grows."""

import glob

from martkit.sources.staging import STAGING_SCHEMAS, read_staging_csv, spread, write_staging_csv


def test_larger_extracts_have_more_files(spark, scratch_dir):
    # Made-up aliases, with separators, quotes and line breaks inside cells.
    rows = [(f'Loja; "{i}"\nCentro', f"Loja {i}") for i in range(1000)]
    write_staging_csv(spark.createDataFrame(rows, STAGING_SCHEMAS["store_aliases"]).coalesce(1), f"{scratch_dir}/x", lines_per_file=300)
    sizes = [read_staging_csv(spark, path, "store_aliases").count() for path in glob.glob(f"{scratch_dir}/x/*.csv")]
    assert sorted(sizes) == [100, 300, 300, 300]
    assert sorted(map(tuple, read_staging_csv(spark, f"{scratch_dir}/x", "store_aliases").collect())) == sorted(rows)


def test_partitions_do_not_grow_with_the_splits(spark):
    assert [spread(spark.range(0, 100, 1, n), 8).rdd.getNumPartitions() for n in (1, 2, 3, 7, 8)] == [8, 8, 12, 28, 8]
