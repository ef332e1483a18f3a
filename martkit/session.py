"""Session settings the jobs expect, and where jobs keep the tables they write.

The jobs never turn ANSI mode off and never depend on the session time zone:
timestamps are built from their parts as ``timestamp_ntz``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings a production session should carry for these jobs.  AQE re-plans
#: joins from measured sizes and splits skewed shuffle partitions; the state
#: store setting keeps large streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(master: str = "local[*]", app_name: str = "martkit", shuffle_partitions: int | None = None):
    """A ``SparkSession.Builder`` with :data:`RECOMMENDED_CONF` applied.

    The number of shuffle partitions is the cluster's own unless ``shuffle_partitions`` is given,
    as for small local runs: adaptive execution merges partitions but never adds any.
    """
    b = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (b.config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs write their tables and streaming checkpoints below it, so every executor
    and a restarted driver see the same files.  When the session names none, a
    ``martkit-checkpoints`` folder under the session's warehouse folder
    (``spark.sql.warehouse.dir``, the cluster's shared table location) is used
    and registered as the context's checkpoint folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            path = f"{warehouse}/martkit-checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which the warehouse tables are written.

    ``spark.martkit.output.dir`` wins when set; otherwise a ``martkit`` folder
    under the checkpoint root.
    """
    path = spark.conf.get("spark.martkit.output.dir", None)
    if path:
        return path.rstrip("/")
    return checkpoint_root(spark) + "/martkit"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder for one run of a job (e.g. a stream's checkpoint)."""
    return f"{output_root(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"
