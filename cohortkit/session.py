"""Spark session defaults and shared work locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # No broadcast from static size estimates, which undercount after explode and
    # filters. A side is broadcast when its size is proven: by a dictionary's size
    # (an explicit hint, see operators.concepts) or by the measured output of its
    # finished stage, within the adaptive threshold.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16MB",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming aggregation state (one row per admission and onset) kept in RocksDB on
    # executor disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cohortkit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution and skew-join splitting on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder this session names for durable intermediate output.

    The checkpoint directory (spark.checkpoint.dir) comes first; the SQL warehouse
    directory is the fallback, as both are locations a cluster shares across executors.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/cohortkit/{purpose}/{uuid.uuid4().hex}"


def durable(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and return it without its lineage, so that
    steps which repeat don't build on each other's plans and a lost executor costs one step."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()
