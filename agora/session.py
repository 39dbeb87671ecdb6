"""Session settings the jobs are designed for, and a builder that applies them.

The library never changes settings of a session it is given; these are what
a deployment should start from.  Adaptive execution coalesces small shuffle
partitions and splits skewed join partitions (a key holding a large share
of the rows is spread over several tasks), larger scan splits cut task
overhead on big Parquet files, and the RocksDB state store keeps streaming
state on local disk instead of executor memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024

CLUSTER_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shuffle_partitions_for(shuffle_bytes: int, cores: int) -> int:
    """Initial shuffle partitions: about 256 MB each, at least two waves of tasks.

    Adaptive execution coalesces them afterwards, so erring high is cheap.
    """
    return max(2 * cores, math.ceil(shuffle_bytes / TARGET_PARTITION_BYTES))


def build_session(
    app_name: str = "agora",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`CLUSTER_CONF` applied (``extra`` overrides it)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
