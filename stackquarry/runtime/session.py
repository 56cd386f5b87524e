"""Spark session setup for the CLI and tests. Query results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CLUSTER_DEFAULTS = {
    # Start high: adaptive query execution coalesces small partitions, but only splits large ones in joins.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    # Streaming queries keep every seen ID in state, which would outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with cluster or local-mode defaults. ``settings`` and the launcher's config take precedence."""
    builder = SparkSession.builder.appName("stackquarry").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    local_defaults = {
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }
    defaults = local_defaults if sc.master.startswith("local") else CLUSTER_DEFAULTS
    for key, value in {"spark.sql.session.timeZone": "UTC", **defaults}.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
