"""Spark session configuration for the shop's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings tune speed and memory use on large inputs; they do not affect results.
JOIN_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every build-side partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
RECOMMENDED_SETTINGS = {
    **JOIN_SETTINGS,
    # Keep streaming deduplication state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches repeat the same stages; cache codegen to compile each once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying any recommended settings that are not already set."""
    conf = SparkConf().setAppName("tillhouse")
    conf.setAll(list({**_STARTUP_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return ensure_required_settings(spark)


def ensure_required_settings(spark: SparkSession) -> SparkSession:
    """Apply any unset `JOIN_SETTINGS`, disable union output partitioning and return the session.

    Spark 4.1 skips the shuffle after a union of co-partitioned inputs, but can lose that
    partitioning when it later reuses an exchange. A join downstream of the union then fails.
    """
    apply_default_settings(spark, JOIN_SETTINGS)
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless the session already has a value for it."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
