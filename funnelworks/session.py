"""Spark session setup and tuning. Results do not depend on these settings, and reading a table never changes them."""

import re
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark import cloudpickle
from pyspark.sql import SparkSession

QUERY_SETTINGS = {
    # Split skewed join partitions aggressively, even at the cost of an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # The JVM does not JIT-compile larger methods, so wide report rows must skip whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# In local mode, a partition causes a straggler task well below the size thresholds that suit a cluster.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4MB",
}

# Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STREAM_START_LOCK = Lock()


def is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings not already set by the cluster or the caller, and return their keys.

    Local mode also defaults to one shuffle partition per core, since a stream opens a state store per partition.
    """
    if is_local(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        settings = {**settings, **LOCAL_SETTINGS, "spark.sql.shuffle.partitions": cores}
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults. A stream copies its settings at startup, so they can be unset afterwards."""
    with _STREAM_START_LOCK:
        applied_keys = _apply_default_settings(spark, QUERY_SETTINGS | STREAM_SETTINGS)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("funnelworks").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # These settings reduce planning and compilation time for the reports' wide query plans.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(spark, QUERY_SETTINGS)
    return spark
