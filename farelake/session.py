"""SparkSession creation and configuration for farelake jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from py4j.java_collections import JavaArray
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins with lookups too large to broadcast rely on AQE to split partitions skewed by busy zones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of small cached results too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Tables are partitioned by day; listing a year of partitions is not worth a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Skip the pre-write sort in the common case where a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A parsed weather response can take 30 KB, too much for the default cache batch of 10,000 rows.
    "spark.sql.inMemoryColumnarStorage.batchSize": "1000",
    # A full run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TRIM_COMMAND = "systemTrimNativeHeap"
_COMMAND_PARAMETERS = (
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)

# Maps (session, config key) to (reference count, value before the first override).
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results are independent of its settings, including the time zone."""
    builder = SparkSession.builder.appName("farelake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def held_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override config ``name``, restoring it when the last override across all threads exits.

    The override is visible to other jobs in the session, so only use settings that do not affect results.
    """
    key = spark, name
    with _overrides_lock:
        ref_count, original_value = _active_overrides.get(key) or (
            0,
            spark.conf.get(name, None),
        )
        spark.conf.set(name, value)
        _active_overrides[key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _active_overrides.pop(key)
            if ref_count > 1:
                _active_overrides[key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def release_native_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the OS, if the JVM supports the trim command.

    Compiling a new query allocates native memory briefly, but the C allocator retains it across its
    arenas. Over dozens of queries this adds up to hundreds of megabytes outside the heap limit.
    """
    jvm = spark._jvm

    def to_java_array(class_name: str, *values: object) -> JavaArray:
        java_array = spark.sparkContext._gateway.new_array(
            getattr(jvm, class_name), len(values)
        )
        java_array[:] = values
        return java_array

    # The MBeanServer implementation class is inaccessible, so look up the method on the interface.
    load_class = getattr(jvm, "java.lang.Class").forName
    parameter_types = to_java_array(
        "java.lang.Class", *map(load_class, _COMMAND_PARAMETERS)
    )
    invoke = (
        load_class("javax.management.MBeanServer")
        .getMethod("invoke", parameter_types)
        .invoke
    )
    mbean_server = getattr(
        jvm, "java.lang.management.ManagementFactory"
    ).getPlatformMBeanServer()
    mbean_name = getattr(jvm, "javax.management.ObjectName")(
        "com.sun.management:type=DiagnosticCommand"
    )
    with suppress(Py4JJavaError):
        invoke(
            mbean_server,
            to_java_array("java.lang.Object", mbean_name, _TRIM_COMMAND, None, None),
        )
