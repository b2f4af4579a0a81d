"""Spark session setup and helpers for sharing it between jobs. No setting here affects results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

TUNING_CONF = {
    # Lookup joins check the size of the smaller side against this threshold before broadcasting it.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Split skewed join partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sighting rows are narrow and compress well, so even 1 MB is worth splitting across idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming state has one row per plate, which outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # A long-running stream would otherwise fill the shared directory with checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load reuses more generated classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_OVERRIDE_LOCK = Lock()
_CONF_OVERRIDE_REFCOUNTS: Counter[tuple[str, str]] = Counter()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``conf`` and ``spark-submit`` options take precedence over ``TUNING_CONF``."""
    builder = SparkSession.builder.appName("platebook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=_STARTUP_CONF | dict(conf or {})).getOrCreate()
    explicit_conf = spark.sparkContext.getConf()
    for name, value in TUNING_CONF.items():
        if not explicit_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def preferring(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session.

    Overrides are reference-counted across threads: the first to enter sets the value and the last to exit unsets it.
    """
    override_key = (spark._jsparkSession.sessionUUID(), name)
    with _CONF_OVERRIDE_LOCK:
        is_unset = spark.conf.get(name, None) is None
        is_override = is_unset or override_key in _CONF_OVERRIDE_REFCOUNTS
        if is_unset:
            spark.conf.set(name, value)
        if is_override:
            _CONF_OVERRIDE_REFCOUNTS[override_key] += 1
    try:
        yield
    finally:
        if is_override:
            with _CONF_OVERRIDE_LOCK:
                _CONF_OVERRIDE_REFCOUNTS[override_key] -= 1
                if not _CONF_OVERRIDE_REFCOUNTS[override_key]:
                    del _CONF_OVERRIDE_REFCOUNTS[override_key]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark job for each of a few independent items concurrently, to improve cluster utilization.

    Waits for all jobs to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
