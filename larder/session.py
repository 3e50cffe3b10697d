"""Spark session setup, default configuration and concurrent job execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("larder").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Large shuffles report only average block sizes by default, which would hide skew.
            "spark.shuffle.accurateBlockSkewedFactor": "2",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default SQL settings without overriding values already set."""
    defaults = {
        # Split skewed join partitions even if a downstream operator then needs an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # A join that AQE converts to a broadcast join after its shuffle gets no skew handling,
        # so it can propagate a skewed partition to downstream operators.
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        # Rows with a hot key compress so well that partition size understates the actual skew.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        # Shop JSON can contain duplicate keys. Keep the last value, as browsers do.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # Bodies can reach 1 MB, so the default 4096 rows per batch could exhaust executor memory.
        "spark.sql.parquet.columnarReaderBatchSize": "512",
        # Tables have many small folders, and one listing task each would be slower than the read.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # Streaming state has one row per listing, which is too large for the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
