"""SparkSession setup with the recommended configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Profiling keeps one sketch per feature. Above this many groups, Spark falls back to
    # sort-based aggregation and sorts every feature value.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single snapshot plan generates more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. The settings do not affect results."""
    conf = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    builder = SparkSession.builder.appName(app_name).config(map=conf)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, if higher."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)
