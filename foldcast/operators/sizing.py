"""Shuffle tuning that bounds task size for jobs that explode rows across as-of dates.

Spark sizes tasks by their shuffle input and caps the task count at the session's shuffle partition
count. A snapshot is shuffled as small partial aggregates, which expand to a wide row per date only
inside the task. Without tuning, these tasks grow with the input tables.
"""

import math
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from foldcast.folds import Calendar
from foldcast.sources.scratch import checkpoint_df

# Target task size, measured as input bytes multiplied by the number of dates.
TASK_BYTES = 96 * 1024 * 1024

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_SESSION_CONF_LOCK = threading.RLock()


@contextmanager
def bounded_tasks(df: DataFrame, calendar: Calendar) -> Iterator[None]:
    """Temporarily scale shuffle partitioning to the input size of `df` and the number of dates.

    Session settings that already give smaller partitions are kept. All are restored on exit.
    """
    spark = df.sparkSession
    partition_bytes = math.ceil(TASK_BYTES / len(calendar))
    with _SESSION_CONF_LOCK, ExitStack() as stack:
        min_partitions = math.ceil(_source_bytes(df) / partition_bytes)
        java_utils = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils
        overrides = {
            _SHUFFLE_PARTITIONS_KEY: max(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), min_partitions
            ),
            _ADVISORY_PARTITION_SIZE_KEY: min(
                java_utils.byteStringAsBytes(
                    spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY)
                ),
                partition_bytes,
            ),
        }
        for key, value in overrides.items():
            if (previous := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous)
            spark.conf.set(key, value)
        yield


def checkpoint_by_date(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Checkpoint `df` with the shuffle settings from `bounded_tasks`."""
    with bounded_tasks(df, calendar):
        return checkpoint_df(df)


def _source_bytes(df: DataFrame) -> int:
    """Return the total size of the distinct source tables of `df`, skipping unknown sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = {
        leaf.semanticHash(): int(leaf.stats().sizeInBytes())
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().endswith("Relation")
    }
    return sum(size for size in sizes.values() if size < unknown_size)
