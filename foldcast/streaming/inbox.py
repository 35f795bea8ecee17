"""Helpers for reading a landing directory as a stream and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files arriving in `input_dir` or its subdirectories as a stream."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(input_dir)


def start(
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `sink`, resuming from `checkpoint_dir`.

    The last batch may be replayed after a restart, so `sink` must be idempotent. Without a
    `trigger_interval`, such as "5 minutes", the query processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(sink)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
