"""A Parquet table maintained by streaming upserts."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from foldcast.sources.files import HadoopFileSystem
from foldcast.streaming.inbox import start

# Written last to commit a batch. Records whether the batch is a full snapshot or a delta.
_COMMIT_MARKER = "_COMPLETE"
_WHOLE, _CHANGES = "whole", "changes"


class UpdateStream(NamedTuple):
    """A stream of keyed updates: full replacement rows, or increments if `additive`."""

    rows: DataFrame
    keys: Sequence[str]
    additive: bool = False

    def maintain(
        self, table_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that upserts into the `KeyedTable` at `table_path`."""
        spark = self.rows.sparkSession
        schema = self.rows.schema
        table = KeyedTable(spark, table_path, list(self.keys), schema, self.additive)
        table.declare()
        return start(
            self.rows, table.upsert, f"{table_path}/checkpoint", trigger_interval
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch writes a delta containing only the changed keys. Reads take the latest row per key,
    or sum the rows if the table is `additive`, so the cost of an upsert depends on the size of the
    delta rather than the table. After `merge_every` batches, the next upsert compacts the table
    into a full snapshot, and older batches no longer need to be read.
    """

    spark: SparkSession
    folder: str
    keys: list[str]
    schema: StructType
    additive: bool = False
    merge_every: int = 24

    @classmethod
    def open(cls, spark: SparkSession, table_path: str) -> KeyedTable:
        metadata = json.loads(
            HadoopFileSystem(spark).first_line(f"{table_path}/table.json")
        )
        schema = StructType.fromJson(metadata["schema"])
        return cls(spark, table_path, metadata["keys"], schema, metadata["additive"])

    def declare(self) -> None:
        """Write the table metadata, or validate that the existing metadata matches."""
        fs = HadoopFileSystem(self.spark)
        metadata_path = f"{self.folder}/table.json"
        metadata = {
            "keys": self.keys,
            "schema": self.schema.jsonValue(),
            "additive": self.additive,
        }
        if not fs.exists(metadata_path):
            fs.write_line(metadata_path, json.dumps(metadata))
        elif json.loads(fs.first_line(metadata_path)) != metadata:
            raise ValueError(f"{self.folder} holds another table")

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Idempotent across replays and retries of failed attempts."""
        fs = HadoopFileSystem(self.spark)
        batch_path = f"{self.folder}/rows/batch={batch_id}"
        if fs.exists(f"{batch_path}/{_COMMIT_MARKER}"):
            # Already committed, but Spark only saves the batch's state if the batch is evaluated.
            updates_df.write.format("noop").mode("append").save()
            return
        batch_type = _CHANGES
        live_paths = self._live_batches(fs)
        if len(live_paths) >= self.merge_every:
            batch_type = _WHOLE
            updates_df = updates_df.withColumn("batch", F.lit(batch_id)).unionByName(
                self._versions(live_paths)
            )
        if batch_type == _WHOLE or self.additive:
            updates_df = self._merged(updates_df)
        updates_df.write.mode("overwrite").parquet(batch_path)
        fs.write_line(f"{batch_path}/{_COMMIT_MARKER}", batch_type)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch. Safe while the stream is running."""
        live_paths = self._live_batches(HadoopFileSystem(self.spark))
        if not live_paths:
            return self.spark.createDataFrame([], self.schema)
        return self._merged(self._versions(live_paths))

    def _live_batches(self, fs: HadoopFileSystem) -> list[str]:
        """Return committed batch paths, newest first, up to and including the latest snapshot."""
        batch_dirs = fs.entries(f"{self.folder}/rows")
        live_paths = []
        for batch_id in sorted(
            (int(entry.name.partition("=")[2]) for entry in batch_dirs), reverse=True
        ):
            batch_path = f"{self.folder}/rows/batch={batch_id}"
            if fs.exists(f"{batch_path}/{_COMMIT_MARKER}"):
                live_paths.append(batch_path)
                if fs.first_line(f"{batch_path}/{_COMMIT_MARKER}") == _WHOLE:
                    break
        return live_paths

    def _versions(self, batch_paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.folder}/rows"
        )
        return reader.parquet(*batch_paths)

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        agg_func = F.sum if self.additive else partial(F.max_by, ord="batch")
        merged_df = versions_df.groupBy(*self.keys).agg(
            *(agg_func(name).alias(name) for name in value_cols)
        )
        return merged_df.select(*self.schema.names)
