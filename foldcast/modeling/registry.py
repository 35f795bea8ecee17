"""Model registry, model store and score table, all keyed by the same model id."""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.modeling.forest import Forest
from foldcast.operators.bounded import create_small_df
from foldcast.operators.joins import join_lookup
from foldcast.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

MODEL_ID = "algorithm_id"

_ENTRY_SCHEMA = (
    "algorithm_name string, algorithm_description string, algorithm_details string"
)


@dataclass(frozen=True)
class ModelRegistry:
    """Append-only registry of each model's name, spec and feature list."""

    spark: SparkSession
    folder: str

    def register(self, name: str, description: str, features: Iterable[str]) -> int:
        """Append an entry and return its id. Ids start at 1 and are never reused.

        Each entry has its own partition, reserved by a marker file that must not already exist. On
        file systems with atomic rename, such as HDFS, concurrent jobs cannot get the same id.
        """
        fs = HadoopFileSystem(self.spark)
        existing_ids = (
            int(entry.name.removeprefix("id=")) for entry in fs.entries(self.folder)
        )
        model_id = max(existing_ids, default=0) + 1
        fs.write_line(f"{self.folder}/id={model_id}/_CLAIMED", name)
        details = json.dumps(
            sorted(features), separators=(",", ":"), ensure_ascii=False
        )
        entry_df = create_small_df(
            self.spark, [(name, description, details)], _ENTRY_SCHEMA
        )
        entry_df.write.mode("append").parquet(f"{self.folder}/id={model_id}")
        log.info("registered %s as model %d", name, model_id)
        return model_id

    def entries(self) -> DataFrame:
        schema = f"id bigint, {_ENTRY_SCHEMA}"
        if not HadoopFileSystem(self.spark).exists(self.folder):
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.folder)
            .selectExpr("id", "* EXCEPT (id)")
        )

    def latest_id(self, description: str) -> int | None:
        """Return the id of the latest entry with exactly this description, or None."""
        matching_df = self.entries().where(
            F.col("algorithm_description") == description
        )
        return matching_df.agg(F.max("id")).first()[0]


@dataclass(frozen=True)
class ModelStore:
    """Write-once storage for fitted models, with one `id<id>_<name>` directory per model."""

    spark: SparkSession
    folder: str

    def save(self, forest: Forest, model_id: int, name: str) -> None:
        if model_id in self:
            raise FileExistsError(f"{self.folder} already has a model {model_id}")
        forest.save(self.spark, f"{self.folder}/id{model_id}_{name}")

    def load(self, model_id: int) -> Forest:
        location = self._location(model_id)
        if location is None:
            raise LookupError(f"{self.folder} has no model {model_id}")
        return Forest.load(self.spark, location)

    def __contains__(self, model_id: int) -> bool:
        return self._location(model_id) is not None

    def _location(self, model_id: int) -> str | None:
        for entry in HadoopFileSystem(self.spark).entries(
            self.folder, f"id{model_id}_*"
        ):
            location = f"{self.folder}/{entry.name}"
            if Forest.is_saved(self.spark, location):
                return location
        return None


@dataclass(frozen=True)
class ScoreTable:
    """Append-only score table, partitioned by model id so single-model reads scan one partition."""

    spark: SparkSession
    folder: str

    def append(self, scores: DataFrame, model_id: int) -> None:
        """Append scores to one model's partition. Different models can append concurrently."""
        scores.write.mode("append").parquet(f"{self.folder}/{MODEL_ID}={model_id}")

    def take_over(self, scores: DataFrame) -> None:
        """Import externally stored scores, which must include an `algorithm_id` column."""
        scores.write.mode("append").partitionBy(MODEL_ID).parquet(self.folder)

    def read(self, model_id: int | None = None) -> DataFrame | None:
        """Read scores for one model or all models, merging schemas. Return None if there are none."""
        fs = HadoopFileSystem(self.spark)
        partitions = [entry.name for entry in fs.entries(self.folder)]
        if model_id is not None:
            partitions = [f"{MODEL_ID}={model_id}"]
        non_empty_paths = list(
            filter(fs.any_entry, (f"{self.folder}/{name}" for name in partitions))
        )
        if not non_empty_paths:
            return None
        scores = self.spark.read.options(
            basePath=self.folder, mergeSchema=True
        ).parquet(*non_empty_paths)
        return scores.withColumn(MODEL_ID, F.col(MODEL_ID).cast("bigint"))

    def unscored(
        self,
        df: DataFrame,
        keys: Sequence[str],
        model_id: int,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows of `df` whose key this model has not scored yet.

        Pass a small superset of the keys in `df` as `among` to filter the scores as they are read.
        """
        scored_df = self.read(model_id)
        if scored_df is None:
            return df
        if among is not None:
            scored_df = join_lookup(scored_df, among, keys, "left_semi")
        return df.join(scored_df.select(*keys), list(keys), "left_anti")
