"""Storage layout for a deployment's job outputs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldcast.folds import INPUT_DATE
from foldcast.functions.sql_text import literal
from foldcast.modeling.registry import ModelStore, ModelRegistry, ScoreTable
from foldcast.sources.csv_files import csv_location
from foldcast.sources.dated import DatedStore
from foldcast.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """A root directory on shared storage and the catalog database for published tables."""

    spark: SparkSession
    root: str
    database: str = "foldcast"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace for a single run under the cluster's checkpoint directory."""
        root = new_scratch_path(spark, "run")
        return cls(spark, root, root.rpartition("/")[2].replace("-", "_"))

    @property
    def snapshots(self) -> DatedStore:
        return DatedStore(self.spark, f"{self.root}/snapshots")

    @property
    def members(self) -> DatedStore:
        """The IDs in each snapshot, which are the only input needed to generate labels."""
        return DatedStore(self.spark, f"{self.root}/members", file_format="csv")

    def labels(self, horizon_days: int) -> DatedStore:
        path = f"{self.root}/canceled_within_{horizon_days}_days"
        return DatedStore(self.spark, path, INPUT_DATE, "csv")

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, f"{self.root}/registry")

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, f"{self.root}/models")

    @property
    def score_log(self) -> ScoreTable:
        """Train and test scores with their ground-truth labels."""
        return ScoreTable(self.spark, f"{self.root}/score_log")

    @property
    def current_scores(self) -> ScoreTable:
        """Inference scores for the prediction rows of a model spec."""
        return ScoreTable(self.spark, f"{self.root}/current_scores")

    @property
    def churn_scores(self) -> ScoreTable:
        return ScoreTable(self.spark, f"{self.root}/churn_scores")

    @property
    def churn_log(self) -> ScoreTable:
        """Train and test scores of churn models with their ground-truth labels."""
        return ScoreTable(self.spark, f"{self.root}/churn_log")

    def propensity_store(self, name: str) -> DatedStore:
        """Return the store holding the per-date results of a user-supplied SQL file."""
        return DatedStore(self.spark, f"{self.root}/propensity/{name}")

    @property
    def propensity_scores(self) -> ScoreTable:
        return ScoreTable(self.spark, f"{self.root}/propensity_scores")

    def export(self, name: str) -> str:
        """Return the path of a CSV export for downstream systems."""
        return csv_location(self.root, "exports", name)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet, overwriting any report with the same name, and read it back."""
        path = f"{self.root}/reports/{name}"
        df.write.mode("overwrite").parquet(path)
        log.info("wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stream(self, name: str) -> str:
        """Return the directory holding a stream's checkpoint and output table."""
        return f"{self.root}/streams/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a published table, creating the database if needed."""
        location = literal(f"{self.root}/tables")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        return f"{self.database}.{name}"
