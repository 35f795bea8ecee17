"""Applicant screening example shared by the matrix, model and explanation queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from foldcast import presets
from foldcast.jobs.models import build_task
from foldcast.modeling.forest import Forest, TaskSpec
from foldcast.modeling.matrix import build_scoring_matrix, training_matrix
from foldcast.modeling.spec import ModelSpec
from foldcast.sources.scratch import checkpoint_df
from foldcast.sources.tables import Tables

LABEL = "outcome"
CLASSES = ("hold", "invite", "reject")
INVITE = "invite"


class Screening:
    """Lazily builds the matrices and model for the full screening spec from a folder of tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = Tables.in_folder(spark, folder)
        self.spec = ModelSpec.from_file(presets.SCREENING_FULL)
        self.keys = list(self.spec.keys)

    @cached_property
    def training(self) -> DataFrame:
        return training_matrix(self.spec, self.tables)

    @cached_property
    def kept_training(self) -> DataFrame:
        """The training matrix, checkpointed so that repeated reads do not recompute its joins."""
        return checkpoint_df(self.training)

    @cached_property
    def scoring(self) -> DataFrame:
        return build_scoring_matrix(self.spec, self.tables)

    @cached_property
    def task(self) -> TaskSpec:
        return build_task(self.spec, self.tables, self.training)

    @cached_property
    def forest(self) -> Forest:
        return Forest.fit(self.kept_training, self.task)

    @property
    def training_and_scoring(self) -> DataFrame:
        return self.training.drop(LABEL).union(self.scoring)
