"""The MLlib tree ensembles underlying a forest, and their hyperparameters.

MLlib's classifier merges sibling leaves that predict the same class, even if their probabilities
differ (e.g. 25% and 45%). Binary problems therefore use regression trees on a 0/1 indicator of the
second class. Its variance is half its Gini impurity, so the splits are equivalent, and the leaves
preserve the class probability. The choice of learner does not depend on class frequencies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.concurrency import map_concurrently
from foldcast.modeling.preparation import VECTOR, nominal_metadata
from foldcast.modeling.split import SEED
from foldcast.sources.files import HadoopFileSystem

CLASS_INDEX = "_class"
PROBABILITIES = "_chances"

LEARNERS = AUTO, JOINT, BY_CLASS = "auto", "joint", "by_class"


@dataclass(frozen=True)
class Hyperparameters:
    """Tunable hyperparameters for preprocessing and tree training.

    Attributes:
        n_trees: The total number of trees in the forest.
        learner: `joint` fits a single classifier. `by_class` divides the trees among one-vs-rest
            regressors and preserves leaf probabilities, but only supports Gini impurity. `auto`
            uses `by_class` for up to two classes and `joint` otherwise.
        max_training_rows: If set, train the trees on roughly this many rows, sampled by key.
            MLlib needs four bytes per row per column. Preprocessing is still fitted on all rows.
    """

    impute_strategy: str = "mean"
    variance_threshold: float = 0.0
    n_trees: int = 20
    max_depth: int = 8
    feature_subset: str | float = "sqrt"
    min_leaf_rows: int = 1
    impurity: str = "gini"
    bootstrap: bool = True
    seed: int = SEED
    learner: str = AUTO
    max_training_rows: int | None = None

    def __post_init__(self):
        if self.learner not in LEARNERS:
            raise ValueError(
                f"the learner must be one of {LEARNERS}, got {self.learner!r}"
            )


DEFAULT_HYPERPARAMETERS = Hyperparameters()


@dataclass(frozen=True)
class JointTrees:
    """A single random forest classifier for all classes."""

    model: RandomForestClassificationModel

    @property
    def ensembles(self) -> list[RandomForestClassificationModel]:
        return [self.model]

    def with_chances(self, vectors_df: DataFrame) -> DataFrame:
        return self.model.transform(vectors_df).withColumn(
            PROBABILITIES, vector_to_array(PROBABILITIES)
        )

    def save(self, location: str) -> None:
        self.model.save(f"{location}/joint")


@dataclass(frozen=True)
class PerClassTrees:
    """One-vs-rest regressors. With up to two classes, only the second class has a regressor."""

    ensembles: list[RandomForestRegressionModel]

    def with_chances(self, vectors_df: DataFrame) -> DataFrame:
        for ensemble in self.ensembles:
            vectors_df = ensemble.transform(vectors_df)
        prediction_cols = [ensemble.getPredictionCol() for ensemble in self.ensembles]
        if len(prediction_cols) == 1:
            probability_exprs = [f"1 - {prediction_cols[0]}", prediction_cols[0]]
        else:
            total_expr = " + ".join(prediction_cols)
            probability_exprs = [
                f"nvl(try_divide({col}, {total_expr}), 1 / {len(prediction_cols)})"
                for col in prediction_cols
            ]
        return vectors_df.selectExpr(
            "*", f"array({', '.join(probability_exprs)}) AS {PROBABILITIES}"
        )

    def save(self, location: str) -> None:
        for index, ensemble in enumerate(self.ensembles):
            ensemble.save(f"{location}/by_class/{index:04d}")


Trees = JointTrees | PerClassTrees


def grow_trees(vectors_df: DataFrame, n_classes: int, params: Hyperparameters) -> Trees:
    """Fit tree ensembles on a DataFrame with `VECTOR` and `CLASS_INDEX` columns.

    Raises:
        ValueError: The selected learner does not support the hyperparameters.
    """
    options = {
        "featuresCol": VECTOR,
        "maxDepth": params.max_depth,
        "featureSubsetStrategy": str(params.feature_subset),
        "minInstancesPerNode": params.min_leaf_rows,
        "bootstrap": params.bootstrap,
        "seed": params.seed,
    }
    if params.learner == JOINT or (params.learner == AUTO and n_classes > 2):
        label = F.col(CLASS_INDEX).alias("label", metadata=nominal_metadata(n_classes))
        options |= {"numTrees": params.n_trees, "impurity": params.impurity}
        classifier = RandomForestClassifier(**options)
        model = classifier.fit(vectors_df.select(label, VECTOR)).setProbabilityCol(
            PROBABILITIES
        )
        return JointTrees(model.setRawPredictionCol("").setPredictionCol(""))

    class_indices = range(n_classes) if n_classes > 2 else [1]
    if params.impurity != "gini":
        raise ValueError(f"only the learner {JOINT!r} can split by {params.impurity}")
    if params.n_trees < len(class_indices):
        raise ValueError(f"{params.n_trees} trees are too few for {n_classes} classes")

    def fit_class_regressor(index: int) -> RandomForestRegressionModel:
        n_trees = len(
            range(class_indices.index(index), params.n_trees, len(class_indices))
        )
        regressor = RandomForestRegressor(
            predictionCol=f"_share{index}", numTrees=n_trees, **options
        )
        return regressor.fit(
            vectors_df.selectExpr(f"double({CLASS_INDEX} = {index}) AS label", VECTOR)
        )

    return PerClassTrees(
        map_concurrently(vectors_df.sparkSession, fit_class_regressor, class_indices)
    )


def load_trees(spark: SparkSession, location: str) -> Trees:
    folder = f"{location}/by_class"
    paths = sorted(
        f"{folder}/{entry.name}" for entry in HadoopFileSystem(spark).entries(folder)
    )
    if paths:
        return PerClassTrees(list(map(RandomForestRegressionModel.load, paths)))
    return JointTrees(RandomForestClassificationModel.load(f"{location}/joint"))


def per_tree_importances(trees: Trees) -> np.ndarray:
    """Return normalized impurity-based feature importances, with one row per tree."""
    return np.array(
        [
            tree.featureImportances.toArray()
            for ensemble in trees.ensembles
            for tree in ensemble.trees
        ]
    )
