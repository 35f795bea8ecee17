"""A random forest model bundled with its fitted preprocessor and class labels."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from foldcast.concurrency import run_concurrently
from foldcast.functions.sql_text import Scalar, in_list_expr, quoted
from foldcast.modeling.classes import (
    MAX_CLASSES,
    class_counts,
    class_index_expr,
    score_column,
)
from foldcast.modeling.preparation import VECTOR, Preprocessor
from foldcast.modeling.trees import (
    PROBABILITIES,
    CLASS_INDEX,
    DEFAULT_HYPERPARAMETERS,
    Hyperparameters,
    Trees,
    per_tree_importances,
    grow_trees,
    load_trees,
)
from foldcast.operators.bounded import create_small_df
from foldcast.operators.ranking import rank_counts
from foldcast.sources.files import HadoopFileSystem
from foldcast.sources.scratch import checkpoint_df

OUTCOME = "outcome"

# Partition size in cells (rows x columns): smaller tasks are mostly overhead, larger are oversized.
_MIN_PARTITION_CELLS = 2**21
_MAX_PARTITION_CELLS = 2**26
_SMALL_PARTITIONS = 8

_ROW_HASH = "_ticket"

_IMPORTANCE_SCHEMA = "column_name string, feature string, importance double, importance_std double, feature_rank int"


@dataclass(frozen=True)
class TaskSpec:
    """The column roles of a feature matrix. A label with more than `max_classes` is an error."""

    keys: Sequence[str]
    label: str
    features: Sequence[str]
    categorical: Sequence[str]
    max_classes: int = MAX_CLASSES

    @classmethod
    def over(cls, df: DataFrame, keys: Sequence[str], label: str) -> TaskSpec:
        """Infer a spec with all other columns as features and string features as categorical."""
        dtypes = {
            name: dtype for name, dtype in df.dtypes if name not in (*keys, label)
        }
        return cls(
            keys,
            label,
            list(dtypes),
            [name for name in dtypes if dtypes[name] == "string"],
        )

    @property
    def numeric(self) -> list[str]:
        return [name for name in self.features if name not in self.categorical]


@dataclass(frozen=True)
class Forest:
    """A fitted model that scores raw rows."""

    preparation: Preprocessor
    trees: Trees
    classes: list[Scalar]
    settings: Hyperparameters

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        task: TaskSpec,
        settings: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    ) -> Forest:
        """Fit the preprocessor and train the trees. `df` is read twice."""
        return TrainingSet.prepare(df, task, settings).grow(settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        metadata = json.loads(HadoopFileSystem(spark).first_line(f"{path}/model.json"))
        preprocessor, trees = run_concurrently(
            spark,
            lambda: Preprocessor.load(spark, f"{path}/preparation"),
            lambda: load_trees(spark, f"{path}/trees"),
        )
        return cls(
            preprocessor,
            trees,
            metadata["classes"],
            Hyperparameters(**metadata["settings"]),
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a save to `path` completed."""
        return HadoopFileSystem(spark).exists(f"{path}/model.json")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory using only Parquet and JSON, with no pickles."""
        run_concurrently(
            spark,
            lambda: self.preparation.save(spark, f"{path}/preparation"),
            lambda: self.trees.save(f"{path}/trees"),
        )
        metadata = {"classes": self.classes, "settings": asdict(self.settings)}
        HadoopFileSystem(spark).write_line(f"{path}/model.json", json.dumps(metadata))

    def score_columns(
        self, classes: Sequence[Scalar] | None = None
    ) -> dict[str, Scalar]:
        """Map score column names to `classes` (default: all, or only the second if binary)."""
        default_classes = self.classes[1:] if len(self.classes) == 2 else self.classes
        return {score_column(name): name for name in classes or default_classes}

    def score(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        score_cols: Mapping[str, Scalar] | None = None,
    ) -> DataFrame:
        """Return `keep_cols` plus the predicted probability of each class in `score_cols`.

        Rows with missing values or unseen categories are kept. Classes unseen in training score 0.
        """
        # Encoding overwrites the feature columns, so copy the passthrough columns first.
        aliases = {f"_kept{i}": name for i, name in enumerate(keep_cols)}
        aliased_df = df.selectExpr(
            "*", *(f"{quoted(name)} AS {alias}" for alias, name in aliases.items())
        )
        scores_df = self.score_coded(
            self.preparation.coded(aliased_df), list(aliases), score_cols
        )
        return scores_df.withColumnsRenamed(aliases)

    def score_coded(
        self,
        encoded_df: DataFrame,
        keep_cols: Sequence[str],
        score_cols: Mapping[str, Scalar] | None = None,
    ) -> DataFrame:
        """Like `score`, for rows whose features are already encoded and imputed."""
        return self.score_vectors(
            self.preparation.assemble(encoded_df), keep_cols, score_cols
        )

    def score_vectors(
        self,
        vectors_df: DataFrame,
        keep_cols: Sequence[str],
        score_cols: Mapping[str, Scalar] | None = None,
    ) -> DataFrame:
        """Like `score`, for feature vectors already assembled by this model's preprocessor."""
        probability_exprs = {
            name: f"{PROBABILITIES}[{i}]" for i, name in enumerate(self.classes)
        }
        requested_scores = (score_cols or self.score_columns()).items()
        return self.trees.with_chances(vectors_df).selectExpr(
            *map(quoted, keep_cols),
            *(
                f"{probability_exprs.get(name, '0D')} AS {quoted(column)}"
                for column, name in requested_scores
            ),
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each preprocessed column's impurity-based importance, std over trees and rank."""
        by_tree = per_tree_importances(self.trees)
        importances = by_tree.sum(axis=0) / (by_tree.sum() or 1)
        stds = by_tree.std(axis=0)
        # Tree size bounds the number of used columns. Unused ones are unbounded and rank by name.
        is_used = in_list_expr("position", importances.nonzero()[0].tolist())
        columns_df = self.preparation.columns()
        used_columns = sorted(
            columns_df.where(is_used).collect(),
            key=lambda row: (-importances[row[0]], row[1]),
        )
        rows = [
            (name, feature, importances[position], stds[position], rank)
            for rank, (position, name, feature) in enumerate(used_columns, 1)
        ]
        unused_df = columns_df.where(f"NOT ({is_used})").selectExpr(
            "*", "0D AS importance", "1 AS n"
        )
        ranked_unused_df = rank_counts(
            checkpoint_df(unused_df), ["importance"], "column_name", ["n"]
        ).selectExpr(
            "column_name",
            "feature",
            "importance",
            "0D",
            f"int({len(used_columns)} + n_so_far)",
        )
        return create_small_df(spark, rows, _IMPORTANCE_SCHEMA).union(ranked_unused_df)


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed rows, reusable across forests that differ only in tree hyperparameters."""

    preparation: Preprocessor
    vectors: DataFrame
    class_counts: dict[Scalar, int]

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        task: TaskSpec,
        settings: Hyperparameters,
        held_out: str = "false",
    ) -> TrainingSet:
        """Preprocess all labeled rows, excluding those that match `held_out` from fitting.

        Output of `repartition_deterministically` is not rewritten, so many fits can share it.
        """
        if _ROW_HASH not in df.columns:
            df = repartition_deterministically(
                df, task, training_partition_count(df, task)
            )
        labeled_df = df.where(f"{quoted(task.label)} IS NOT NULL")
        train_df = labeled_df.where(f"NOT ({held_out})")
        preprocessor_args = (settings.impute_strategy, settings.variance_threshold)
        counts, preprocessor = run_concurrently(
            df.sparkSession,
            lambda: class_counts(train_df, task.label, task.max_classes),
            lambda: Preprocessor.fit(
                train_df, task.features, task.categorical, *preprocessor_args
            ),
        )
        if not counts:
            raise ValueError("there are no labelled rows to train on")
        vectors_df = preprocessor.assemble(preprocessor.coded(labeled_df)).selectExpr(
            _ROW_HASH,
            f"{held_out} AS _held_out",
            f"{quoted(task.label)} AS {OUTCOME}",
            VECTOR,
        )
        if preprocessor.vocabulary.listed is None:
            # The join with the vocabulary table may have shuffled the rows.
            vectors_df = _repartition_by_hash(
                vectors_df, _partition_count(sum(counts.values()) * preprocessor.width)
            )
        return cls(preprocessor, vectors_df, counts)

    def held_out_scores(
        self, settings: Hyperparameters, score_cols: Mapping[str, Scalar]
    ) -> DataFrame:
        """Train a forest and return `outcome` and `score_cols` for each held-out row.

        Scores are checkpointed eagerly so a query over many fits does not ship all their trees.
        """
        held_out_df = self.vectors.where("_held_out")
        return checkpoint_df(
            self.grow(settings).score_vectors(held_out_df, [OUTCOME], score_cols)
        )

    def grow(self, settings: Hyperparameters) -> Forest:
        classes = list(self.class_counts)
        n_rows = sum(self.class_counts.values())
        is_sampled = (
            f"pmod({_ROW_HASH}, {n_rows}) < {settings.max_training_rows or n_rows}"
        )
        index_expr = f"{class_index_expr(OUTCOME, classes)} AS {CLASS_INDEX}"
        train_df = self.vectors.where(f"NOT _held_out AND {is_sampled}").selectExpr(
            index_expr, VECTOR
        )
        # Persist to disk: MLlib reads its input three times and needs the memory for its own copy.
        train_df.persist(StorageLevel.DISK_ONLY)
        try:
            trees = grow_trees(train_df, len(classes), settings)
        finally:
            train_df.unpersist()
        return Forest(self.preparation, trees, classes, settings)


def repartition_deterministically(
    df: DataFrame, task: TaskSpec, num_partitions: int
) -> DataFrame:
    """Repartition and sort the rows by a hash of their keys, then checkpoint them.

    MLlib samples each tree's rows by their position within a partition. Fixing that order makes
    the forest independent of both the input partitioning and the cluster size.
    """
    row_hash_expr = f"xxhash64({', '.join(map(quoted, task.keys))}) AS {_ROW_HASH}"
    return _repartition_by_hash(df.selectExpr("*", row_hash_expr), num_partitions)


def training_partition_count(df: DataFrame, task: TaskSpec) -> int:
    """Choose a partition count using only the labeled row count and estimated encoded width."""
    cardinality_exprs = (
        f"approx_count_distinct({quoted(name)})" for name in task.categorical
    )
    labeled_df = df.where(f"{quoted(task.label)} IS NOT NULL")
    n_rows, *cardinalities = labeled_df.selectExpr(
        "count(*)", *cardinality_exprs
    ).first()
    return _partition_count(n_rows * (len(task.numeric) + sum(cardinalities)))


def _partition_count(n_cells: int) -> int:
    min_partitions = min(_SMALL_PARTITIONS, n_cells // _MIN_PARTITION_CELLS + 1)
    return max(min_partitions, math.ceil(n_cells / _MAX_PARTITION_CELLS))


def _repartition_by_hash(df: DataFrame, num_partitions: int) -> DataFrame:
    return checkpoint_df(
        df.repartition(num_partitions, _ROW_HASH).sortWithinPartitions(_ROW_HASH)
    )
