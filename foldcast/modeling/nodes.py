"""NumPy representation of a forest for vectorized scoring of encoded rows within a Spark task.

MLlib scores one assembled vector at a time, and assembling it costs far more than traversing the
trees. Explanations score hundreds of samples per explained row, so splits are evaluated directly on
level codes and numeric values. Summation follows MLlib's order, so the scores are bit-identical.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Row, SparkSession

from foldcast.functions.sql_text import Scalar
from foldcast.modeling.forest import Forest
from foldcast.modeling.trees import JointTrees
from foldcast.sources.scratch import new_scratch_path


class _FlatTree(NamedTuple):
    """A tree as node arrays. Rows go right if `feature` is in (`low`, `high`]; leaves self-loop."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray
    votes: np.ndarray
    depth: int

    @classmethod
    def of(
        cls,
        nodes: Iterable[Row],
        sources: Mapping[int, tuple[int, int | None]],
        is_joint: bool,
    ) -> _FlatTree:
        """Build a tree from saved nodes sorted by id, so that parents precede their children."""
        node_records, depths = [], {0: 0}
        for node in nodes:
            split = (0, np.inf, np.inf)
            children = (node.id, node.id)
            if node.leftChild >= 0:
                feature, code = sources[node.split.featureIndex]
                (threshold,) = node.split.leftCategoriesOrThreshold
                split = (
                    (feature, threshold, np.inf)
                    if code is None
                    else (feature, code - 1, code)
                )
                children = node.leftChild, node.rightChild
                depths |= dict.fromkeys(children, depths[node.id] + 1)
            counts = np.array(node.impurityStats)
            votes = counts / (counts.sum() or 1) if is_joint else [node.prediction]
            node_records.append((*split, children, votes))
        feature, low, high, children, votes = map(np.array, zip(*node_records))
        return cls(
            feature, low + 0.0, high + 0.0, children, votes, max(depths.values())
        )

    def vote(self, values: np.ndarray) -> np.ndarray:
        row_indices = np.arange(values.shape[1])
        offsets = self.feature * len(row_indices)
        node_ids = np.zeros_like(row_indices)
        for _ in range(self.depth):
            split_values = values.take(offsets.take(node_ids) + row_indices)
            goes_right = (split_values > self.low.take(node_ids)) & (
                split_values <= self.high.take(node_ids)
            )
            node_ids = self.children.take(node_ids + node_ids + goes_right)
        return self.votes.take(node_ids, axis=0)


@dataclass(frozen=True)
class FlatForest:
    """A forest's flattened trees, by ensemble. Its levels must be few enough to collect."""

    ensembles: list[list[_FlatTree]]
    classes: list[Scalar]
    is_joint: bool

    @classmethod
    def of(cls, spark: SparkSession, forest: Forest) -> FlatForest:
        is_joint = isinstance(forest.trees, JointTrees)
        sources = forest.preparation.sources()
        ensembles = []
        for ensemble in forest.trees.ensembles:
            # PySpark does not expose tree nodes, so save the model and read them from Parquet.
            ensemble.save(location := new_scratch_path(spark, "nodes"))
            node_rows = (
                spark.read.parquet(f"{location}/data")
                .select("treeID", "nodeData.*")
                .collect()
            )
            by_tree = groupby(sorted(node_rows), lambda node: node.treeID)
            ensembles.append(
                [_FlatTree.of(nodes, sources, is_joint) for _, nodes in by_tree]
            )
        return cls(ensembles, forest.classes, is_joint)

    def score(self, values: np.ndarray, classes: Iterable[Scalar]) -> list[np.ndarray]:
        """Return probabilities for each of `classes`, given `values` of shape (features, rows)."""
        values = np.ascontiguousarray(values)
        vote_sums = [
            reduce(np.add, (tree.vote(values) for tree in trees))
            for trees in self.ensembles
        ]
        if self.is_joint:
            raw_scores = list(vote_sums[0].T)
        else:
            raw_scores = [
                votes[:, 0] / len(trees)
                for votes, trees in zip(vote_sums, self.ensembles)
            ]
        if len(raw_scores) == 1 and not self.is_joint:
            probabilities = [1 - raw_scores[0], raw_scores[0]]
        else:
            total = reduce(np.add, raw_scores)
            uniform = np.full((len(raw_scores), len(total)), 1 / len(raw_scores))
            probabilities = np.divide(raw_scores, total, out=uniform, where=total != 0)
        by_class = dict(zip(self.classes, probabilities))
        return [by_class.get(name, np.zeros(values.shape[1])) for name in classes]
