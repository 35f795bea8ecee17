"""Local linear surrogate models whose weights explain individual predictions.

Each row has its own set of neighbours. Sampling, scoring and fitting run in batches within the
row's partition, so the expanded rows are never shuffled or persisted.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from foldcast.explain.background import Background
from foldcast.explain.neighbours import (
    BLOCK_SIZE,
    NEIGHBOUR,
    FEATURE_VALUES,
    sample_feature_values,
    feature_values,
    build_neighbour_blocks,
    score_feature_values,
    with_neighbours,
)
from foldcast.functions.sql_text import Scalar, array_of
from foldcast.modeling.columns import FEATURE
from foldcast.modeling.forest import Forest
from foldcast.modeling.nodes import FlatForest
from foldcast.modeling.split import SEED
from foldcast.workers import prepare_workers

N_NEIGHBOURS = 500

# Width of the kernel that weights neighbours by distance, and the L2 regularization strength.
KERNEL_WIDTH = 3.0
RIDGE_PENALTY = 1.0

_KEYS_PER_BATCH = 16

# Maps a record batch to the feature levels or bins, and the score, of each neighbour it represents.
BatchExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def compute_local_weights(
    df: DataFrame,
    keys: Sequence[str],
    forest: Forest,
    background: Background,
    target: Scalar,
    n_neighbours: int = N_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Estimate, per row, how much leaving each feature unchanged adds to the `target` probability.

    A neighbour's feature counts as unchanged if it has the same level or bin as the original row.

    Args:
        df: The raw rows to explain.
        keys: The columns that identify a row and determine its random samples.
        forest: The model to explain.
        background: The feature distributions of the model's training data.
        target: The class whose probability is explained.
        n_neighbours: The number of samples per row, excluding the row itself.
        seed: The random seed for sampling.

    Returns:
        The key columns and `weights`, an array of `feature` and `weight` structs.
    """
    features_df = feature_values(df, keys, forest)
    count = n_neighbours + 1
    if background.vocabulary is None:
        neighbours = build_neighbour_blocks(features_df, keys, count, seed)
        rows_per_key = math.ceil(count / BLOCK_SIZE)
        extractor = _make_sampling_extractor(
            background, count, FlatForest.of(df.sparkSession, forest), target
        )
    else:
        # High-cardinality levels cannot be inlined and need a join between sampling and scoring.
        sampled_df = with_neighbours(features_df, keys, background, count, seed)
        neighbours = score_feature_values(
            sampled_df, forest, {"_score": target}
        ).selectExpr(
            *keys,
            NEIGHBOUR,
            f"{background.cells(FEATURE_VALUES)} AS cells",
            "_score AS score",
        )
        if forest.preparation.vocabulary.shuffles:
            neighbours = neighbours.repartition(*keys).sortWithinPartitions(
                *keys, NEIGHBOUR
            )
        rows_per_key = count
        extractor = _extract_precomputed
    named_weights = f"arrays_zip({array_of(forest.preparation.features)}, weights)"
    return fit_ridge_models(neighbours, keys, rows_per_key, extractor).withColumn(
        "weights",
        F.expr(
            f"CAST({named_weights} AS array<struct<{FEATURE}: string, weight: double>>)"
        ),
    )


def fit_ridge_models(
    neighbours: DataFrame,
    keys: Sequence[str],
    rows_per_key: int,
    extractor: BatchExtractor,
) -> DataFrame:
    """Fit one ridge regression per key and return its coefficients as `weights`.

    The score is regressed on whether each feature matches the key's first row. The rows of a key
    must be contiguous within one partition. A neighbour that differs in the level or bin of z
    features has the sample weight `exp(-z / (2 * width**2))`.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = []
        for batch in batches:
            rows = pa.concat_batches([*remainder, batch])
            n_complete_rows = len(rows) - len(rows) % rows_per_key
            chunk_size = _KEYS_PER_BATCH * rows_per_key
            rows, remainder = rows[:n_complete_rows], [rows[n_complete_rows:]]
            for start in range(0, n_complete_rows, chunk_size):
                chunk = rows.slice(start, chunk_size)
                key_rows = chunk.select(keys).take(
                    np.arange(0, len(chunk), rows_per_key)
                )
                bins, scores = extractor(chunk)
                scores = scores.reshape(len(key_rows), -1)
                weights = _solve_ridge_batch(bins.reshape(*scores.shape, -1), scores)
                yield key_rows.append_column("weights", pa.array(list(weights)))

    prepare_workers(neighbours.sparkSession)
    key_fields = [neighbours.schema[key] for key in keys]
    return neighbours.mapInArrow(
        fit_partition, StructType(key_fields).add("weights", ArrayType(DoubleType()))
    )


def select_top_features(
    weights_df: DataFrame, keys: Sequence[str], count: int = 5
) -> DataFrame:
    """Return each row's top `count` features ranked by absolute weight, breaking ties by name."""
    sortable_expr = (
        "transform(weights, w -> struct(-abs(w.weight) AS order, w AS entry))"
    )
    top_features_expr = f"slice(sort_array({sortable_expr}).entry, 1, {count})"
    ranked_df = weights_df.selectExpr(
        *keys, f"posexplode({top_features_expr}) AS (place, entry)"
    )
    return ranked_df.selectExpr(*keys, "place + 1 AS feature_rank", "entry.*")


def top_reason(weights_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each row's `top_reason`: the feature with the largest positive weight, or null."""
    positive_expr = "filter(weights, w -> w.weight > 0)"
    top_entry_expr = f"array_min(transform({positive_expr}, w -> struct(-w.weight AS order, w AS entry))).entry"
    return weights_df.selectExpr(*keys, f"{top_entry_expr}.{FEATURE} AS top_reason")


def _make_sampling_extractor(
    background: Background, count: int, flat_forest: FlatForest, target: Scalar
) -> BatchExtractor:
    """Build an extractor that samples and scores the output of `build_neighbour_blocks`.

    It runs in the worker that fits the models, so sampled values are never transferred.
    """
    distributions = background.distributions()
    bin_edges = [background.cuts.get(name) for name in background.stretches]

    def sample_and_score(blocks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        values = sample_feature_values(blocks, count, distributions)
        bins = [
            (
                samples
                if edges is None
                else np.less.outer(edges, samples).sum(axis=0, dtype=np.int8)
            )
            for samples, edges in zip(values, bin_edges)
        ]
        return (
            np.array(bins, dtype=np.int32).T.copy(),
            flat_forest.score(values, [target])[0],
        )

    return sample_and_score


def _extract_precomputed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["cells"].flatten().to_numpy(), batch["score"].to_numpy()


def _solve_ridge_batch(bins: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Solve a batch of weighted ridge regressions, centring instead of fitting intercepts."""
    mismatches = (bins != bins[:, :1]).astype(float)
    sample_weights = np.exp(
        -mismatches.sum(axis=2, keepdims=True) / (2 * KERNEL_WIDTH**2)
    )
    mismatches -= (sample_weights * mismatches).sum(
        axis=1, keepdims=True
    ) / sample_weights.sum(1, keepdims=True)
    weighted_transpose = (sample_weights * mismatches).transpose(0, 2, 1)
    gram = weighted_transpose @ mismatches + RIDGE_PENALTY * np.eye(bins.shape[2])
    score_deltas = (scores[:, :1] - scores)[:, :, None]
    return np.linalg.solve(gram, weighted_transpose @ score_deltas)[:, :, 0] + 0.0
