"""Generate perturbed copies of rows (neighbours) and score them with the model.

Each sample is derived from a hash of the seed, row key, neighbour index and feature. A row's
neighbours are therefore the same in every run, regardless of partitioning or other input rows.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from foldcast.explain.background import Background, to_numeric_features
from foldcast.functions.sql_text import Scalar, quoted
from foldcast.modeling.forest import Forest
from foldcast.modeling.nodes import FlatForest
from foldcast.modeling.split import SEED
from foldcast.session import shuffle_partition_count
from foldcast.workers import prepare_workers

NEIGHBOUR = "neighbour"
FEATURE_VALUES = "feature_values"

_HASH = "_hash"

# Serialising a row to Python costs more than sampling a neighbour, so send one row per block.
BLOCK_SIZE = 128
_BLOCKS_PER_BATCH = 64

# xxHash64 prime constants.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_5 = 0x27D4EB2F165667C5

# Up to this many bins, a linear scan is faster than a binary search.
_SMALL_BIN_COUNT = 16


def feature_values(df: DataFrame, keys: Sequence[str], forest: Forest) -> DataFrame:
    """Return the keys and `feature_values`: level codes and imputed values, in feature order.

    The result is repartitioned by key because neighbour sampling multiplies the work per row.
    """
    feature_cols = list(map(quoted, forest.preparation.features))
    numeric_df = to_numeric_features(
        df.selectExpr(*keys, *feature_cols), forest.preparation
    )
    assembled_df = numeric_df.selectExpr(
        *keys, f"array({', '.join(feature_cols)}) AS {FEATURE_VALUES}"
    )
    return assembled_df.repartition(shuffle_partition_count(df.sparkSession), *keys)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    background: Background,
    n_neighbours: int,
    seed: int = SEED,
) -> DataFrame:
    """Expand each `feature_values` row to `n_neighbours` rows, resampling all but the first."""
    distributions = background.distributions()

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCKS_PER_BATCH):
                chunk = batch.slice(start, _BLOCKS_PER_BATCH)
                block_indices, neighbour_indices = _expand_blocks(chunk, n_neighbours)
                values = sample_feature_values(chunk, n_neighbours, distributions)
                offsets = np.arange(len(neighbour_indices) + 1, dtype=np.int32) * len(
                    values
                )
                values_array = pa.ListArray.from_arrays(offsets, values.T.ravel())
                columns = [
                    *chunk.select(keys).take(block_indices).columns,
                    pa.array(neighbour_indices),
                    values_array,
                ]
                yield pa.record_batch(columns, [*keys, NEIGHBOUR, FEATURE_VALUES])

    prepare_workers(df.sparkSession)
    blocks_df = build_neighbour_blocks(df, keys, n_neighbours, seed)
    schema = StructType([blocks_df.schema[name] for name in (*keys, NEIGHBOUR)])
    neighbours_df = blocks_df.mapInArrow(
        sample_batches, schema.add(FEATURE_VALUES, ArrayType(DoubleType()))
    )
    if (vocabulary := background.vocabulary) is None:
        return neighbours_df
    feature_exprs = []
    for i, feature in enumerate(background.stretches):
        feature_exprs.append(f"{FEATURE_VALUES}[{i}]")
        if feature in vocabulary.missing:
            neighbours_df = vocabulary.draw(
                neighbours_df, feature, feature_exprs[-1], f"_code{i}"
            )
            feature_exprs[-1] = f"double(_code{i})"
    values_expr = (
        f"IF({NEIGHBOUR} = 0, {FEATURE_VALUES}, array({', '.join(feature_exprs)}))"
    )
    return neighbours_df.selectExpr(
        *keys, NEIGHBOUR, f"{values_expr} AS {FEATURE_VALUES}"
    )


def build_neighbour_blocks(
    df: DataFrame, keys: Sequence[str], n_neighbours: int, seed: int
) -> DataFrame:
    """Return one row per `BLOCK_SIZE` neighbours, with its start index and a seeded key hash."""
    return df.selectExpr(
        *keys,
        FEATURE_VALUES,
        f"xxhash64({seed}, {', '.join(map(quoted, keys))}) AS {_HASH}",
        f"explode(sequence(0, {n_neighbours - 1}, {BLOCK_SIZE})) AS {NEIGHBOUR}",
    )


def sample_feature_values(
    blocks: pa.RecordBatch, n_neighbours: int, distributions: Sequence[np.ndarray]
) -> np.ndarray:
    """Sample a features-by-neighbours array, picking a bin by its share, then a value within it."""
    block_indices, neighbour_indices = _expand_blocks(blocks, n_neighbours)
    hashes = _xxhash64_int32(
        blocks[_HASH].to_numpy().view(np.uint64)[block_indices], neighbour_indices
    )
    values = np.empty((len(distributions), len(neighbour_indices)))
    for i, (cdf, lows, widths) in enumerate(distributions):
        # Each 32-bit half of the hash gives a uniform number in [0, 1).
        bits = _xxhash64_int32(hashes, np.array([i + 1]))
        bin_draws = (bits >> 32).astype(np.uint32) / 2**32
        offset_draws = bits.astype(np.uint32) / 2**32
        if len(cdf) <= _SMALL_BIN_COUNT:
            bin_indices = (
                (cdf[:-1, None] <= bin_draws).sum(axis=0, dtype=np.int8).astype(np.intp)
            )
        else:
            bin_indices = np.searchsorted(cdf[:-1], bin_draws, "right")
        values[i] = lows.take(bin_indices) + widths.take(bin_indices) * offset_draws
    original_values = (
        blocks[FEATURE_VALUES].flatten().to_numpy().reshape(len(blocks), len(values))
    )
    values[:, neighbour_indices == 0] = original_values[
        block_indices[neighbour_indices == 0]
    ].T
    return values


def score_feature_values(
    df: DataFrame, forest: Forest, score_cols: Mapping[str, Scalar] | None = None
) -> DataFrame:
    """Score the `feature_values` column with `forest` and append `score_cols`."""
    features, score_cols = forest.preparation.features, dict(
        score_cols or forest.score_columns()
    )
    if forest.preparation.vocabulary.listed is None:
        feature_exprs = (
            f"{FEATURE_VALUES}[{i}] AS {quoted(name)}"
            for i, name in enumerate(features)
        )
        return forest.score_coded(
            df.selectExpr("*", *feature_exprs), df.columns, score_cols
        )
    flat_forest = FlatForest.of(df.sparkSession, forest)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (
                batch[FEATURE_VALUES]
                .flatten()
                .to_numpy()
                .reshape(len(batch), len(features))
            )
            scores = map(pa.array, flat_forest.score(values.T, score_cols.values()))
            yield pa.record_batch(
                [*batch.columns, *scores], [*batch.column_names, *score_cols]
            )

    prepare_workers(df.sparkSession)
    score_fields = [StructField(name, DoubleType()) for name in score_cols]
    return df.mapInArrow(score_batches, StructType([*df.schema, *score_fields]))


def _expand_blocks(
    blocks: pa.RecordBatch, n_neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and neighbour index of every neighbour in `blocks`."""
    indices = blocks[NEIGHBOUR].to_numpy()[:, None] + np.arange(
        BLOCK_SIZE, dtype=np.int32
    )
    return np.nonzero(indices < n_neighbours)[0], indices[indices < n_neighbours]


def _xxhash64_int32(seeds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute the xxHash64 of 32-bit `values` element-wise with the given `seeds`."""
    bits = (seeds + (_PRIME_5 + 4)) ^ (values.astype(np.uint64) * _PRIME_1)
    bits = (bits << 23 | bits >> 41) * _PRIME_2 + _PRIME_3
    bits = (bits ^ bits >> 33) * _PRIME_2
    bits = (bits ^ bits >> 29) * _PRIME_3
    return bits ^ bits >> 32
