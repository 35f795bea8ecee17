"""Hashed word features for the logistic regression classifiers used in corpus filtering.

Spark counts every feature in the labelled sample and selects those that discriminate between a
label's classes. Only the selected features are collected, and each is scaled by its log-count
ratio when the weights are fitted (Wang and Manning, "Baselines and Bigrams", 2012).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.llm.frames import hash_sample
from foldcast.llm.logistic import Matrix
from foldcast.llm.texts import (
    TEXT,
    to_list_array,
    to_python_strings,
    make_arrow_udf,
    lengths_to_offsets,
)
from foldcast.llm.words import SymbolMode, Words, split_stems
from foldcast.sources.scratch import checkpoint_df
from foldcast.workers import prepare_workers

MAX_TRAINING_ROWS = 20_000

# Word prefixes act as stems, covering inflected and compound forms.
_STEM_LENGTHS = (4, 6)
# Smoothing term added to the word count, so one word cannot dominate a very short text's score.
_LENGTH_PRIOR = 30
_HIGH_REPEAT_RATIO = 0.25

# A feature is selected if it occurs in at least three texts, is at least twice as common in one
# class, and passes a G-test at the 0.1% level. There is no cap on the number selected, so words
# from many near-duplicates cannot displace other features.
_MIN_TEXTS = 3
_MIN_LOG_RATIO = 0.69
_MIN_G = 10.83

_BUCKET_BITS, _SIEVE_BITS = 32, 20


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Hash-sample `max_rows` rows of `labels` by their unique `key` and join one `text` to each."""
    sampled_labels = F.broadcast(hash_sample(checkpoint_df(labels), key, max_rows))
    joined = texts.select(key, TEXT).join(sampled_labels, key)
    return joined.groupBy(*labels.columns).agg(F.min(TEXT).alias(TEXT))


def build_feature_matrix(texts: Sequence[str], buckets: np.ndarray) -> Matrix:
    """Build a sparse matrix with one row per text and one column per bucket.

    Values are square roots of smoothed term frequencies. `buckets` must be sorted ascending.
    """
    prefilter = np.zeros(2**_SIEVE_BITS, bool)
    prefilter[_low_bits(buckets, _SIEVE_BITS)] = True
    words, *other_groups = _extract_feature_groups(texts)
    candidates = [
        f.where(prefilter.take(_low_bits(f.hashes, _SIEVE_BITS)))
        for f in (words, *other_groups)
    ]
    rows, bucket_ids, counts = _count_features(candidates)
    is_selected = np.isin(bucket_ids, buckets)
    frequencies = counts[is_selected] / (
        words.counts[rows[is_selected]] + _LENGTH_PRIOR
    )
    columns = np.searchsorted(buckets, bucket_ids[is_selected])
    return Matrix(
        rows[is_selected], columns, np.sqrt(frequencies), (len(texts), len(buckets))
    )


@dataclass(frozen=True)
class TrainingSet:
    """The selected features and labels of a sample, shared by several model fits.

    Attributes:
        buckets: The hash bucket of each matrix column.
        matrix: The feature matrix, with one row per sampled text.
        folds: The fold of each text.
        labels: Positive-class probabilities by text and fit; NaN excludes the text from that fit.
        scales: Absolute log-count ratios by feature and fit, computed on that fit's texts only;
            0 if the feature is not selected for the fit.
        copies: The sample weight of each row, i.e. the number of texts it represents.
    """

    buckets: np.ndarray
    matrix: Matrix
    folds: np.ndarray
    labels: np.ndarray
    scales: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(
        cls, sample: DataFrame, n_fits: int, copies: Column | int = 1
    ) -> "TrainingSet":
        """Build a training set from a bounded sample with `text`, `fold` and `labels` columns.

        `labels` holds one value or null per fit, and `copies` is each row's sample weight. The
        size of the matrix is limited only by the size of the sample.
        """
        sample = checkpoint_df(
            sample.select(TEXT, "fold", "labels", F.lit(copies).alias("copies"))
        )
        buckets, scales = _select_informative_features(sample, n_fits)

        def featurize(texts: pa.Array) -> pa.Array:
            matrix = build_feature_matrix(to_python_strings(texts), buckets)
            entries = pa.StructArray.from_arrays(
                [matrix.columns, matrix.values], ["at", "value"]
            )
            return to_list_array(
                np.searchsorted(matrix.rows, np.arange(len(texts) + 1)), entries
            )

        return_type = "array<struct<at: int, value: double>>"
        entries = make_arrow_udf(sample.sparkSession, featurize, return_type)(
            TEXT
        ).alias("entries")
        sort_key = F.xxhash64(TEXT, "labels", "copies").alias("ticket")
        table = sample.select(sort_key, "fold", "labels", "copies", entries).toArrow()
        order = np.argsort(table["ticket"].to_numpy())
        matrix = _stack_rows(table["entries"], order, len(buckets))
        table = table.drop_columns("entries").take(order)
        labels = (
            table["labels"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        folds = table["fold"].to_numpy()
        sample_weights = table["copies"].to_numpy()
        return cls(
            buckets, matrix, folds, labels.reshape(-1, n_fits), scales, sample_weights
        )


def _stack_rows(entries: pa.ChunkedArray, order: np.ndarray, n_columns: int) -> Matrix:
    """Stack `entries` as matrix rows in `order`, avoiding the copies an Arrow sort would make."""
    lengths = pc.list_value_length(entries).to_numpy()[order]
    offsets = lengths_to_offsets(lengths)
    columns = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1])
    for row, start, end in zip(order.tolist(), offsets, offsets[1:]):
        columns[start:end], values[start:end] = entries[row].values.flatten()
    return Matrix(
        np.repeat(np.arange(len(order)), lengths),
        columns,
        values,
        (len(order), n_columns),
    )


def _extract_feature_groups(texts: Sequence[str]) -> list[Words]:
    """Extract tokens (words and symbol runs), repetition markers and stems.

    A marker is emitted for each token that equals one of the previous two. Any long text has some
    repeats, so the marker's value encodes whether the text's repeat ratio is low or high.
    """
    words, *stems = split_stems(texts, SymbolMode.OWN_WORDS, _STEM_LENGTHS)
    is_repeat = np.logical_or(
        *(words.hashes == np.roll(words.hashes, lag) for lag in (1, 2))
    )
    for position in (0, 1):
        is_repeat[words.offsets[:-1][words.counts > position] + position] = False
    markers = words.where(is_repeat)
    is_repetitive = markers.counts > _HIGH_REPEAT_RATIO * words.counts
    markers = Words(
        np.repeat(is_repetitive, markers.counts).astype(np.uint64), markers.offsets
    )
    return [
        words,
        markers,
        *(stem.where(stem.hashes != words.hashes) for stem in stems),
    ]


def _count_features(
    groups: Sequence[Words],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.concatenate([group.owners for group in groups])
    return _count_bucket_pairs(rows, np.concatenate([group.hashes for group in groups]))


def _count_bucket_pairs(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count distinct (id, hash bucket) pairs; return ids, buckets and counts, sorted by pair."""
    pairs = ids << _BUCKET_BITS | _low_bits(hashes, _BUCKET_BITS)
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> _BUCKET_BITS, _low_bits(pairs, _BUCKET_BITS), counts


def _low_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes.view(np.int64) & (2**bits - 1)


def _select_informative_features(
    sample: DataFrame, n_fits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets selected for at least one fit, and their scale in each fit."""

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patterns, indices = np.unique(
                batch["pattern"].to_numpy(), return_inverse=True
            )
            rows, buckets, _ = _count_features(
                _extract_feature_groups(to_python_strings(batch[TEXT]))
            )
            indices, buckets, counts = _count_bucket_pairs(indices[rows], buckets)
            yield pa.record_batch(
                {"pattern": patterns[indices], "bucket": buckets, "n": counts}
            )

    # Pre-aggregate texts with equal `labels` and `copies`; join both back after the shuffle.
    prepare_workers(sample.sparkSession)
    keyed = sample.withColumn("pattern", F.xxhash64(F.to_json("labels"), "copies"))
    patterns = keyed.groupBy("pattern", "labels", "copies").agg(F.count("*").alias("n"))
    fits = range(n_fits)
    agg_exprs = [F.expr("sum(n * copies) AS n_texts")]
    for fit in fits:
        agg_exprs.append(
            F.expr(f"coalesce(sum(n * copies * labels[{fit}]), 0) AS hits_{fit}")
        )
        agg_exprs.append(
            F.expr(f"sum(IF(labels[{fit}] IS NULL, 0, n * copies)) AS texts_{fit}")
        )
    totals = patterns.agg(*agg_exprs).fillna(0).first()
    g_tests = [
        _g_test_expr(fit, totals[f"hits_{fit}"], totals[f"texts_{fit}"]) for fit in fits
    ]
    selected = (
        keyed.select("pattern", TEXT)
        .mapInArrow(count_texts, "pattern long, bucket long, n long")
        .repartition("bucket")
        .join(F.broadcast(patterns.drop("n")), "pattern")
        .groupBy("bucket")
        .agg(*agg_exprs)
        .where(f"n_texts >= {_MIN_TEXTS}")
        .selectExpr("bucket", f"array({', '.join(g_tests)}) AS tests")
        .selectExpr("bucket", "tests.g", "tests.scale")
        .where(f"array_max(g) >= {_MIN_G}")
        .toArrow()
        .sort_by("bucket")
    )
    g, scales = (
        selected[name].combine_chunks().flatten().to_numpy() for name in ("g", "scale")
    )
    return selected["bucket"].to_numpy(), np.where(g >= _MIN_G, scales, 0).reshape(
        -1, n_fits
    )


def _g_test_expr(fit: int, total_hits: float, total_texts: int) -> str:
    """Build SQL for a feature's log-count ratio and G statistic (0 if the ratio is too small)."""
    if not 0 < total_hits < total_texts:
        return "struct(0D AS scale, 0D AS g)"

    def log_likelihood(hits: str, texts: str) -> str:
        counts = hits, f"{texts} - {hits}", texts
        positive, negative, total = (f"({n}) * ln(greatest({n}, 1E-9))" for n in counts)
        return f"({positive} + {negative} - {total})"

    hits = f"hits_{fit}"
    texts = f"texts_{fit}"
    rate = total_hits / total_texts
    scale = f"abs(ln(({hits} / {rate}D + 1) / (({texts} - {hits}) / {1 - rate}D + 1)))"
    absent_ll = log_likelihood(
        f"({total_hits}D - {hits})", f"({total_texts} - {texts})"
    )
    g = f"2 * ({log_likelihood(hits, texts)} + {absent_ll} - {log_likelihood(f'{total_hits}D', total_texts)})"
    return f"struct({scale} AS scale, IF({scale} >= {_MIN_LOG_RATIO}, {g}, 0D) AS g)"
