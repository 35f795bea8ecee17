"""Jaccard similarity of word shingles: MinHash LSH, Bayesian pruning and exact verification.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search", 2012).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from foldcast.llm.texts import lengths_to_offsets
from foldcast.llm.words import (
    SymbolMode,
    Words,
    rolling_hashes,
    ngram_hashes_with_mask,
    mix_hash64,
    split_words,
)

_HASHES_PER_PRUNING_STEP = 32
_MAX_BAND_SIZE = 10
_MAX_PRODUCTS_PER_BATCH = 2**17


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and false-negative rates for near-duplicate detection.

    Attributes:
        threshold: The minimum Jaccard similarity between the shingle sets of two matching texts.
        shingle_words: The number of lower-cased, whitespace-delimited words per shingle. A shorter
            text forms a single shingle.
        band_miss_rate: The probability that a pair exactly at the threshold shares no LSH band.
        tolerance: A pair is pruned once its probability of meeting the threshold falls below this.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_miss_rate: float = 4e-6
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be a positive share, and a shingle needs a word"
            )

    @property
    def band_size(self) -> int:
        """The largest band size for which a pair at the threshold collides in 30% of bands or more."""
        sizes = range(1, _MAX_BAND_SIZE + 1)
        return max((size for size in sizes if self.threshold**size >= 0.3), default=1)

    @property
    def n_bands(self) -> int:
        mismatch_prob = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.band_miss_rate, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def shingles(self, texts: Sequence[str]) -> Words:
        """Return the hashed shingles of each text, including duplicates."""
        words = split_words(texts, SymbolMode.ATTACHED)
        hashes, is_valid = ngram_hashes_with_mask(words, self.shingle_words)
        for short_row in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            start, end = words.offsets[short_row : short_row + 2].tolist()
            (hashes[start],) = rolling_hashes(words.hashes[start:end], end - start)
            is_valid[start] = True
        return Words(hashes, words.offsets).where(is_valid)

    def signatures(self, shingles: Words) -> np.ndarray:
        """Return one MinHash signature per text; all zeros for a text with no shingles."""
        n_hashes = self.n_bands * self.band_size
        multipliers = (
            mix_hash64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        values = (shingles.hashes >> np.uint64(32)).astype(np.uint32) | 1
        signatures = np.zeros((len(shingles.counts), n_hashes), np.uint32)
        if len(values):
            non_empty = shingles.counts > 0
            starts = shingles.offsets[:-1][non_empty]
            step = _MAX_PRODUCTS_PER_BATCH // len(values) + 1
            batches = (
                multipliers[first : first + step, None]
                for first in range(0, n_hashes, step)
            )
            minima = [
                np.minimum.reduceat(batch * values, starts, axis=1) for batch in batches
            ]
            signatures[non_empty] = np.concatenate(minima).T
        return signatures

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket key; equal bands get equal keys."""
        weights = mix_hash64(
            ~np.arange(signatures.shape[1], dtype=np.uint64)
        ) | np.uint64(1)
        weighted = (signatures * weights).reshape(
            len(signatures), self.n_bands, self.band_size
        )
        return mix_hash64(weighted.sum(axis=2)).view(np.int64)

    def posterior(self, matches: int, n_compared: int) -> float:
        """Return P(similarity >= threshold) given the observed matches and a uniform prior."""
        # The upper tail of a beta distribution equals the lower tail of a binomial distribution.
        trials, p = n_compared + 1, self.threshold
        return sum(
            math.comb(trials, successes)
            * p**successes
            * (1 - p) ** (trials - successes)
            for successes in range(matches + 1)
        )

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Compare signatures incrementally and return the candidates that are not pruned."""
        matches, start = np.zeros(len(candidates), int), 0
        for end, min_matches in _pruning_schedule(self):
            equal = signatures[candidates, start:end] == signatures[row, start:end]
            matches, start = matches + equal.sum(axis=1), end
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def links(self, texts: Sequence[str], n_left: int | None = None) -> Iterator[tuple]:
        """Yield (index, indices of later matches, exact similarities) for each text with a match.

        If `n_left` is set, only pairs between the first `n_left` texts and the rest are compared.
        """
        shingles = self.shingles(texts)
        signatures = self.signatures(shingles)
        bands = self.bands(signatures)
        shingle_sets = _ShingleSets(shingles)
        for row in range(len(texts) - 1 if n_left is None else n_left):
            start = n_left or row + 1
            candidates = start + np.flatnonzero(
                (bands[start:] == bands[row]).any(axis=1)
            )
            if len(remaining := self.survivors(signatures, row, candidates)):
                similarity = shingle_sets.jaccard(row, remaining)
                if (is_match := similarity >= self.threshold).any():
                    yield row, remaining[is_match], similarity[is_match]


class _ShingleSets:
    """The distinct shingles of each text, mapped to dense ids so a set can be held as a bitmap."""

    def __init__(self, shingles: Words):
        distinct, shingle_ids = np.unique(shingles.hashes, return_inverse=True)
        pairs = np.sort(shingles.owners << 32 | shingle_ids)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        self._sizes = np.bincount(pairs >> 32, minlength=len(shingles.counts))
        self._sets = np.split(pairs & 0xFFFFFFFF, lengths_to_offsets(self._sizes)[1:-1])
        self._bitmap = np.zeros(len(distinct), np.int32)

    def jaccard(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self._bitmap[self._sets[row]] = 1
        is_shared = self._bitmap.take(
            np.concatenate([self._sets[i] for i in candidates.tolist()])
        )
        self._bitmap[self._sets[row]] = 0
        sizes = self._sizes[candidates]
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int32
        )
        return intersection / (self._sizes[row] + sizes - intersection)


@cache
def _pruning_schedule(config: SimilarityConfig) -> list[tuple[int, int]]:
    """Return (hashes compared, minimum matches required) for each pruning step."""
    n_hashes = config.n_bands * config.band_size
    return [
        (
            n,
            sum(
                config.posterior(matches, n) < config.tolerance for matches in range(n)
            ),
        )
        for n in [
            *range(_HASHES_PER_PRUNING_STEP, n_hashes, _HASHES_PER_PRUNING_STEP),
            n_hashes,
        ]
    ]
