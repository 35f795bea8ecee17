"""Vectorized tokenization of text batches into 64-bit word hashes, with no per-word objects."""

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from enum import Enum
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from foldcast.llm.texts import lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_CHARS = 100_000
_SPACE = re.compile(r"\s")

# Higher Unicode planes hold ideographs, which are caseless letters.
_CODE_POINT_TABLE_SIZE = 0x20000


class SymbolMode(Enum):
    """How to tokenize punctuation and other characters that are not letters, digits or spaces."""

    DROPPED = 0
    ATTACHED = 1
    OWN_WORDS = 2


class Words(NamedTuple):
    """Word hashes in reading order. Text i maps to `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def where(self, mask: np.ndarray) -> "Words":
        indices = np.flatnonzero(mask)
        return Words(self.hashes[indices], np.searchsorted(indices, self.offsets))


def split_words(texts: Sequence[str], symbol_mode: SymbolMode) -> Words:
    """Split texts on whitespace and hash the lowercased words."""
    return split_stems(texts, symbol_mode, ())[0]


def split_stems(
    texts: Sequence[str], symbol_mode: SymbolMode, prefix_lengths: Sequence[int]
) -> list[Words]:
    """Return hashes of the full words, then of the words truncated to each of `prefix_lengths`."""
    class_table = _char_class_table(symbol_mode)
    hash_table = _char_hash_table()
    hashes, word_starts = [], []
    for window_start, window in _iter_text_windows(" ".join(texts)):
        code_points = np.frombuffer(
            f" {window} ".encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        char_classes = class_table.take(code_points)
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1])
        start_indices = np.flatnonzero(char_classes[boundaries + 1])
        starts, ends = boundaries[start_indices], boundaries[start_indices + 1]

        # A word's polynomial hash is a difference of prefix sums, rescaled to remove its offset.
        powers, inverse_powers = _power_tables(
            max(len(code_points), _WINDOW_CHARS).bit_length()
        )
        prefix_sums = np.cumsum(
            hash_table.take(code_points) * powers[: len(code_points)]
        )
        stem_ends = np.stack(
            [ends, *(np.minimum(ends, starts + length) for length in prefix_lengths)]
        )
        hashes.append(
            mix_hash64(
                (prefix_sums[stem_ends] - prefix_sums[starts]) * inverse_powers[starts]
            )
        )
        word_starts.append(starts + window_start)
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(np.concatenate(word_starts), text_starts)
    return [Words(row, offsets) for row in np.concatenate(hashes, axis=1)]


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every window of `length` words, ordered by start position.

    The window size is doubled repeatedly instead of rolling one word at a time, which computes
    the same polynomial in a few vectorized passes.
    """
    if len(hashes) < length:
        return hashes[:0]
    window_hashes, width = hashes, 1
    for bit in f"{length:b}"[1:]:
        window_hashes = (
            window_hashes[:-width] * np.uint64(pow(_HASH_BASE, width, 2**64))
            + window_hashes[width:]
        )
        width *= 2
        if bit == "1":
            window_hashes = window_hashes[:-1] * np.uint64(_HASH_BASE) + hashes[width:]
            width += 1
    return window_hashes


def ngram_hashes_with_mask(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash starting at each word, and a mask of n-grams within a single text."""
    ngram_hashes = np.zeros_like(words.hashes)
    window_hashes = rolling_hashes(words.hashes, length)
    ngram_hashes[: len(window_hashes)] = window_hashes
    is_complete = np.ones(len(ngram_hashes), bool)
    for from_end in range(1, length):
        is_complete[words.offsets[1:][words.counts >= from_end] - from_end] = False
    return ngram_hashes, is_complete


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that any subset of the output bits is usable as a hash."""
    # The shifts and multipliers come from the SplitMix64 generator.
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _iter_text_windows(text: str) -> Iterator[tuple[int, str]]:
    """Yield at least one (offset, window), split at whitespace and sized for the CPU cache."""
    start = 0
    while match := _SPACE.search(text, start + _WINDOW_CHARS):
        yield start, text[start : match.start()]
        start = match.start()
    yield start, text[start:]


@cache
def _char_class_table(symbol_mode: SymbolMode) -> np.ndarray:
    """Map each code point to its character class. A word is a run of a single nonzero class."""
    char_classes = np.ones(sys.maxunicode + 1, np.uint8)
    for code_point, character in enumerate(map(chr, range(_CODE_POINT_TABLE_SIZE))):
        if character.isspace():
            char_classes[code_point] = 0
        elif unicodedata.category(character)[0] not in "LMN":
            char_classes[code_point] = symbol_mode.value
    return char_classes


@cache
def _char_hash_table() -> np.ndarray:
    """Map each code point to a hash of its lowercase form."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    for code_point in range(_CODE_POINT_TABLE_SIZE):
        table[code_point] = ord(chr(code_point).lower()[0])
    for block in np.array_split(table, 64):
        block[:] = mix_hash64(block + np.uint64(1))
    return table


@lru_cache(maxsize=2)
def _power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(2**bits, base, np.uint64)) for base in bases)
