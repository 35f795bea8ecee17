"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from foldcast.llm.words import rolling_hashes

# Tiled words are overwritten with a different sentinel on each side so they never match again.
_MARK_IN_PATTERN, MARK_IN_TEXT = 1, 2


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest match of unmarked words until none has at least `min_match` words.

    Ties are broken by the earliest start in the pattern, then in the text. The search length is
    halved whenever no matches of that length remain.
    """
    pattern = pattern.copy()
    text = text.copy()
    tiles = []
    for shift in reversed(
        range((min(len(pattern), len(text)) // min_match).bit_length())
    ):
        search_length = min_match << shift
        queue = sorted(_maximal_matches(pattern, text, search_length))
        while queue:
            negated_length, p, t = heapq.heappop(queue)
            pattern_span = pattern[p : p - negated_length]
            text_span = text[t : t - negated_length]
            if (unmarked := pattern_span == text_span).all():
                pattern_span[:], text_span[:] = _MARK_IN_PATTERN, MARK_IN_TEXT
                tiles.append(Tile(p, t, len(unmarked)))
                continue
            boundaries = np.flatnonzero(
                np.diff(unmarked, prepend=False, append=False)
            ).tolist()
            for start, end in zip(boundaries[::2], boundaries[1::2]):
                if end - start >= search_length:
                    heapq.heappush(queue, (start - end, p + start, t + start))
    return tiles


def _maximal_matches(
    pattern: np.ndarray, text: np.ndarray, search_length: int
) -> Iterator[tuple]:
    """Yield (-length, pattern start, text start) for maximal matches of `search_length` or more words."""
    starts_by_hash = defaultdict(list)
    for p, window_hash in enumerate(rolling_hashes(pattern, search_length).tolist()):
        starts_by_hash[window_hash].append(p)
    for t, window_hash in enumerate(rolling_hashes(text, search_length).tolist()):
        for p in starts_by_hash.get(window_hash, ()):
            if p and t and pattern[p - 1] == text[t - 1]:
                continue
            max_length = min(len(pattern) - p, len(text) - t)
            length = int(
                np.append(
                    pattern[p : p + max_length] == text[t : t + max_length], False
                ).argmin()
            )
            if length >= search_length:
                yield -length, p, t
