"""Bloom filter cascade: exact membership tests over a known key set, in a few bits per member.

The first filter holds the members. The second holds the first filter's false positives, the third
holds the members that are false positives of the second, and so on until a level has none
(Larisch et al., "CRLite", 2017). Levels are inlined as SQL literals, so a lookup needs no join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.sql_text import literal_expr
from foldcast.sources.scratch import checkpoint_df

MAX_CASCADE_BYTES = 16 * 1024 * 1024

# Later levels hold few keys, so a low false positive rate costs few bits and saves many levels.
_LATER_LEVEL_FPP = 1 / 64


@dataclass(frozen=True)
class _BloomLevel:
    number: int
    n_hashes: int
    words: list[int]

    def admits(self, key: str) -> str:
        word_index, bit_index = _bit_position_exprs(self.number, len(self.words), key)
        is_set = f"getbit({literal_expr(self.words, 'array<bigint>')}[{word_index}], {bit_index}) = 1"
        return f"forall(sequence(1, {self.n_hashes}), _probe -> {is_set})"


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for the keys it was built on and undefined for others."""

    levels: tuple[_BloomLevel, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        first_error_rate: float = _LATER_LEVEL_FPP,
        max_bytes: int = MAX_CASCADE_BYTES,
    ) -> "BloomCascade | None":
        """Build a cascade that distinguishes `members_df` from the rest of `universe_df`.

        Both inputs have a single non-null `key` column. Members must be unique. The universe may
        contain duplicates and members; it is scanned once, and only the keys that pass the first
        level are shuffled. Returns None if the cascade would exceed `max_bytes`.
        """
        levels, error_rate = [], first_error_rate
        included_df, excluded_df = members_df, universe_df
        while n_keys := included_df.count():
            n_hashes = max(1, math.ceil(-math.log2(error_rate)))
            n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
            if (max_bytes := max_bytes - 8 * n_words) < 0:
                return None
            levels.append(_build_level(included_df, len(levels), n_hashes, n_words))
            matched_df = excluded_df.where(levels[-1].admits("key")).distinct()
            included_df, excluded_df = (
                checkpoint_df(matched_df.join(included_df, "key", "left_anti")),
                included_df,
            )
            error_rate = _LATER_LEVEL_FPP
        return cls(tuple(levels))

    def contains(self, key: str) -> str:
        """Build a SQL membership predicate for `key`, decided by the first level to reject it."""
        when_clauses = [
            f"WHEN NOT {level.admits(key)} THEN {level.number % 2 == 1}"
            for level in self.levels
        ]
        default = len(self.levels) % 2 == 1
        return (
            f"CASE {' '.join(when_clauses)} ELSE {default} END"
            if when_clauses
            else "false"
        )


def _bit_position_exprs(level_number: int, n_words: int, key: str) -> tuple[str, str]:
    # Hash the key last, so that keys which collide at one level do not also collide at the next.
    hash_expr = f"xxhash64({level_number}, _probe, {key})"
    return (
        f"int(pmod({hash_expr}, {n_words}))",
        f"int(shiftrightunsigned({hash_expr}, 58))",
    )


def _build_level(
    keys_df: DataFrame, level_number: int, n_hashes: int, n_words: int
) -> _BloomLevel:
    word_index, bit_index = _bit_position_exprs(level_number, n_words, "key")
    probes_df = keys_df.selectExpr("key", f"explode(sequence(1, {n_hashes})) AS _probe")
    words_df = probes_df.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit_index}))")
    )
    words_by_index = dict(words_df.collect())
    return _BloomLevel(
        level_number, n_hashes, [words_by_index.get(i, 0) for i in range(n_words)]
    )
