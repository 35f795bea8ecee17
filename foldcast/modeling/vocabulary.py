"""Categorical feature levels, fitted on training data and applied to other DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions.sql_text import (
    literal_expr,
    literal,
    in_list_expr,
    array_index_expr,
    quoted,
)
from foldcast.modeling.columns import (
    FEATURE,
    aggregate_columns,
    text_expr,
    feature_lookup_expr,
    unpivot_features,
)
from foldcast.operators.bounded import collect_if_small, create_small_df
from foldcast.operators.joins import join_lookup, join_skewed
from foldcast.operators.ranking import rank_counts
from foldcast.sources.scratch import checkpoint_df

# The level assigned to missing values. Every feature has it, and it sorts like any other string.
MISSING_LEVEL = "nan"

# Vocabularies up to this size are inlined in the query plan. Larger ones are joined as DataFrames.
MAX_INLINE_LEVELS = 2000

# Numeric per-level lookup tables are broadcast for vocabularies up to this size.
BROADCAST_LEVELS = 250_000

_SCHEMA = """
    feature string, level_name string, level_code int, n_rows bigint, share double,
    n_levels int, rows_before bigint, rows_in_all bigint, slot int, n_slots int
"""


class Level(NamedTuple):
    """One level of a categorical feature, stored as a vocabulary row.

    `slot` is the level's index among its feature's `n_slots` one-hot indicators. It is None if the
    indicator's variance does not exceed the variance threshold.
    """

    feature: str
    level_name: str
    level_code: int
    n_rows: int
    share: float | None
    n_levels: int
    rows_before: int
    rows_in_all: int
    slot: int | None
    n_slots: int


def build_level_table(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each level's code (in code point order), row count and share, at any cardinality."""
    levels_df = _build_levels_df(_level_counts(df, features), variance_threshold=0.0)
    return levels_df.select(FEATURE, "level_name", "level_code", "n_rows", "share")


class Vocabulary:
    """Categorical feature levels, held in a list when small and in a DataFrame otherwise."""

    def __init__(self, spark: SparkSession, levels: list[Level] | DataFrame):
        self._spark = spark
        self._levels = levels

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        inline_levels: int = MAX_INLINE_LEVELS,
        variance_threshold: float = 0.0,
    ) -> Vocabulary:
        counts = _level_counts(df, features)
        collected = collect_if_small(counts, inline_levels)
        if collected is None:
            return cls(
                df.sparkSession,
                checkpoint_df(_build_levels_df(counts, variance_threshold)),
            )
        levels = []
        for feature, group in groupby(sorted(collected), lambda row: row[FEATURE]):
            counts_by_level = {row.level_name: row.n_rows for row in group}
            levels += _iter_levels(feature, counts_by_level, variance_threshold)
        return cls(df.sparkSession, levels)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, inline_levels: int = MAX_INLINE_LEVELS
    ) -> Vocabulary:
        levels_df = spark.read.schema(_SCHEMA).parquet(path)
        collected = collect_if_small(levels_df, inline_levels)
        return cls(
            spark,
            levels_df if collected is None else sorted(map(Level._make, collected)),
        )

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    @cached_property
    def table(self) -> DataFrame:
        if isinstance(self._levels, DataFrame):
            return self._levels
        return create_small_df(self._spark, self._levels, _SCHEMA)

    @cached_property
    def missing(self) -> dict[str, Level]:
        """Each feature's missing-value level, which also carries the feature's level count."""
        levels = self._levels
        if isinstance(levels, DataFrame):
            levels = map(
                Level._make,
                levels.where(in_list_expr("level_name", [MISSING_LEVEL])).collect(),
            )
        return {
            level.feature: level
            for level in levels
            if level.level_name == MISSING_LEVEL
        }

    def __len__(self) -> int:
        return sum(level.n_levels for level in self.missing.values())

    @property
    def listed(self) -> dict[str, list[Level]] | None:
        """Each feature's levels ordered by code, or None if they are held in a DataFrame."""
        if isinstance(self._levels, DataFrame):
            return None
        by_feature = groupby(self._levels, lambda level: level.feature)
        return {feature: list(levels) for feature, levels in by_feature}

    @property
    def shuffles(self) -> bool:
        """Whether `with_slots` and `draw` need a shuffle join instead of a broadcast join."""
        return len(self) > BROADCAST_LEVELS

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each feature value with its level code, or null if unseen in training."""
        dtypes = dict(df.dtypes)
        level_exprs = {
            feature: _level_name_expr(feature, dtypes[feature])
            for feature in self.missing
        }
        if isinstance(self._levels, DataFrame):
            for feature, level_expr in level_exprs.items():
                codes = self.table.where(in_list_expr(FEATURE, [feature]))
                codes = codes.selectExpr("level_name AS _level", "level_code AS _code")
                keyed_df = df.withColumn("_level", F.expr(level_expr))
                joined_df = join_lookup(keyed_df, codes, ["_level"], "left")
                df = joined_df.withColumn(feature, F.col("_code")).drop(
                    "_level", "_code"
                )
            return df
        codes = {}
        for feature, levels in self.listed.items():
            names_array = literal_expr(
                [level.level_name for level in levels], "array<string>"
            )
            # With so few levels, a code-generated linear scan beats an interpreted search.
            codes[feature] = F.expr(array_index_expr(names_array, level_exprs[feature]))
        return df.withColumns(codes)

    def with_slots(
        self, encoded_df: DataFrame, output_cols: Mapping[str, str]
    ) -> DataFrame:
        """Add each feature's one-hot slot, if any, as the column named in `output_cols`."""
        if (levels_by_feature := self.listed) is not None:
            slots = {
                column: F.get(
                    F.expr(
                        literal_expr(
                            [level.slot for level in levels_by_feature[feature]],
                            "array<int>",
                        )
                    ),
                    F.col(quoted(feature)).cast("int"),
                )
                for feature, column in output_cols.items()
            }
            return encoded_df.withColumns(slots)
        for feature, column in output_cols.items():
            levels_df = self.table.where(in_list_expr(FEATURE, [feature]))
            slots = levels_df.selectExpr("level_code AS _key", f"slot AS {column}")
            keyed_df = encoded_df.withColumn("_key", F.col(quoted(feature)).cast("int"))
            encoded_df = self._join_numbers(keyed_df, slots)
        return encoded_df

    def draw(
        self, df: DataFrame, feature: str, uniform_expr: str, output_col: str
    ) -> DataFrame:
        """Sample a level code into `output_col`, weighted by training frequency.

        `uniform_expr`, a value in [0, 1), selects a training row index. The indices are split into
        as many equal-width buckets as there are levels, so a join on the bucket yields two
        candidate levels on average.
        """
        stats = self.missing[feature]
        bucket_size = -(-stats.rows_in_all // stats.n_levels)
        last_index = "rows_before + n_rows - 1"
        buckets_df = self.table.where(
            f"{in_list_expr(FEATURE, [feature])} AND n_rows > 0"
        ).selectExpr(
            f"explode(sequence(rows_before DIV {bucket_size}, ({last_index}) DIV {bucket_size})) AS _key",
            "rows_before AS _first",
            f"{last_index} AS _last",
            f"level_code AS {output_col}",
        )
        row_index = f"least(floor(({uniform_expr}) * {stats.rows_in_all}), {stats.rows_in_all - 1})"
        candidates_df = self._join_numbers(
            df.selectExpr("*", f"{row_index} DIV {bucket_size} AS _key"), buckets_df
        )
        return candidates_df.where(f"{row_index} BETWEEN _first AND _last").drop(
            "_first", "_last"
        )

    def hot_indicators(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the one-hot encoding in long format: the active indicator per row and feature.

        Indicators follow level order, except that the missing-value indicator comes last. A level
        unseen in training has no active indicator.
        """
        dtypes = dict(df.dtypes)
        level_exprs = {
            feature: _level_name_expr(feature, dtypes[feature])
            for feature in self.missing
        }
        codes_df = self.table.select(FEATURE, "level_name", "level_code")
        long_df = unpivot_features(df, level_exprs, "level_name", keys)

        n_levels = feature_lookup_expr(
            {name: level.n_levels for name, level in self.missing.items()}, "int"
        )
        missing_code = feature_lookup_expr(
            {name: level.level_code for name, level in self.missing.items()}, "int"
        )
        position = f"IF(level_code = {missing_code}, {n_levels} - 1, level_code - int(level_code > {missing_code}))"
        return join_lookup(
            long_df, codes_df, [FEATURE, "level_name"], "left"
        ).selectExpr(
            *keys,
            FEATURE,
            f"{n_levels} AS n_indicators",
            f"IF(level_code IS NULL, NULL, concat({FEATURE}, '_', level_name)) AS hot_column",
            f"{position} AS hot_position",
        )

    def _join_numbers(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if self.shuffles:
            return join_skewed(df, lookup_df, ["_key"], "left").drop("_key")
        return df.join(F.broadcast(lookup_df), "_key", "left").drop("_key")


def _level_name_expr(feature: str, dtype: str) -> str:
    return f"coalesce({text_expr(feature, dtype)}, '{MISSING_LEVEL}')"


def _level_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows per feature and level.

    The null placeholder added for each feature ensures it has a missing level, even if unused.
    """
    dtypes = dict(df.dtypes)
    level_exprs = {
        feature: _level_name_expr(feature, dtypes[feature]) for feature in features
    }
    group_expr = f"coalesce(value, '{MISSING_LEVEL}') AS level_name"
    return aggregate_columns(
        df, level_exprs, ["count(value) AS n_rows"], by=[group_expr]
    )


def _iter_levels(
    feature: str, counts: dict[str, int], variance_threshold: float
) -> Iterator[Level]:
    total, rows_before = sum(counts.values()), 0
    shares = {name: count / total for name, count in counts.items() if total}
    above_threshold = (
        name
        for name, share in shares.items()
        if share * (1 - share) > variance_threshold
    )
    slots = {name: slot for slot, name in enumerate(above_threshold)}
    for code, (name, count) in enumerate(counts.items()):
        level_fields = feature, name, code, count, shares.get(name)
        yield Level(
            *level_fields, len(counts), rows_before, total, slots.get(name), len(slots)
        )
        rows_before += count


def _build_levels_df(counts: DataFrame, variance_threshold: float) -> DataFrame:
    """Build the same rows as `_iter_levels` in Spark, for any number of levels."""
    counts = checkpoint_df(counts)
    # Every row has exactly one level per feature, so all features have the same total.
    total = counts.groupBy(FEATURE).agg(F.sum("n_rows").alias("n")).first()
    levels_df = counts.selectExpr(
        "*",
        "1 AS levels",
        f"try_divide(n_rows, {total.n if total else 0}) AS share",
        f"int((share * (1 - share) > {literal(float(variance_threshold))}) IS TRUE) AS slots",
    )
    return rank_counts(
        levels_df, [FEATURE], "level_name", ["levels", "n_rows", "slots"]
    ).selectExpr(
        FEATURE,
        "level_name",
        "int(levels_so_far - 1) AS level_code",
        "n_rows",
        "share",
        "int(levels_in_group) AS n_levels",
        "n_rows_so_far - n_rows AS rows_before",
        "n_rows_in_group AS rows_in_all",
        "IF(slots = 1, int(slots_so_far - 1), NULL) AS slot",
        "int(slots_in_group) AS n_slots",
    )
