"""Feature preprocessing: one-hot encoding, imputation, variance filtering and vector assembly."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.concurrency import run_concurrently
from foldcast.functions.sql_text import literal, quoted
from foldcast.modeling.columns import FEATURE, feature_lookup_expr
from foldcast.modeling.imputer import Imputer, compute_imputation_stats
from foldcast.modeling.vocabulary import Vocabulary, build_level_table
from foldcast.operators.bounded import create_small_df
from foldcast.sources.files import HadoopFileSystem

VECTOR = "_vector"


def column_variances(
    df: DataFrame,
    features: Sequence[str],
    categorical: Sequence[str],
    threshold: float = 0.0,
) -> DataFrame:
    """Return each one-hot and imputed column's variance, and whether it exceeds `threshold`."""
    indicators_df = build_level_table(df, categorical).selectExpr(
        f"concat({FEATURE}, '_', level_name) AS column_name",
        FEATURE,
        "coalesce(share * (1 - share), 0D) AS column_variance",
    )
    numeric_stats_df = compute_imputation_stats(
        df, [name for name in features if name not in categorical]
    )
    variances_df = indicators_df.union(
        numeric_stats_df.select(FEATURE, FEATURE, "variance")
    )
    return variances_df.selectExpr(
        "*", f"column_variance > {literal(float(threshold))} AS kept"
    )


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing state fitted on training data and applied consistently to any DataFrame.

    The transform has two steps, `coded` and `assemble`, so explanations can perturb rows in between.
    """

    features: Sequence[str]
    vocabulary: Vocabulary
    imputer: Imputer
    variance_threshold: float = 0.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        categorical: Sequence[str],
        impute_strategy: str = "mean",
        variance_threshold: float = 0.0,
    ) -> Preprocessor:
        if unknown := sorted(set(categorical) - set(features)):
            raise ValueError(f"{unknown} are declared categorical but are not features")
        numeric = [name for name in features if name not in categorical]
        vocabulary, imputer = run_concurrently(
            df.sparkSession,
            lambda: Vocabulary.fit(
                df, categorical, variance_threshold=variance_threshold
            ),
            lambda: Imputer.fit(df, numeric, impute_strategy),
        )
        return cls(list(features), vocabulary, imputer, variance_threshold)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Preprocessor:
        metadata = json.loads(
            HadoopFileSystem(spark).first_line(f"{location}/numbers.json")
        )
        vocabulary = Vocabulary.load(spark, f"{location}/levels")
        return cls(
            metadata["features"],
            vocabulary,
            Imputer(**metadata["imputer"]),
            metadata["threshold"],
        )

    def save(self, spark: SparkSession, location: str) -> None:
        self.vocabulary.save(f"{location}/levels")
        metadata = {
            "features": self.features,
            "imputer": asdict(self.imputer),
            "threshold": self.variance_threshold,
        }
        HadoopFileSystem(spark).write_line(
            f"{location}/numbers.json", json.dumps(metadata)
        )

    @property
    def numeric(self) -> list[str]:
        return [name for name in self.features if name not in self.vocabulary.missing]

    @property
    def width(self) -> int:
        """The feature vector size: the number of columns above the variance threshold, uncapped."""
        return len(self._varying) + sum(self._n_slots.values())

    def columns(self) -> DataFrame:
        """Return the `position`, `column_name` and `feature` of each feature vector element."""
        numeric_rows = [
            (position, name, name) for position, name in enumerate(self._varying)
        ]
        offsets = accumulate(self._n_slots.values(), initial=len(numeric_rows))
        indicators_df = self.vocabulary.table.where("slot IS NOT NULL").selectExpr(
            f"{feature_lookup_expr(dict(zip(self._n_slots, offsets)), 'int')} + slot",
            f"concat({FEATURE}, '_', level_name)",
            FEATURE,
        )
        schema = f"position int, column_name string, {FEATURE} string"
        return create_small_df(indicators_df.sparkSession, numeric_rows, schema).union(
            indicators_df
        )

    def sources(self) -> dict[int, tuple[int, int | None]]:
        """Map each vector position to its feature index and level code (None if numeric).

        The categorical levels must be few enough to collect to the driver.
        """
        entries, levels_by_feature = [
            (name, None) for name in self._varying
        ], self.vocabulary.listed
        for name in self._n_slots:
            entries += [
                (name, level.level_code)
                for level in levels_by_feature[name]
                if level.slot is not None
            ]
        feature_indices = {name: index for index, name in enumerate(self.features)}
        return {
            position: (feature_indices[name], code)
            for position, (name, code) in enumerate(entries)
        }

    @cached_property
    def _varying(self) -> list[str]:
        variances = self.imputer.variances
        return [name for name in variances if variances[name] > self.variance_threshold]

    @cached_property
    def _n_slots(self) -> dict[str, int]:
        levels = sorted(self.vocabulary.missing.values())
        return {level.feature: level.n_slots for level in levels if level.n_slots}

    def coded(self, df: DataFrame) -> DataFrame:
        """Impute numeric features and encode categorical ones as level codes (null if unseen)."""
        if missing_cols := sorted(set(self.features) - set(df.columns)):
            raise ValueError(f"the rows lack the features {missing_cols}")
        impute_exprs = {
            name: f"{self.imputer.filled(name)} AS {quoted(name)}"
            for name in self.numeric
        }
        select_exprs = (impute_exprs.get(name, quoted(name)) for name in df.columns)
        return self.vocabulary.encode(df).selectExpr(*select_exprs)

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add `VECTOR` to encoded rows. It is sparse, so row size does not grow with cardinality."""
        numeric_cols = list(map(quoted, self._varying))
        if not self.width:
            # MLlib needs at least one column, even if no tree can split on it.
            encoded_df = encoded_df.withColumn("_constant", F.lit(0.0))
            numeric_cols = ["_constant"]
        slot_cols = [f"_place{i}" for i in range(len(self._n_slots))]
        onehot_cols = [f"_block{i}" for i in range(len(self._n_slots))]
        if slot_cols:
            # Levels without a slot map to an extra last category, which is encoded as all zeros.
            filled_slots = (
                F.coalesce(slot_col, F.lit(size)).alias(
                    slot_col, metadata=nominal_metadata(size + 1)
                )
                for slot_col, size in zip(slot_cols, self._n_slots.values())
            )
            indexed_df = self.vocabulary.with_slots(
                encoded_df, dict(zip(self._n_slots, slot_cols))
            )
            encoded_df = indexed_df.select(
                F.expr(f"* EXCEPT ({', '.join(slot_cols)})"), *filled_slots
            )
            # Category sizes are in the column metadata, so fitting the encoder does not scan data.
            encoded_df = (
                OneHotEncoder(inputCols=slot_cols, outputCols=onehot_cols)
                .fit(encoded_df)
                .transform(encoded_df)
            )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *onehot_cols], outputCol=VECTOR
        )
        assembled_df = assembler.transform(encoded_df).drop(
            "_constant", *slot_cols, *onehot_cols
        )
        # Omit per-attribute metadata so MLlib uses its faster path for continuous features.
        return assembled_df.withMetadata(
            VECTOR, {"ml_attr": {"num_attrs": self.width or 1}}
        )


def nominal_metadata(n_values: int) -> dict:
    """Return MLlib metadata declaring a nominal column's cardinality, which avoids a scan."""
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}
