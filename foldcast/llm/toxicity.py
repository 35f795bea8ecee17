"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains", 2011).

Each category has a linear model over hashed words and the probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so later models learn how
reliable the earlier ones are on unseen texts rather than how well they fit their training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions.sql_text import quoted
from foldcast.llm.linear import (
    MAX_TRAINING_ROWS,
    TrainingSet,
    build_feature_matrix,
    sample_labelled_texts,
)
from foldcast.llm.logistic import LogisticModel
from foldcast.llm.texts import (
    DOC_ID,
    TEXT,
    to_python_strings,
    make_arrow_udf,
    unique_column_name,
    text_or_empty,
)
from foldcast.sources.scratch import checkpoint_df

THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one model per category, applied in order.

    Attributes:
        held_out_accuracy: The out-of-fold accuracy on the labelled texts for each category, or NaN
            for a category with no labels.
    """

    buckets: np.ndarray
    links: dict[str, LogisticModel]
    held_out_accuracy: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        *,
        n_folds: int = 3,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "ToxicityChain":
        """Train the chain on the labelled documents.

        Args:
            docs: `doc_id` and `text`. If an id has several texts, the first in sort order is used.
            labels: `doc_id` and a 0/1 column per category. Null means unknown. Labels with the
                same id are averaged, and labels with no matching document are ignored.
            categories: The chain order. Put categories that help predict the others first.
            n_folds: The number of folds. Identical texts share a fold to prevent data leakage.
            max_rows: The maximum number of training documents, sampled by a hash of the id.
                Duplicates with equal labels become one row, weighted by their expected sample count.
        """
        if n_folds < 2 or not categories:
            raise ValueError("a chain needs a category and at least two folds")
        label_means = [F.avg(F.col(quoted(name)).cast("double")) for name in categories]
        doc_labels = labels.groupBy(DOC_ID).agg(F.array(*label_means).alias("known"))
        deduped_df = checkpoint_df(_deduplicate_docs(docs, doc_labels))
        # Scale duplicate counts by the sampling fraction so one group cannot dominate a small sample.
        sample_fraction = min(1.0, max_rows / max(deduped_df.count(), 1))
        sample_weight = F.ceil(F.col("copies") * sample_fraction)
        # Fit each category once per held-out fold, then once more on all folds.
        fold_expr = f"pmod(xxhash64({TEXT}), {n_folds})"
        masked_labels = (
            f"transform(sequence(0, {n_folds}), held -> IF(held = fold, NULL, label))"
        )
        sample = (
            sample_labelled_texts(docs, deduped_df, DOC_ID, max_rows)
            .withColumn("fold", F.expr(fold_expr))
            .withColumn(
                "labels", F.expr(f"flatten(transform(known, label -> {masked_labels}))")
            )
        )
        training = TrainingSet.of(
            sample, len(categories) * (n_folds + 1), sample_weight
        )
        return cls._chained(training, categories, n_folds)

    @classmethod
    def _chained(cls, training: TrainingSet, categories: Sequence[str], n_folds: int):
        matrix = training.matrix
        models = {}
        accuracy = {}
        oof_predictions = []
        labels = training.labels
        scales = training.scales
        sample_weights = training.copies
        for index, category in enumerate(categories):
            fit_indices = range(index * (n_folds + 1), (index + 1) * (n_folds + 1))
            *fold_models, models[category] = (
                LogisticModel.fit(
                    matrix,
                    labels[:, i],
                    scales[:, i],
                    oof_predictions,
                    copies=sample_weights,
                )
                for i in fit_indices
            )
            fold_predictions = np.array(
                [model.probabilities(matrix, oof_predictions) for model in fold_models]
            )
            oof_predictions.append(
                fold_predictions[training.folds, np.arange(matrix.shape[0])]
            )
            errors = np.abs(oof_predictions[-1] - labels[:, fit_indices[-1]])
            n_labelled = sample_weights[~np.isnan(errors)].sum()
            accuracy[category] = (
                float(sample_weights[errors < 0.5].sum() / n_labelled)
                if n_labelled
                else np.nan
            )
        return cls(training.buckets, models, accuracy)

    def probabilities(self, texts: Sequence[str]) -> dict[str, np.ndarray]:
        """Return the predicted probability for each text, keyed by category."""
        matrix = build_feature_matrix(texts, self.buckets)
        predictions = {}
        for category, model in self.links.items():
            predictions[category] = model.probabilities(
                matrix, list(predictions.values())
            )
        return predictions

    def score(
        self,
        docs: DataFrame,
        reject_on: Sequence[str] = (),
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Add `<category>_probability` for each category and `rejected`, without a shuffle.

        A document is rejected if its probability for any category in `reject_on` (default: all)
        exceeds `threshold`. Texts are scored in full, with null treated as empty. All rows are
        preserved, including duplicates, and existing columns with the output names are overwritten.
        A chain trained without labels predicts 0.5, so it rejects nothing by default.
        """
        scores_col = unique_column_name("scores", docs.columns)
        columns = {
            f"{name}_probability": F.col(scores_col)[name] for name in self.links
        }
        columns["rejected"] = self._exceeds(F.col(scores_col), reject_on, threshold)
        scored_df = docs.withColumn(scores_col, self._scores(docs.sparkSession))
        return scored_df.withColumns(columns).drop(scores_col)

    def drop_rejected(
        self,
        docs: DataFrame,
        reject_on: Sequence[str] = (),
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Filter out the rows that `score` would reject, preserving the input schema."""
        scores_col = unique_column_name("scores", docs.columns)
        scored_df = docs.withColumn(scores_col, self._scores(docs.sparkSession))
        return scored_df.where(
            ~self._exceeds(F.col(scores_col), reject_on, threshold)
        ).drop(scores_col)

    def _exceeds(
        self, scores: Column, categories: Sequence[str], threshold: float
    ) -> Column:
        selected_scores = F.array(*(scores[name] for name in categories or self.links))
        return F.array_max(selected_scores) > threshold

    def _scores(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)

        def toxicity(texts: pa.Array) -> pa.Array:
            predictions = broadcast_model.value.probabilities(to_python_strings(texts))
            return pa.StructArray.from_arrays(
                list(predictions.values()), list(predictions)
            )

        fields = ", ".join(f"{quoted(name)}: double" for name in self.links)
        return make_arrow_udf(spark, toxicity, f"struct<{fields}>")(TEXT)


def _deduplicate_docs(docs: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Deduplicate by text and labels, returning each group's lowest `doc_id` and size (`copies`)."""
    text_hashes = docs.select(
        DOC_ID, F.xxhash64(text_or_empty()).alias("key")
    ).distinct()
    # An id with several texts is only a duplicate of another id with the same set of texts.
    doc_hashes = text_hashes.groupBy(DOC_ID).agg(F.bit_xor("key").alias("key"))
    groups = doc_labels.join(doc_hashes, DOC_ID).groupBy("key", "known")
    return groups.agg(F.min(DOC_ID).alias(DOC_ID), F.count("*").alias("copies")).drop(
        "key"
    )
