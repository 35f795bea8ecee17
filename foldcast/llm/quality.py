"""A text quality classifier trained with weak supervision.

Heuristic labelling functions (LFs) vote on each text or abstain. Expectation-maximisation estimates
their accuracies from their agreement (Dawid and Skene, 1979; Ratner et al., "Data Programming",
2016). The posteriors train a linear model on hashed features, which also scores texts with no votes.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.sql_text import array_of
from foldcast.llm.linear import (
    MAX_TRAINING_ROWS,
    TrainingSet,
    build_feature_matrix,
    sample_labelled_texts,
)
from foldcast.llm.logistic import LogisticModel, sigmoid
from foldcast.llm.texts import (
    TEXT,
    to_python_strings,
    make_arrow_udf,
    unique_column_name,
    text_or_empty,
)
from foldcast.llm.words import SymbolMode, split_words
from foldcast.operators.bounded import collect_bounded
from foldcast.sources.scratch import checkpoint_df

THRESHOLD = 0.5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for with
    der die das und den von zu mit ist nicht
    le la les de des et un une du que en
    el los las y del por con se
"""


class QualitySignals(NamedTuple):
    """Text statistics used by the labelling functions. Symbol and capital counts are ASCII-only."""

    n_words: float
    word_length: float
    symbol_share: float
    capital_share: float
    stop_word_share: float
    stutter_share: float
    top_word_share: float
    n_distinct_words: float
    sentence_length: float
    repeated_line_share: float


class LabellingFunction(NamedTuple):
    """SQL predicates on `QualitySignals` for a `bad` or `good` vote. `bad` takes precedence."""

    name: str
    bad: str
    good: str = "false"


LABELLING_FUNCTIONS = (
    LabellingFunction("has words", bad="n_words = 0"),
    LabellingFunction(
        "symbols", bad="symbol_share > 0.1 AND symbol_share * word_length * n_words > 8"
    ),
    LabellingFunction(
        "capitals", bad="capital_share > 0.5 AND word_length * n_words > 8"
    ),
    LabellingFunction(
        "word length", bad="n_words >= 20 AND word_length NOT BETWEEN 3 AND 10"
    ),
    LabellingFunction("stutter", bad="n_words >= 8 AND stutter_share > 0.25"),
    LabellingFunction(
        "one word dominates", bad="n_words >= 30 AND top_word_share > 0.3"
    ),
    LabellingFunction(
        "vocabulary", bad="n_words >= 20 AND n_distinct_words < pow(n_words, 0.7)"
    ),
    LabellingFunction("repeated lines", bad="repeated_line_share > 0.4"),
    LabellingFunction(
        "function words",
        bad="n_words >= 50 AND stop_word_share < 0.01",
        good="stop_word_share > 0.1 AND stutter_share < 0.1 AND top_word_share < 0.25",
    ),
    LabellingFunction(
        "sentences",
        bad="sentence_length > 100",
        good="sentence_length BETWEEN 3 AND 40 AND symbol_share < 0.08 AND stutter_share < 0.1",
    ),
)

_MAX_VOTE_PATTERNS = 3**12
_VOTE_VALUES = np.array([-1, 0, 1])


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each LF's class-conditional vote probabilities.

    Abstention is modelled explicitly. Otherwise, LFs that only vote bad and always fire together
    would fit the data equally well if they were always wrong.
    """

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def fit(cls, votes_df: DataFrame, n_lfs: int, max_iter: int = 500) -> "LabelModel":
        """Fit by EM on the pattern counts of `votes`, an array of -1 (bad), 0 and 1 (good)."""
        counts_df = votes_df.groupBy("votes").count()
        rows = sorted(
            collect_bounded(counts_df, _MAX_VOTE_PATTERNS, "patterns of votes")
        )
        votes = np.array([pattern for pattern, _ in rows]).reshape(-1, n_lfs)
        counts = np.array([count for _, count in rows])
        one_hot = votes[:, :, None] == _VOTE_VALUES

        def smoothed_rates(weights: np.ndarray) -> np.ndarray:
            return (np.tensordot(weights, one_hot, 1) + 1) / (
                weights.sum() + len(_VOTE_VALUES)
            )

        # Initialise from the majority vote to fix which latent class represents good texts.
        posterior = sigmoid(2.0 * votes.sum(axis=1))
        for _ in range(max_iter):
            good_counts = counts * posterior
            prior = float((good_counts.sum() + 1) / (counts.sum() + 2))
            model = cls(
                prior, smoothed_rates(good_counts), smoothed_rates(counts - good_counts)
            )
            log_odds = _logit(prior) + np.tensordot(one_hot, model._evidence, 2)
            prev_posterior = posterior
            posterior = sigmoid(log_odds)
            if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-9):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        good = self.good_share * self.on_good.T
        bad = (1 - self.good_share) * self.on_bad.T
        correct = good[-1] + bad[0]
        incorrect = good[0] + bad[-1]
        return correct / (correct + incorrect)

    def posterior(self) -> Column:
        """Return the probability that a text is good, given its `votes`."""
        lf_weights = enumerate(map(array_of, self._evidence.tolist()))
        evidence = " + ".join(
            f"{weights}[votes[{index}] + 1]" for index, weights in lf_weights
        )
        return F.expr(f"1 / (1 + exp(-({_logit(self.good_share)}D + {evidence})))")

    @property
    def _evidence(self) -> np.ndarray:
        return np.log(self.on_good / self.on_bad)


@dataclass(frozen=True)
class QualityClassifier:
    """A linear quality scorer and the label model that generated its training labels."""

    label_model: LabelModel
    buckets: np.ndarray
    scorer: LogisticModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        lfs: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        *,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "QualityClassifier":
        """Train the classifier using only the `text` column of `docs`.

        The label model is fitted on all distinct texts. The scorer is trained on a hash-based
        sample of at most `max_rows` texts that received at least one vote.
        """
        texts = docs.select(TEXT, F.xxhash64(text_or_empty()).alias("key"))
        votes_df = checkpoint_df(
            with_votes(texts, lfs).select("key", "votes").distinct()
        )
        label_model = LabelModel.fit(votes_df, len(lfs))
        labels = votes_df.where("exists(votes, vote -> vote != 0)").select(
            "key",
            F.lit(0).alias("fold"),
            F.array(label_model.posterior()).alias("labels"),
        )
        training = TrainingSet.of(
            sample_labelled_texts(texts, labels, "key", max_rows), n_fits=1
        )
        scorer = LogisticModel.fit(
            training.matrix, training.labels[:, 0], training.scales[:, 0]
        )
        return cls(label_model, training.buckets, scorer)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `quality_score` (the probability that a text is good) and `keep`, without a shuffle.

        Texts are scored in full; null, empty and blank texts score 0. The threshold is inclusive,
        and a classifier trained without any votes predicts 0.5. All rows are preserved, including
        duplicates. Existing columns with the output names are overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def quality(column: pa.Array) -> np.ndarray:
            texts = to_python_strings(column)
            model = broadcast_model.value
            scores = model.scorer.probabilities(
                build_feature_matrix(texts, model.buckets)
            )
            return scores * [bool(text) and not text.isspace() for text in texts]

        score = make_arrow_udf(docs.sparkSession, quality, "double")(TEXT)
        scored_df = docs.withColumn("quality_score", score)
        return scored_df.withColumn("keep", F.col("quality_score") >= threshold)


def with_votes(
    docs: DataFrame, lfs: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> DataFrame:
    """Add the `QualitySignals` columns for `text`, and a `votes` array with 1, -1 or 0 per LF."""
    return_type = (
        f"struct<{', '.join(f'{name}: double' for name in QualitySignals._fields)}>"
    )
    signals_col = unique_column_name("signals", docs.columns)
    votes = [F.expr(f"IF({lf.bad}, -1, IF({lf.good}, 1, 0))") for lf in lfs]
    return (
        docs.withColumn(
            signals_col, make_arrow_udf(docs.sparkSession, _signals, return_type)(TEXT)
        )
        .withColumns(
            {name: F.col(signals_col)[name] for name in QualitySignals._fields}
        )
        .withColumn("votes", F.array(*votes))
        .drop(signals_col)
    )


def _signals(column: pa.Array) -> list[tuple]:
    texts = to_python_strings(column)
    words = split_words(texts, SymbolMode.ATTACHED)
    stop_words = pa.array(split_words([STOP_WORDS], SymbolMode.ATTACHED).hashes)
    is_stop = pc.is_in(words.hashes, stop_words).to_numpy(zero_copy_only=False)
    return [
        tuple(
            _compute_text_signals(
                text, words.hashes[start:end], np.count_nonzero(is_stop[start:end])
            )
        )
        for text, start, end in zip(texts, words.offsets, words.offsets[1:])
    ]


def _compute_text_signals(
    text: str, words: np.ndarray, n_stop_words: int
) -> QualitySignals:
    encoded = text.encode()

    def count_chars(characters: str) -> int:
        return len(encoded) - len(encoded.translate(None, characters.encode()))

    n_words = max(len(words), 1)
    n_chars = max(len(text) - count_chars(string.whitespace), 1)
    frequencies = np.unique(words, return_counts=True)[1]
    lines = text.split("\n")
    return QualitySignals(
        n_words=len(words),
        word_length=n_chars / n_words,
        symbol_share=count_chars(string.punctuation) / n_chars,
        capital_share=count_chars(string.ascii_uppercase) / n_chars,
        stop_word_share=n_stop_words / n_words,
        stutter_share=np.count_nonzero(words[1:] == words[:-1]) / n_words,
        top_word_share=frequencies.max(initial=0) / n_words,
        n_distinct_words=len(frequencies),
        sentence_length=len(words) / max(count_chars(".?"), 1),
        repeated_line_share=(sum(map(len, lines)) - sum(map(len, set(lines))))
        / max(len(text), 1),
    )


def _logit(probability):
    return np.log(probability / (1 - probability))
