"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.operators.bounded import create_small_df

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    row doc node digest key fold labels mentions edits new record ticket part start count scores
    signals round_trip words seeds vector position length _entry _shape _key a.b
""".split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)),
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return all(
        row[name] == "mine" for row in df.collect() for name in CONFLICTING_COLUMNS
    )


def random_words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate pronounceable nonsense words."""
    word_ids = (f"{rng.randrange(vocabulary)}" for _ in range(count))
    syllables = "ba da fe ge ki li mo no pu tu".split()
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def random_prose(rng: Random, n_words: int) -> str:
    """Generate ten-word sentences of nonsense words, with a third replaced by stop words."""
    words = random_words(rng, n_words)
    words[1::3] = rng.choices(
        ["the", "of", "and", "to", "in", "is"], k=len(words[1::3])
    )
    sentences = (" ".join(words[start : start + 10]) for start in range(0, n_words, 10))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)
