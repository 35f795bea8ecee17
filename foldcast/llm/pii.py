"""Replace PII with realistic surrogates, consistently across a corpus.

The mapping from entities to surrogates is one-to-one, which preserves coreference. No surrogate
equals a real entity in the corpus. Both properties are enforced by joins over all entities, and an
entity whose surrogate collides is retried with a new candidate.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.entities import find_mentions, replace_spans
from foldcast.llm.surrogates import generate_candidate, match_original_format
from foldcast.llm.texts import TEXT, to_python_strings, make_arrow_udf
from foldcast.sources.scratch import checkpoint_df

REPLACED = "replaced"

_ENTITY_KEYS = ["kind", "value"]
_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
_MAX_ATTEMPTS_PER_ROUND = 16


def pseudonymise(docs: DataFrame, key: bytes, spans_col: str = REPLACED) -> DataFrame:
    """Replace PII in `text` and add a column with the `start`, `end` and `kind` of each surrogate.

    Detects names; street, email, IP and MAC addresses; phone, card, bank and social security
    numbers; and credentials. Span offsets are in code points. Texts without PII, including null or
    empty ones, pass through unchanged and are not shuffled. All rows are kept and no id column is
    required, so duplicate rows give identical output. `docs` is read twice and must not change
    between reads.

    Args:
        docs: A DataFrame with a `text` column.
        key: The secret key. The same key and entities produce the same surrogates.
        spans_col: The name of the added column. An existing column with this name is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop(spans_col)
    detect_udf = make_arrow_udf(spark, find_mentions, _MENTIONS_SCHEMA)
    annotated_df = docs.select(
        F.struct("*").alias("doc"), detect_udf(TEXT).alias("mentions")
    )
    pii_df = checkpoint_df(
        annotated_df.where("size(mentions) > 0").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    # Rely on AQE skew join handling to split the mentions of very frequent entities.
    mentions = pii_df.selectExpr("row", "inline(mentions)")
    edits = (
        mentions.join(assign_surrogates(mentions, key), _ENTITY_KEYS)
        .groupBy("row")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, end, kind, surrogate))) AS edits"
            )
        )
    )
    rewrite_udf = make_arrow_udf(
        spark, _rewrite, f"struct<text: string, spans: {_SPANS_SCHEMA}>"
    )
    rewritten_df = pii_df.join(edits, "row").withColumn(
        "new", rewrite_udf(f"doc.{TEXT}", "edits")
    )
    changed_df = rewritten_df.select(
        F.col("doc").withField(TEXT, F.col("new.text")).alias("doc"), "new.spans"
    )
    unchanged_df = annotated_df.where("size(mentions) = 0").select(
        "doc", F.array().cast(_SPANS_SCHEMA)
    )
    return changed_df.union(unchanged_df).select(
        "doc.*", F.col("spans").alias(spans_col)
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each (`kind`, `value`) a unique `surrogate` that differs from every real value.

    Collisions are resolved by earliest attempt, then lowest kind and value. If a format has too
    few unused values, surrogates get longer to stay unique.
    """
    if not key:
        raise ValueError("surrogates need a secret key")

    def generate_candidates(*columns: pa.Array) -> list[str]:
        return [
            generate_candidate(key, *row)
            for row in zip(*(column.to_pylist() for column in columns))
        ]

    candidate_udf = make_arrow_udf(entities.sparkSession, generate_candidates, "string")
    pending_df = checkpoint_df(entities.select(*_ENTITY_KEYS).distinct())
    reserved_df = pending_df.selectExpr("value AS surrogate")
    assignments = []
    n_pending = pending_df.count()
    attempts = range(1)
    while True:
        candidates_df = pending_df.withColumn(
            "attempt", F.explode(F.lit(list(attempts)))
        ).withColumn("surrogate", candidate_udf(*_ENTITY_KEYS, "attempt"))
        available_df = (
            candidates_df.groupBy("surrogate")
            .agg(F.min(F.struct("attempt", *_ENTITY_KEYS)).alias("claim"))
            .join(reserved_df, "surrogate", "left_anti")
            .select("claim.*", "surrogate")
        )
        first_available = F.min_by("surrogate", "attempt").alias("surrogate")
        assignments.append(
            assigned_df := checkpoint_df(
                available_df.groupBy(*_ENTITY_KEYS).agg(first_available)
            )
        )
        if not (n_pending := n_pending - assigned_df.count()):
            return reduce(DataFrame.union, assignments)
        pending_df = checkpoint_df(
            pending_df.join(assigned_df, _ENTITY_KEYS, "left_anti")
        )
        reserved_df = reserved_df.union(assigned_df.select("surrogate"))
        attempts = range(
            attempts.stop,
            attempts.stop + min(4 * len(attempts), _MAX_ATTEMPTS_PER_ROUND),
        )


def _rewrite(texts: pa.Array, edits: pa.Array) -> list[tuple[str, list]]:
    results = []
    for text, text_edits in zip(to_python_strings(texts), edits.to_pylist()):
        replacements, spans, shift = [], [], 0
        for start, end, kind, surrogate in map(dict.values, text_edits):
            formatted = match_original_format(text[start:end], kind, surrogate)
            replacements.append((start, end, formatted))
            spans.append((start + shift, start + shift + len(formatted), kind))
            shift += len(formatted) - (end - start)
        results.append((replace_spans(text, replacements), spans))
    return results
