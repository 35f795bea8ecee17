"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the full output of the previous stage and the source table
directory. All stages except the last preserve the input columns. Null text is treated as an empty
string, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.llm import byte_bpe
from foldcast.llm.decontamination import Decontaminator
from foldcast.llm.jaccard_join import JaccardJoin
from foldcast.llm.pii import pseudonymise
from foldcast.llm.queries import (
    REJECTED_CATEGORIES,
    VOCABULARY_FILE,
    get_surrogate_key,
    train_toxicity_chain,
)
from foldcast.llm.texts import DOC_ID, TEXT, unique_column_name, text_or_empty
from foldcast.sources.scratch import new_scratch_path
from foldcast.sources.tables import Tables


def drop_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier chain trained on the labelled data in `sf_dir`."""
    return train_toxicity_chain(Tables.in_folder(spark, sf_dir)).drop_rejected(
        docs_df, REJECTED_CATEGORIES
    )


def drop_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact or near duplicates."""
    return JaccardJoin(docs_df).representatives()


def drop_contaminated(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the `benchmark` table."""
    return Decontaminator(
        Tables.in_folder(spark, sf_dir)["benchmark"]
    ).drop_contaminated(docs_df)


def replace_personal_data(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` where the text changed."""
    spans_col = unique_column_name("replaced", docs_df.columns)
    pseudonymised_df = pseudonymise(docs_df, get_surrogate_key(spark), spans_col)
    if "n_chars" in docs_df.columns:
        updated_n_chars = F.when(F.size(spans_col) > 0, F.length(TEXT)).otherwise(
            F.col("n_chars")
        )
        pseudonymised_df = pseudonymised_df.withColumn("n_chars", updated_n_chars)
    return pseudonymised_df.drop(spans_col)


def tokenize(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and whether the tokens decode back to the text."""
    encoded_df = byte_bpe.round_trip(
        docs_df.select(DOC_ID, TEXT), byte_bpe.Tokenizer.load(VOCABULARY_FILE)
    )
    return encoded_df.select(
        DOC_ID,
        F.size(byte_bpe.TOKEN_IDS).cast("long").alias("n_tokens"),
        byte_bpe.TOKEN_IDS,
        (F.col(byte_bpe.DECODED) == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to shared scratch storage."""
    docs_df = Tables.in_folder(spark, sf_dir)["documents"]
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs_df, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs_df = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs_df
