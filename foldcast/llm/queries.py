"""Predefined corpus jobs with production settings, each called as `query(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents`, `labels`, `benchmark`, `embeddings` and `pages`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.llm import byte_bpe
from foldcast.llm.decontamination import Decontaminator
from foldcast.llm.jaccard_join import JaccardJoin
from foldcast.llm.neighbours import PostingIndex
from foldcast.llm.pii import REPLACED, pseudonymise
from foldcast.llm.quality import QualityClassifier
from foldcast.llm.sharding import SHARD, SLOT, compute_shard_id, write_shards
from foldcast.llm.texts import DOC_ID, TEXT, text_or_empty
from foldcast.llm.toxicity import ToxicityChain
from foldcast.llm.url_filter import ALLOW, BLOCK, classify_urls
from foldcast.operators.bounded import create_small_df
from foldcast.sources.scratch import new_scratch_path
from foldcast.sources.tables import Tables

log = logging.getLogger(__name__)

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
N_SHARDS = 16
N_NEIGHBOURS = 20
QUERY_STRIDE = 20

# Spam is only a feature for later models in the chain; the quality classifier filters it out.
TOXICITY_CATEGORIES = ("spam", "toxic")
REJECTED_CATEGORIES = ("toxic",)

SURROGATE_KEY_SETTING = "spark.foldcast.surrogate.secret"

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Reference implementation of `url_verdicts` in DuckDB SQL.
URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, ruling) AS (VALUES {", ".join(map(repr, URL_RULES))}),
located AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(ruling, 'allow') AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def train_toxicity_chain(tables: Tables) -> ToxicityChain:
    """Train the classifier chain on the labelled documents, treating low quality as spam."""
    labels = tables["labels"].selectExpr(DOC_ID, "1 - quality AS spam", "toxic")
    return ToxicityChain.fit(tables["documents"], labels, TOXICITY_CATEGORIES)


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the surrogate secret from the session config, or a non-secret test key if unset."""
    if secret := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return secret.encode()
    log.warning(
        "%s is not set, so anyone can recompute the surrogates", SURROGATE_KEY_SETTING
    )
    return b"for trials only"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and its `rejected` flag."""
    tables = Tables.in_folder(spark, data_dir)
    docs = tables["documents"].select(DOC_ID, TEXT)
    scored_df = train_toxicity_chain(tables).score(docs, REJECTED_CATEGORIES)
    return scored_df.select(DOC_ID, "rejected", "toxic_probability", "spam_probability")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `keep` flag from a weakly supervised classifier."""
    docs = _read_documents(spark, data_dir)
    return (
        QualityClassifier.fit(docs).score(docs).select(DOC_ID, "keep", "quality_score")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    tokenizer = byte_bpe.Tokenizer.load(VOCABULARY_FILE)
    return byte_bpe.round_trip(
        _read_documents(spark, data_dir), tokenizer, packed=True
    ).select(
        DOC_ID,
        F.expr(f"octet_length({byte_bpe.TOKEN_IDS}) DIV 4 AS n_tokens"),
        F.sha2(byte_bpe.TOKEN_IDS, 256).alias("ids_sha256"),
        F.sha2(byte_bpe.DECODED, 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, and the replacement spans."""
    pseudonymised_df = pseudonymise(
        _read_documents(spark, data_dir), get_surrogate_key(spark)
    )
    return pseudonymised_df.select(
        DOC_ID, TEXT, F.size(REPLACED).alias("n_replaced"), REPLACED
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards and return each one's placement and its shard with N + 1 shards."""
    docs = Tables.in_folder(spark, data_dir)["documents"]
    return write_shards(docs, new_scratch_path(spark, "shards"), N_SHARDS).select(
        DOC_ID,
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        SHARD,
        SLOT,
        compute_shard_id(DOC_ID, N_SHARDS + 1).alias("grown_shard"),
    )


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark item with the highest coverage."""
    tables = Tables.in_folder(spark, data_dir)
    return Decontaminator(tables["benchmark"]).flag(tables["documents"])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    embeddings = Tables.in_folder(spark, data_dir)["embeddings"]
    queries = embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return PostingIndex.build(embeddings).search(queries, N_NEIGHBOURS)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return JaccardJoin(_read_documents(spark, data_dir)).classes()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching URL rule and whether the page is allowed or blocked."""
    pages = Tables.in_folder(spark, data_dir)["pages"].select("page_id", "url")
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(pages, rules).drop("url")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables.in_folder(spark, data_dir)["documents"].select(DOC_ID, TEXT)
