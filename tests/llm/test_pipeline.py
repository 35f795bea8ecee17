"""End-to-end pipeline tests on a synthetic corpus with a made-up toxic term and a fake email address."""

from random import Random

import numpy as np
import pytest

import corpus_pipeline
from foldcast.llm.byte_bpe import Tokenizer
from foldcast.llm.queries import VOCABULARY_FILE
from foldcast.operators.bounded import create_small_df
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    random_prose,
    with_conflicting_columns,
)

TOXIC_IDS = set(range(0, 200, 5))
COPIES = {201, 202, 206}
LEAKED = 203
PERSONAL = 204
NULL = 205


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    base_texts = [
        random_prose(rng, 100) + " zwork you zworks" * (n in TOXIC_IDS)
        for n in range(201)
    ]
    contaminated_text = f"{random_prose(rng, 80)} {random_prose(Random(2), 30)}"
    pii_text = "Ask Maria Lopez, m@x.example"
    return [
        *base_texts,
        base_texts[1],
        f"{base_texts[2]} more",
        contaminated_text,
        pii_text,
        None,
        "",
    ]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    docs_df = make_documents_df(spark, enumerate(texts)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    labels = [(n, 1, int(n in TOXIC_IDS)) for n in range(150)]
    tables = {
        "documents": with_conflicting_columns(
            docs_df, "replaced", "rejected", "token_ids"
        ),
        "labels": create_small_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_small_df(
            spark, [(0, random_prose(Random(2), 30))], "item_id long, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/full/{name}.parquet")
        df.limit(0).write.parquet(f"{path}/empty/{name}.parquet")
    return path


def test_each_stage_processes_full_output_of_previous_stage(spark, texts, folder):
    tokens_df = corpus_pipeline.run(spark, f"{folder}/full")
    output_dir = tokens_df.inputFiles()[0].rsplit("/", 2)[0]
    input_df = spark.read.parquet(f"{folder}/full/documents.parquet")
    remaining_ids = set(range(len(texts)))
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_IDS, COPIES, {LEAKED}, set()]
    ):
        stage_df, remaining_ids = (
            spark.read.parquet(f"{output_dir}/{name}"),
            remaining_ids - removed_ids,
        )
        assert stage_df.dtypes == input_df.dtypes and preserves_conflicting_columns(
            stage_df
        )
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(remaining_ids)

    assert stage_df.where("NOT n_chars <=> length(text)").isEmpty()
    final_texts = dict(stage_df.select("doc_id", "text").collect())
    assert {n for n in remaining_ids if final_texts[n] != texts[n]} == {PERSONAL}
    tokenizer = Tokenizer.load(VOCABULARY_FILE)
    decoded = {
        row.doc_id: tokenizer.decode(np.array(row.token_ids))
        for row in tokens_df.collect()
    }
    assert decoded == final_texts | {NULL: ""}
    assert tokens_df.where("round_trips AND n_tokens = size(token_ids)").count() == len(
        remaining_ids
    )


def test_empty_input_returns_empty_result(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/empty").isEmpty()
