from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from foldcast.llm import queries
from foldcast.llm.components import connected_components
from foldcast.llm.jaccard_join import JaccardJoin
from foldcast.llm.minhash import SimilarityConfig
from foldcast.operators.bounded import create_small_df
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
)
from tests.support import get_data_dir, database, fail_first_task_attempt


def brute_force_similar_pairs(texts):
    """Map each pair of text indices to its 5-gram Jaccard similarity, keeping those of at least 0.8."""
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    similarities = (
        ((i, j), len(a & b) / len(a | b)) for (i, a), (j, b) in pairs if a & b
    )
    return {pair: similarity for pair, similarity in similarities if similarity >= 0.8}


def brute_force_clusters(texts):
    edges, cluster_ids = brute_force_similar_pairs(texts), list(range(len(texts)))
    for pair in edges:
        low, high = sorted(cluster_ids[node] for node in pair)
        cluster_ids = [
            low if cluster_id == high else cluster_id for cluster_id in cluster_ids
        ]
    return [
        (n, cluster_id, sum(n in pair for pair in edges))
        for n, cluster_id in enumerate(cluster_ids)
    ]


@pytest.fixture(scope="module")
def texts():
    """Build a corpus with a large near-threshold group, a chain of edits, a shared passage and exact duplicates."""
    rng = Random(1)

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"{rng.random()}" if n in positions else word
            for n, word in enumerate(words)
        ]

    base = random_words(rng, 150)
    chain = [random_words(rng, 150)]
    passage = random_words(rng, 70)
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 2))
    group = [replace_random_words(base, rng.randrange(1, 5)) for _ in range(90)]
    overlapping = [passage + random_words(rng, rng.randrange(5, 40)) for _ in range(40)]
    corpus = [
        " ".join(words)
        for words in (*group, *chain, *overlapping, *group[:5], *[chain[3]] * 40)
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(
    "block_weight", [400_000, 4000], ids=["few tiles", "many tiles"]
)
def test_clusters_and_edge_counts_match_brute_force(spark, texts, block_weight):
    join = JaccardJoin(
        make_documents_df(spark, enumerate(texts)), block_weight=block_weight
    )
    expected = brute_force_clusters(texts)
    assert sorted(join.classes().collect()) == expected
    representative_ids = sorted({cluster_id for _, cluster_id, _ in expected})
    assert sorted(join.representatives().collect()) == [
        (n, texts[n]) for n in representative_ids
    ]


def test_pairs_of_distinct_texts_match_brute_force_after_task_retries(spark, texts):
    pairs_df = JaccardJoin(
        fail_first_task_attempt(make_documents_df(spark, enumerate(texts))),
        block_weight=9000,
    ).pairs()
    first_ids = set(map(texts.index, texts))
    expected = [
        (*pair, s)
        for pair, s in brute_force_similar_pairs(texts).items()
        if first_ids >= set(pair)
    ]
    assert sorted(pairs_df.collect()) == expected and len(expected) > 300


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**25 * (1 - grid) ** 7
    tail = density[grid >= 0.8].sum() / density.sum()
    assert SimilarityConfig().posterior(25, 32) == pytest.approx(tail, rel=1e-3)


@pytest.mark.parametrize(
    ("similarity", "low", "high"), [(0.8, 1, 1), (0.5, 0, 0.01), (0.2, 0, 0)]
)
def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold(
    similarity, low, high
):
    signatures = np.random.default_rng(2).random((20_001, 160)) < similarity
    signatures[0] = True
    assert (
        low
        <= len(SimilarityConfig().survivors(signatures, 0, np.arange(1, 20_001)))
        / 20_000
        <= high
    )


def test_minhash_values_match_independently_at_rate_of_jaccard_similarity():
    rng, config = Random(3), SimilarityConfig()
    word_lists = [random_words(rng, 104) for _ in range(2000)]
    left_signatures, right_signatures = (
        config.signatures(
            config.shingles([" ".join(words[span]) for words in word_lists])
        )
        for span in (slice(None, -10), slice(10, None))
    )
    matches = (left_signatures == right_signatures).sum(axis=1)
    assert matches.mean() == pytest.approx(160 * 0.8, abs=0.5)
    assert matches.var() == pytest.approx(160 * 0.8 * 0.2, rel=0.15)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(Random(4), 150_000))
    rows = [(1, None), (2, ""), (3, " ")]
    rows += [(4, "Two words"), (5, "two\nWORDS"), (6, "two words more")]
    # This pair is exactly at the similarity threshold.
    rows += [(7, "a b c d e f g h"), (8, "a b c d e f g h i")]
    rows += [(9, long_text), (10, f"{long_text} end")]
    rows += [(11, "same"), (11, "same"), (None, "same"), (None, "own")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "class_id", "first", "unnamed"
    )
    join = JaccardJoin(docs_df)
    assert sorted(join.classes().fillna(99).collect()) == [
        *[
            (1, 1, 1),
            (2, 1, 1),
            (3, 3, 0),
            (4, 4, 1),
            (5, 4, 1),
            (6, 6, 0),
            (7, 7, 1),
            (8, 7, 1),
        ],
        *[(9, 9, 1), (10, 9, 1), (11, 11, 2), (11, 11, 2), (99, 11, 2), (99, 99, 0)],
    ]
    deduplicated_df = join.representatives()
    assert sorted(row.doc_id or 99 for row in deduplicated_df.collect()) == [
        1,
        3,
        4,
        6,
        7,
        9,
        11,
        99,
    ]
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduplicated_df
    )


def test_empty_input_has_no_clusters(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert join.classes().isEmpty() and join.representatives().isEmpty()


def test_path_and_star_graphs_each_form_one_component(spark):
    path = Random(5).sample(range(40), 40)
    edges = [*pairwise(path), *((200, leaf) for leaf in range(100, 150)), (300, 300)]
    components = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert components == dict.fromkeys(path, 0) | dict.fromkeys(
        [*range(100, 150), 200], 100
    )


def test_corpus_clusters_match_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    text_rows = (
        database(data_dir).sql("SELECT text FROM documents ORDER BY doc_id").fetchall()
    )
    actual = queries.near_duplicate_classes(spark, data_dir).collect()
    assert sorted(actual) == brute_force_clusters([text for (text,) in text_rows])
