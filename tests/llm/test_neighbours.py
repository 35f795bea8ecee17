from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from foldcast.llm import neighbours, queries
from foldcast.llm.centroids import CentroidGraph
from foldcast.llm.neighbours import PostingIndex
from foldcast.operators.bounded import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import get_data_dir, database, collect_sorted_rows


def make_embeddings_df(spark, rows):
    return create_small_df(spark, rows, "vec_id long, embedding array<float>")


def make_clustered_vectors(count, dim=16):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, dim))[rng.zipf(1.5, count) % 30]
    return (
        (centres + 0.4 * rng.standard_normal((count, dim)))
        .astype("float32")
        .astype(float)
    )


def validate_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate ranks, ordering and scores, then return recall@k against an exact search."""
    by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        by_query[row.query_id].append(row)
    assert list(by_query) == list(query_ids)
    for query_id, rows in by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        ranking = [(-row.score, row.vec_id) for row in rows]
        assert ranking == sorted({(-scores[row.vec_id], row.vec_id) for row in rows})
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / k / len(by_query)


@pytest.fixture(scope="module")
def vectors():
    return make_clustered_vectors(6000)


@pytest.fixture(scope="module")
def table(spark, vectors):
    return make_embeddings_df(spark, enumerate(vectors.tolist()))


@pytest.fixture(scope="module")
def index(table):
    return PostingIndex.build(table, list_size=50)


def test_recall_on_vectors_with_different_norms(index, table, vectors):
    result_df = index.search(table.where("vec_id % 10 = 0"), 10, n_measured=100)
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, 6000, 10), 10) >= 0.9
    )


def test_posting_lists_are_balanced_replicated_and_mostly_pruned(index, vectors):
    assert index.own_sizes.sum() == 6000 and index.own_sizes.max() < 3 * 50
    assert 6000 < index.sizes.sum() < 4 * 6000
    sample = pa.table(
        {"query": [bytes([n]) for n in range(50)], "vector": vectors[:50].tolist()}
    )
    pruning = index.tune(sample, 10, 0.95)
    search_args = pruning.ratio, pruning.beam, index.own_sizes, 10
    probe_counts = [
        len(index.graph.search(query, *search_args)) for query in vectors[:50]
    ]
    assert pruning.recall >= 0.95 and np.mean(probe_counts) < len(index.sizes) / 3


def test_graph_search_finds_nearest_centroid(vectors):
    graph = CentroidGraph.fit(vectors, np.linalg.norm(vectors, axis=1).max(), 1000)
    sizes = np.ones(len(graph.centroids), int)
    query_vectors = vectors[:200]
    is_nearest = [
        graph.search(q, 1, 16, sizes, 1)[0] == graph.distances(q).argmin()
        for q in query_vectors
    ]
    assert np.mean(is_nearest) > 0.9


def test_search_with_many_duplicate_vectors_and_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_COMPONENTS_PER_TASK", 17 * 40)
    vectors = make_clustered_vectors(1500)
    vectors[::3] = 2 * vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = PostingIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id % 5 = 0"), 4
    )
    assert validate_and_compute_recall(result_df, vectors, range(0, 1500, 5), 4) >= 0.9
    assert [
        row.vec_id for row in sorted(result_df.where("query_id = 0").collect())
    ] == [3, 6, 9, 12]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [1, np.inf], [1, 2, 3]]
    rows = [
        (1, [1, 0]),
        (2, [2, 0]),
        (2, [2, 0]),
        (3, [2, 0]),
        (4, [-1, 0]),
        (None, [9, 9]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)]), "norm"
    )
    index = PostingIndex.build(embeddings_df, list_size=1)
    result_df = index.search(embeddings_df.where("vec_id = 1 OR vec_id >= 10"), 20)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert index.search(embeddings_df.limit(0), 20).isEmpty()
    empty_result_df = PostingIndex.build(embeddings_df.limit(0)).search(
        embeddings_df, 20
    )
    assert empty_result_df.isEmpty() and empty_result_df.dtypes == result_df.dtypes


def test_single_vector_has_no_neighbours(spark):
    embeddings_df = make_embeddings_df(spark, [(0, [1.0])])
    assert PostingIndex.build(embeddings_df).search(embeddings_df, 20).isEmpty()


def test_recall_on_embeddings_dataset(spark):
    data_dir = get_data_dir("sf0.1")
    embedding_rows = (
        database(data_dir)
        .sql("SELECT embedding FROM embeddings ORDER BY vec_id")
        .fetchall()
    )
    result_df = queries.nearest_embeddings(spark, data_dir)
    vectors = np.array(embedding_rows)[:, 0]
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )
