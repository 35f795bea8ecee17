"""Approximate maximum inner product search over balanced posting lists.

The design follows Chen et al., "SPANN", 2021. Each vector is assigned to the list of its nearest
centroid, and boundary vectors are replicated to several lists. A query traverses a centroid graph
and probes the lists whose distance is within a ratio of the nearest centroid's. The ratio is tuned
by running a brute-force search on a sample of the queries and picking the smallest value that
reaches the target recall.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcast.llm.centroids import CentroidGraph, chunk_slices
from foldcast.llm.frames import hash_sample
from foldcast.llm.sieve import bloom_filter_condition
from foldcast.llm.texts import to_list_array, make_arrow_udf, lengths_to_offsets
from foldcast.operators.bounded import create_small_df
from foldcast.operators.joins import join_lookup
from foldcast.session import shuffle_partition_count
from foldcast.sources.scratch import checkpoint_df

log = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_CANDIDATE_SCHEMA = "query binary, vec_id long, score double"
_SAMPLE_PER_LIST = 32
_INITIAL_BEAM_WIDTH = 16
# Approximate number of vector components per task, for indexed vectors and queries separately.
_COMPONENTS_PER_TASK = 2**20
_MIN_BLOCK_SIZE = 512


@dataclass(frozen=True)
class Pruning:
    """Parameters for choosing which lists to probe, and their recall on the sampled queries."""

    ratio: float
    beam: int
    recall: float


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index of vectors, with the metadata that tasks need to route queries.

    Attributes:
        vectors: A DataFrame with `vec_id`, `vector` and `lists` columns.
        graph: The centroid graph; None if there are no vectors.
        sizes: The number of vectors in each posting list, including replicas.
        own_sizes: The number of vectors in each list whose nearest centroid is that list's.
    """

    vectors: DataFrame
    graph: CentroidGraph | None
    sizes: np.ndarray
    own_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        list_size: int = 128,
        max_sample: int = 131_072,
        replicas: int = 4,
        boundary_ratio: float = 1.1,
    ) -> "PostingIndex":
        """Index every valid `embedding` by its `vec_id`.

        A vector is skipped if it is null or zero, has a null or non-finite component, has a null
        id, or does not have the most common dimension. Duplicate ids keep the greatest vector.

        Args:
            embeddings: The input vectors, which are read several times; other columns are ignored.
            list_size: The target number of vectors per centroid. Lists are larger if `max_sample`
                limits the number of centroids.
            max_sample: The maximum number of vectors used to fit centroids, at 32 per centroid.
            replicas: The maximum number of lists that a vector is assigned to.
            boundary_ratio: The maximum distance to a replica's centroid, relative to the nearest.
        """
        valid_df = _prepare_embeddings(embeddings)
        by_dimension = valid_df.groupBy(F.size("vector").alias("width"))
        stats_df = by_dimension.agg(
            F.count("*").alias("n"), F.max("norm").alias("radius")
        )
        most_common = stats_df.orderBy(F.desc("n"), "width").first()
        if most_common is None:
            return cls(valid_df, None, np.zeros(0, int), np.zeros(0, int))
        vectors = valid_df.where(F.size("vector") == most_common.width).drop("norm")
        n_lists = math.ceil(
            min(most_common.n / list_size, max_sample / _SAMPLE_PER_LIST)
        )
        n_sampled = min(n_lists * _SAMPLE_PER_LIST, max_sample)
        sample = hash_sample(vectors, "vec_id", n_sampled, most_common.n).toArrow()
        graph = CentroidGraph.fit(
            _to_matrix(sample["vector"]), most_common.radius, n_lists
        )
        graph_bc = embeddings.sparkSession.sparkContext.broadcast(graph)

        def assign_lists(column: pa.Array) -> pa.Array:
            lists = graph_bc.value.assign(_to_matrix(column), replicas, boundary_ratio)
            return to_list_array(
                lengths_to_offsets((lists >= 0).sum(axis=1)), lists[lists >= 0]
            )

        assign_udf = make_arrow_udf(embeddings.sparkSession, assign_lists, "array<int>")
        indexed_df = checkpoint_df(vectors.withColumn("lists", assign_udf("vector")))
        postings = indexed_df.select(
            F.posexplode("lists").alias("place", "list")
        ).groupBy("list")
        sizes = np.zeros((2, len(graph.centroids)), int)
        for list_id, *counts in postings.agg(
            F.count("*"), F.expr("count_if(place = 0)")
        ).collect():
            sizes[:, list_id] = counts
        return cls(indexed_df, graph, *sizes)

    def search(
        self, queries: DataFrame, k: int, *, recall: float = 0.95, n_measured: int = 256
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours per query, excluding its own id.

        Queries have `vec_id` and `embedding` columns and are validated as in `build`. Identical
        vectors are searched once. The search is tuned to reach `recall` on a hash sample of at
        most `n_measured` queries.

        Returns:
            `query_id`, `rank` (1-based, ties broken by the smaller `vec_id`), `vec_id` and `score`:
            the inner product of the original vectors, summed sequentially in double precision.
        """
        empty_df = create_small_df(queries.sparkSession, [], RESULT_SCHEMA)
        if self.graph is None:
            return empty_df
        valid_df = _prepare_embeddings(queries).where(
            F.size("vector") == self.graph.centroids.shape[1] - 1
        )
        digest = "unhex(md5(string(CAST(vector AS array<double>)))) AS query"
        keyed_df = checkpoint_df(
            valid_df.selectExpr("vec_id AS query_id", digest, "vector")
        )
        distinct_df = checkpoint_df(keyed_df.drop("query_id").dropDuplicates(["query"]))
        if not len(sample := hash_sample(distinct_df, "query", n_measured).toArrow()):
            return empty_df

        # Fetch k + 1 neighbours, since the results may include the query's own row.
        pruning = self.tune(sample, k + 1, recall)
        log.info("searching with %s", pruning)
        top_k_df = _merge_top_k(
            self._scan(self._probes(distinct_df, k + 1, pruning), k + 1), k + 1
        )
        window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            keyed_df.drop("vector")
            .join(checkpoint_df(top_k_df), "query")
            .where("vec_id != query_id")
            .select(
                "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
            )
            .where(F.col("rank") <= k)
        )

    def tune(self, sample: pa.Table, k: int, recall: float) -> Pruning:
        """Find the tightest pruning that reaches `recall` on the sample's exact top `k`."""
        queries = dict(zip(sample["query"].to_pylist(), _to_matrix(sample["vector"])))
        exact_df = F.broadcast(self._brute_force(sample, k))
        ground_truth = (
            self.vectors.join(exact_df, "vec_id").select("query", "lists").collect()
        )
        distances = {key: self.graph.distances(query) for key, query in queries.items()}
        min_ratios = [
            distances[key][lists].min() / distances[key].min()
            for key, lists in ground_truth
        ]
        ratio, beam = (
            float(np.quantile(min_ratios, recall, method="higher")) + 1e-12,
            _INITIAL_BEAM_WIDTH,
        )
        while True:
            probed = {
                key: set(
                    self.graph.search(query, ratio, beam, self.own_sizes, k).tolist()
                )
                for key, query in queries.items()
            }
            measured_recall = float(
                np.mean(
                    [not probed[key].isdisjoint(lists) for key, lists in ground_truth]
                )
            )
            if measured_recall >= recall or beam >= len(self.sizes):
                return Pruning(ratio, beam, measured_recall)
            beam *= 2

    def _brute_force(self, sample: pa.Table, k: int) -> DataFrame:
        sample_bc = self.vectors.sparkSession.sparkContext.broadcast(sample)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_nearest(
                    sample_bc.value, pa.table(batch), k
                ).to_batches()

        return _merge_top_k(
            self.vectors.drop("lists").mapInArrow(search_batches, _CANDIDATE_SCHEMA), k
        )

    @property
    def _task_rows(self) -> int:
        return _COMPONENTS_PER_TASK // self.graph.centroids.shape[1] + 1

    @property
    def _block_size(self) -> int:
        """Rows per block. Lists are concatenated and split, so a hot list spans many blocks."""
        rows_per_partition = math.ceil(
            self.sizes.sum() / shuffle_partition_count(self.vectors.sparkSession)
        )
        return min(max(rows_per_partition, _MIN_BLOCK_SIZE), self._task_rows)

    def _probes(self, queries: DataFrame, k: int, pruning: Pruning) -> DataFrame:
        """Return one row per query and probed `block`, with the `lists` to scan in that block."""
        offsets = lengths_to_offsets(self.sizes)
        spans = np.column_stack([offsets[:-1], offsets[1:] - 1]) // self._block_size
        routing_bc = queries.sparkSession.sparkContext.broadcast(
            (self.graph, self.own_sizes, spans)
        )

        def route_query(query: np.ndarray) -> list[tuple[int, list[int]]]:
            graph, own_sizes, block_spans = routing_bc.value
            lists = graph.search(query, pruning.ratio, pruning.beam, own_sizes, k)
            by_block = {}
            for list_id, (first, last) in zip(
                lists.tolist(), block_spans[lists].tolist()
            ):
                for block in range(first, last + 1):
                    by_block.setdefault(block, []).append(list_id)
            return list(by_block.items())

        def route_batch(column: pa.Array) -> list:
            return [route_query(query) for query in _to_matrix(column)]

        return_type = "array<struct<block: bigint, lists: array<int>>>"
        routes = make_arrow_udf(queries.sparkSession, route_batch, return_type)(
            "vector"
        )
        return checkpoint_df(queries.withColumn("visits", routes)).select(
            "query", "vector", F.inline("visits")
        )

    def _scan(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top `k` per query and block. Blocks with many queries are salted by `lane`."""
        extents = zip(
            range(len(self.sizes)),
            lengths_to_offsets(self.sizes).tolist(),
            self.sizes.tolist(),
        )
        layout = create_small_df(
            probes.sparkSession, extents, "list int, start long, size long"
        )
        block_expr = (
            f"(start + pmod(xxhash64(vec_id), size)) DIV {self._block_size} AS block"
        )
        postings = (
            self.vectors.select("vec_id", "vector", F.explode("lists").alias("list"))
            .join(F.broadcast(layout), "list")
            .selectExpr("vec_id", "vector", "list", block_expr)
        )
        n_salts = F.ceil(F.count("*") / self._task_rows).alias("n_lanes")
        salt_counts = checkpoint_df(probes.groupBy("block").agg(n_salts))

        def group_by_salted_block(df: DataFrame, salt_expr: str):
            salted_df = join_lookup(df, salt_counts, ["block"]).withColumn(
                "lane", F.expr(salt_expr)
            )
            return salted_df.drop("n_lanes").groupBy("block", "lane")

        def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _search_nearest(queries, candidates, k)

        return (
            group_by_salted_block(probes, "pmod(xxhash64(query), n_lanes)")
            .cogroup(
                group_by_salted_block(postings, "explode(sequence(0L, n_lanes - 1))")
            )
            .applyInArrow(search_block, _CANDIDATE_SCHEMA)
        )


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one valid `vector` and its `norm` per `vec_id`, shuffling only possible duplicates."""
    # Keep floats in single precision for storage and shuffles; widen them only for arithmetic.
    dtype = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    typed_df = embeddings.selectExpr(
        "bigint(vec_id)", f"CAST(embedding AS array<{dtype}>) AS vector"
    )
    with_id_df = typed_df.where("vec_id IS NOT NULL")
    valid_df = with_id_df.withColumn("norm", F.expr(norm)).where(
        "norm > 0 AND norm < double('inf')"
    )
    maybe_duplicate = bloom_filter_condition(
        with_id_df.groupBy("vec_id").count().where("count > 1"), "vec_id"
    )
    max_vector = F.max(F.struct("vector", "norm")).alias("kept")
    deduped_df = (
        valid_df.where(maybe_duplicate)
        .groupBy("vec_id")
        .agg(max_vector)
        .select("vec_id", "kept.*")
    )
    return valid_df.where(~maybe_duplicate).union(deduped_df)


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` per query, deduplicating replicated vectors found more than once."""
    rank = F.dense_rank().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .drop("rank")
        .distinct()
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().astype(float).reshape(len(column), -1)


def _search_nearest(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` candidates, restricted to its `lists` if that column exists."""
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    if len(queries) and len(candidates):
        all_ids = candidates["vec_id"].to_numpy()
        ids, first_indices, columns = np.unique(
            all_ids, return_index=True, return_inverse=True
        )
        vectors = _to_matrix(candidates["vector"])[first_indices]
        for chunk in chunk_slices(len(queries), len(ids)):
            query_vectors = _to_matrix(queries["vector"][chunk])
            if "lists" in queries.column_names:
                scores = np.full((len(query_vectors), len(ids)), -np.inf)
                lists = queries["lists"][chunk].combine_chunks()
                candidate_lists = candidates["list"].to_numpy()
                query_rows = lists.value_parent_indices().to_numpy()
                probed = lists.flatten().to_numpy()
                for list_id in np.unique(probed):
                    rows = query_rows[probed == list_id]
                    members = columns[candidate_lists == list_id]
                    scores[np.ix_(rows, members)] = (
                        query_vectors[rows] @ vectors[members].T
                    )
            else:
                scores = query_vectors @ vectors.T
            rows, members, exact_scores = _exact_top_k(
                scores, query_vectors, vectors, k
            )
            results.append((rows + chunk.start, ids[members], exact_scores))
    rows, ids, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {"query": queries["query"].take(rows), "vec_id": ids, "score": scores}
    )


def _exact_top_k(
    scores: np.ndarray, queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple:
    """Return rows, columns and exact scores of each row's top `k`; ties go to the lower column.

    Rounding error in a matrix product varies between cells, so `scores` is only used to shortlist
    candidates. These are rescored with a fixed summation order, so identical vectors always tie.
    """
    k = min(k, len(vectors))
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    cutoff = np.partition(scores, -k, axis=1)[:, -k] - tolerance
    rows, columns = np.nonzero(scores > np.nextafter(cutoff, -np.inf)[:, None])
    exact_scores = np.zeros(len(rows))
    for query_component, vector_component in zip(queries.T, vectors.T):
        exact_scores += query_component[rows] * vector_component[columns]
    order = np.lexsort((columns, -exact_scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k], exact_scores[top_k]
