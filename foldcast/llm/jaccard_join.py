"""Similarity self-join of a corpus on the Jaccard similarity of word shingles.

Exact duplicates are merged first, so each distinct text is one node. Nodes that share a MinHash
band are candidates, but candidate pairs are never shuffled because a large near-duplicate group has
too many. Instead, nodes are partitioned into bounded-size blocks that co-locate similar nodes, and
each pair of blocks sharing a band forms a tile. A task prunes and verifies one tile's candidates
and emits one row per node. Every pair belongs to exactly one tile, so skewed groups are spread
across tasks and no edge is counted twice.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.llm.components import connected_components, map_to_components
from foldcast.llm.frames import join_skewed_aggregate
from foldcast.llm.minhash import SimilarityConfig
from foldcast.llm.sieve import bloom_filter_condition
from foldcast.llm.texts import (
    DOC_ID,
    TEXT,
    to_list_array,
    to_python_strings,
    make_arrow_udf,
    lengths_to_offsets,
    text_digest,
)
from foldcast.sources.scratch import checkpoint_df

BLOCK_WEIGHT = 400_000

# A text's weight is its shingle count plus this overhead, which also bounds the pairs per tile.
_WEIGHT_PER_TEXT = 400

# Bloom filters use only the id, which avoids computing digests for the rows they filter out.
_ROW_ID = f"row.{DOC_ID}"


class JaccardJoin:
    """Finds near-duplicate pairs and their clusters in `docs`, which has `doc_id` and `text`.

    Every match is verified on the full texts, and the similarity threshold is inclusive. Identical
    texts always match; null is treated as empty, and a text without words matches only identical
    texts. Each row is a separate document, even if its id is null or duplicated. `docs` is scanned
    several times and must not change between scans. `block_weight` bounds per-task memory and does
    not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_weight: int = BLOCK_WEIGHT,
    ):
        self._docs = docs
        self._similarity = similarity
        self._block_weight = block_weight

    def classes(self) -> DataFrame:
        """Return each row's `doc_id`, `class_id` (cluster's lowest id) and `n_links` (degree)."""
        clusters_by_digest = self._classified.selectExpr(
            "first.digest",
            f"class.{DOC_ID} AS class_id",
            "copies - 1 + n_linked AS n_links",
        )
        doc_keys = self._sketches.select(f"row.{DOC_ID}", "row.digest")
        return doc_keys.join(clusters_by_digest, "digest").select(
            DOC_ID, "class_id", "n_links"
        )

    def representatives(self) -> DataFrame:
        """Keep the row with the lowest non-null id in each cluster, with its original columns.

        Two Bloom filters identify rows that are definitely kept or dropped without a shuffle. Only
        ambiguous rows, such as those that share an id, are shuffled.
        """
        representative_keys = checkpoint_df(
            self._classified.where("first = class").selectExpr("first AS row")
        )
        maybe_duplicate = bloom_filter_condition(
            self._sketches.select("row").exceptAll(representative_keys), _ROW_ID
        )
        false_positive_keys = representative_keys.where(maybe_duplicate)
        keyed_docs = self._docs.select(_row_key(), F.struct("*").alias("doc"))
        ambiguous_docs = keyed_docs.where(
            maybe_duplicate & bloom_filter_condition(false_positive_keys, _ROW_ID)
        ).dropDuplicates(["row"])
        return (
            keyed_docs.where(~maybe_duplicate)
            .union(ambiguous_docs.join(false_positive_keys, "row", "left_semi"))
            .select("doc.*")
        )

    def pairs(self) -> DataFrame:
        """Return matching pairs of distinct texts with `similarity`, using each one's lowest id."""
        edges = self._over_tiles(_list_tile_edges, "a long, b long, similarity double")
        for endpoint in "ab":
            doc_ids = self._nodes.selectExpr(
                f"node AS {endpoint}", f"first.{DOC_ID} AS id_{endpoint}"
            )
            edges = edges.join(doc_ids, endpoint)
        ordered_pairs = edges.withColumn("ids", F.sort_array(F.array("id_a", "id_b")))
        return ordered_pairs.selectExpr(
            f"ids[0] AS {DOC_ID}", "ids[1] AS other_id", "similarity"
        )

    @cached_property
    def _sketches(self) -> DataFrame:
        similarity = self._similarity

        def compute_sketches(texts: pa.Array) -> pa.Array:
            shingles = similarity.shingles(to_python_strings(texts))
            has_shingles = shingles.counts > 0
            band_keys = similarity.bands(similarity.signatures(shingles))[
                has_shingles
            ].ravel()
            bands = to_list_array(
                lengths_to_offsets(has_shingles * similarity.n_bands), band_keys
            )
            return pa.StructArray.from_arrays(
                [shingles.counts, bands], ["size", "bands"]
            )

        return_type = "struct<size: bigint, bands: array<bigint>>"
        sketch_col = make_arrow_udf(
            self._docs.sparkSession, compute_sketches, return_type
        )(TEXT).alias("sketch")
        return checkpoint_df(self._docs.select(_row_key(), sketch_col))

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per distinct text: `first` row key, `copies` count, `sketch` and `node` id."""
        distinct_texts = self._sketches.groupBy("row.digest").agg(
            F.min("row").alias("first"),
            F.count("*").alias("copies"),
            F.any_value("sketch").alias("sketch"),
        )
        nodes = distinct_texts.withColumn("node", F.monotonically_increasing_id())
        return checkpoint_df(nodes.drop("digest"))

    @cached_property
    def _classified(self) -> DataFrame:
        """Nodes with `class` (cluster's first row) and `n_linked` (matched rows of other texts)."""
        tile_stats = checkpoint_df(
            self._over_tiles(_summarise_tile_nodes, "node long, n long, root long")
        )
        node_stats = checkpoint_df(
            tile_stats.groupBy("node").agg(
                F.sum("n").alias("n_linked"), F.min("root").alias("root")
            )
        )
        # Merge components across tiles by connecting the different roots assigned to one node.
        root_edges = tile_stats.join(node_stats.selectExpr("node", "root AS b"), "node")
        components = connected_components(root_edges.selectExpr("root AS a", "b"))
        members = checkpoint_df(
            self._nodes.join(
                map_to_components(node_stats, "root", components), "node", "left"
            ).selectExpr(
                "first",
                "copies",
                "coalesce(n_linked, 0) AS n_linked",
                "coalesce(root, node) AS root",
            )
        )
        clusters = members.groupBy("root").agg(F.min("first").alias("class"))
        return join_skewed_aggregate(members, clusters, ["root"])

    def _over_tiles(
        self, summarise: Callable[[pa.Table, Iterator], pa.Table], schema: str
    ):
        """Apply `summarise` to the nodes and verified edges of each tile."""
        similarity = self._similarity

        def process_tile(key: tuple, tile: pa.Table) -> pa.Table:
            low, high = (block.as_py() for block in key)
            tile = tile.sort_by("block")
            n_left = (
                None if low == high else int((tile["block"].to_numpy() == low).sum())
            )
            return summarise(
                tile, similarity.links(to_python_strings(tile[TEXT]), n_left)
            )

        nodes = self._nodes.selectExpr("node", "copies", "first AS row")
        tile_assignments = checkpoint_df(self._routes().join(nodes, "node"))
        maybe_assigned = bloom_filter_condition(
            tile_assignments.select("row").distinct(), _ROW_ID
        )
        texts = self._docs.select(_row_key(), TEXT).where(maybe_assigned)
        tile_rows = (
            texts.dropDuplicates(["row"]).join(tile_assignments, "row").drop("row")
        )
        return tile_rows.groupBy("low", "high").applyInArrow(process_tile, schema)

    def _routes(self) -> DataFrame:
        """Assign each `node` and its `block` to the tiles (`low`, `high`) with its candidates."""
        node_bands = self._nodes.selectExpr("node", "explode(sketch.bands) AS band")
        buckets = node_bands.groupBy("band").agg(
            F.min("node").alias("leader"), F.count("*").alias("n")
        )
        bucket_members = checkpoint_df(
            join_skewed_aggregate(
                node_bands, buckets.where("n > 1").drop("n"), ["band"]
            )
        )

        # Group nodes by their lowest candidate (the leader), then hash-partition each group into
        # as many blocks as its total weight requires.
        weights = self._nodes.selectExpr(
            "node", f"sketch.size + {_WEIGHT_PER_TEXT} AS weight"
        )
        leaders = bucket_members.groupBy("node").agg(F.min("leader").alias("leader"))
        weighted_nodes = checkpoint_df(leaders.join(weights, "node"))
        n_blocks = F.ceil(F.sum("weight") / self._block_weight).alias("n_blocks")
        block_counts = join_skewed_aggregate(
            weighted_nodes, weighted_nodes.groupBy("leader").agg(n_blocks), ["leader"]
        )
        block_expr = "xxhash64(leader, pmod(xxhash64(node), n_blocks)) AS block"
        band_blocks = checkpoint_df(
            bucket_members.drop("leader")
            .join(block_counts.selectExpr("node", block_expr), "node")
            .groupBy("band", "block")
            .agg(F.collect_list("node").alias("nodes"))
        )
        return (
            band_blocks.join(band_blocks.selectExpr("band", "block AS other"), "band")
            .where("block != other OR size(nodes) > 1")
            .groupBy("block", "other")
            .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
            .selectExpr(
                "explode(nodes) AS node",
                "block",
                "least(block, other) AS low",
                "greatest(block, other) AS high",
            )
        )


def _row_key() -> Column:
    """Build a composite key from the id and text digest that sorts by id with nulls last."""
    id_is_null = F.col(DOC_ID).isNull().alias("unnamed")
    return F.struct(id_is_null, DOC_ID, text_digest().alias("digest")).alias("row")


def _summarise_tile_nodes(tile: pa.Table, edges: Iterator) -> pa.Table:
    """Return each matched node's matching row count and the lowest node in its tile component."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    counts = np.zeros_like(copies)
    roots = nodes.copy()
    for row, neighbours, _ in edges:
        counts[row] += copies[neighbours].sum()
        counts[neighbours] += copies[row]
        if (roots[neighbours] != roots[row]).any():
            roots_to_merge = np.append(roots[neighbours], roots[row])
            roots[np.isin(roots, roots_to_merge, kind="sort")] = roots_to_merge.min()
    return pa.table({"node": nodes, "n": counts, "root": roots}).filter(counts > 0)


def _list_tile_edges(tile: pa.Table, edges: Iterator) -> pa.Table:
    nodes = tile["node"].to_numpy()
    adjacency_lists = [(0, np.zeros(0, int), np.zeros(0)), *edges]
    return pa.concat_tables(
        pa.table(
            {
                "a": np.full(len(neighbours), nodes[row]),
                "b": nodes[neighbours],
                "similarity": scores,
            }
        )
        for row, neighbours, scores in adjacency_lists
    )
