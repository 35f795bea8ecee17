"""Detect benchmark items in a corpus, even if they were reordered, split or lightly edited.

A seed is an n-gram of `min_match` words. A single scan of the corpus reduces each text to the
excerpts whose seeds pass a bitmap filter of the benchmark's seeds. A join on seeds generates
candidate (text, item) pairs, and those that could reach the threshold are verified with greedy
string tiling. No step introduces false negatives, and corpus text is never shuffled. Words are runs
of letters and digits; case and punctuation are ignored.

Results depend only on the text. Duplicate texts are tiled once, and ids may be null or duplicated.
Null or empty texts never match, nor do items shorter than `min_match` words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.sieve import bloom_filter_condition
from foldcast.llm.texts import (
    DOC_ID,
    TEXT,
    to_list_array,
    to_python_strings,
    make_arrow_udf,
    text_digest,
)
from foldcast.llm.tiling import MARK_IN_TEXT, greedy_string_tiling
from foldcast.llm.words import SymbolMode, Words, ngram_hashes_with_mask, split_words
from foldcast.operators.joins import join_lookup, join_skewed
from foldcast.sources.scratch import checkpoint_df

# 4 MB at 16 bytes per digest.
MAX_BROADCAST_DIGESTS = 250_000

# Bitmap bits per seed, with the total size clamped between 8 bytes and 16 MB. A saturated bitmap
# affects performance but not correctness.
_BITS_PER_SEED = 1024
_MIN_ADDRESS_BITS, _MAX_ADDRESS_BITS = 6, 27

_EXCERPT_SCHEMA = (
    "struct<words: array<bigint>, places: array<int>, seeds: array<bigint>>"
)
_TILES_SCHEMA = "array<struct<item_start: int, text_start: int, length: int>>"


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for overlap with a benchmark of any size.

    Attributes:
        benchmark: Items with `item_id` and `text` columns. Duplicate rows are ignored.
        min_match: Minimum tile length in words.
        threshold: A text is contaminated if tiles cover at least this fraction of an item's words.
    """

    benchmark: DataFrame
    min_match: int = 4
    threshold: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a tile needs a word, and the threshold must be a positive share"
            )

    def overlaps(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `item_id`, `coverage` and `tiles` (measured in words) for each match."""
        keyed_docs = docs.select(DOC_ID, text_digest().alias("digest"))
        return join_lookup(keyed_docs, self._overlaps_by_text(docs), ["digest"]).drop(
            "digest"
        )

    def flag(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated`, `n_items` and the best `item_id` and `coverage` per row.

        Coverage ties go to the lowest `item_id`. Clean documents get a null item and coverage 0.
        """
        best_match = F.expr("min(struct(-coverage AS negated, item_id)) AS best")
        match_stats = (
            self._overlaps_by_text(docs)
            .groupBy("digest")
            .agg(F.count("*").alias("n"), best_match)
        )
        keyed_docs = docs.select(DOC_ID, text_digest().alias("digest"))
        return join_lookup(keyed_docs, match_stats, ["digest"], "left").selectExpr(
            DOC_ID,
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "best.item_id",
            "coalesce(-best.negated, 0) AS coverage",
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the uncontaminated rows with their original columns.

        Uses a broadcast anti join on the digests of contaminated texts. If there are too many to
        broadcast, only the rows that match a Bloom filter of the digests are shuffled.
        """
        contaminated_digests = checkpoint_df(
            self._overlaps_by_text(docs).select("digest").distinct()
        )
        keyed_docs = docs.select(
            F.struct("*").alias("doc"), text_digest().alias("digest")
        )
        if contaminated_digests.count() <= MAX_BROADCAST_DIGESTS:
            return keyed_docs.join(
                F.broadcast(contaminated_digests), "digest", "left_anti"
            ).select("doc.*")
        maybe_contaminated = bloom_filter_condition(contaminated_digests, "digest")
        false_positives = join_skewed(
            keyed_docs.where(maybe_contaminated),
            contaminated_digests,
            ["digest"],
            "left_anti",
        )
        return (
            keyed_docs.where(~maybe_contaminated)
            .unionByName(false_positives)
            .select("doc.*")
        )

    def _overlaps_by_text(self, docs: DataFrame) -> DataFrame:
        distinct_items = self.benchmark.select("item_id", TEXT).distinct()
        items = checkpoint_df(
            self._excerpts(distinct_items, None).select(
                F.monotonically_increasing_id().alias("item"),
                "item_id",
                "words",
                "seeds",
            )
        )
        item_seeds = checkpoint_df(
            items.selectExpr("item", "size(words) AS n_words", "explode(seeds) AS seed")
            .groupBy("item", "n_words", "seed")
            .count()
        )
        texts = docs.select(text_digest().alias("digest"), TEXT)
        excerpts = self._excerpts(texts, _bitmap(item_seeds))
        excerpts = checkpoint_df(excerpts.dropDuplicates(["digest"]))

        # Prune by an upper bound on coverage: each occurrence of a shared seed in the item can
        # contribute at most `min_match` tiled words.
        text_seeds = excerpts.selectExpr(
            "digest", "explode(array_distinct(seeds)) AS seed"
        )
        candidates = (
            join_lookup(text_seeds, item_seeds, ["seed"])
            .groupBy("digest", "item", "n_words")
            .agg((F.sum("count") * self.min_match).alias("most"))
            .where(F.col("most") / F.col("n_words") >= self.threshold)
        )
        patterns = items.selectExpr("item", "item_id", "words AS pattern")
        pairs = join_lookup(
            candidates.join(excerpts.drop("seeds"), "digest"), patterns, ["item"]
        )
        n_covered_words = F.expr(
            "aggregate(tiles, 0, (total, tile) -> total + tile.length)"
        )
        return checkpoint_df(
            self._with_tiles(pairs)
            .select(
                "digest",
                "item_id",
                (n_covered_words / F.col("n_words")).alias("coverage"),
                "tiles",
            )
            .where(F.col("coverage") >= self.threshold)
        )

    def _with_tiles(self, pairs: DataFrame) -> DataFrame:
        min_match = self.min_match

        def compute_tiles(*columns: pa.Array) -> list[list[tuple]]:
            rows = ([entry.values.to_numpy() for entry in row] for row in zip(*columns))
            return [_tile_excerpt(*row, min_match) for row in rows]

        tiles_udf = make_arrow_udf(pairs.sparkSession, compute_tiles, _TILES_SCHEMA)
        return pairs.withColumn("tiles", tiles_udf("pattern", "words", "places"))

    def _excerpts(self, texts: DataFrame, bitmap: np.ndarray | None) -> DataFrame:
        """Extract `seeds` passing the optional bitmap, their `words` and positions (`places`)."""
        bitmap_bc = texts.sparkSession.sparkContext.broadcast(bitmap)
        min_match = self.min_match

        def extract_excerpts(column: pa.Array) -> pa.Array:
            words = split_words(to_python_strings(column), SymbolMode.DROPPED)
            seeds, seed_mask = ngram_hashes_with_mask(words, min_match)
            if (bits := bitmap_bc.value) is not None:
                bit_index = seeds.view(np.int64) & (8 * len(bits) - 1)
                seed_mask &= (
                    bits.take(bit_index >> 3) >> (bit_index & 7).astype(np.uint8)
                ) & 1 == 1
            covered_indices = np.unique(
                np.flatnonzero(seed_mask)[:, None] + np.arange(min_match)
            )
            offsets = np.searchsorted(covered_indices, words.offsets)
            positions = covered_indices - np.repeat(
                words.offsets[:-1], np.diff(offsets)
            )
            matched_seeds = Words(seeds, words.offsets).where(seed_mask)
            columns = [
                to_list_array(offsets, words.hashes[covered_indices].view(np.int64)),
                to_list_array(offsets, positions),
                to_list_array(
                    matched_seeds.offsets, matched_seeds.hashes.view(np.int64)
                ),
            ]
            return pa.StructArray.from_arrays(columns, ["words", "places", "seeds"])

        excerpts = texts.withColumn(
            TEXT,
            make_arrow_udf(texts.sparkSession, extract_excerpts, _EXCERPT_SCHEMA)(TEXT),
        )
        return excerpts.select("*", f"{TEXT}.*").drop(TEXT).where("size(seeds) > 0")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a byte-array bitmap with one bit set per `seed`, indexed by the seed's low bits."""
    address_bits = (seeds.count() * _BITS_PER_SEED).bit_length()
    n_words = 2 ** min(max(address_bits, _MIN_ADDRESS_BITS), _MAX_ADDRESS_BITS) // 64
    nonzero_words = (
        seeds.groupBy(F.expr(f"shiftright(seed, 6) & {n_words - 1} AS place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
        .toArrow()
    )
    words = np.zeros(n_words, "<i8")
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


def _tile_excerpt(
    pattern: np.ndarray, words: np.ndarray, positions: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    # Insert a sentinel between non-adjacent excerpts so that no tile spans the gap.
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    words, positions = np.insert(words, gaps, MARK_IN_TEXT), np.insert(
        positions, gaps, -1
    )
    tiles = greedy_string_tiling(
        pattern.view(np.uint64), words.view(np.uint64), min_match
    )
    return [
        (item_start, int(positions[excerpt_start]), length)
        for item_start, excerpt_start, length in sorted(tiles)
    ]
