from itertools import batched, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcast.llm import decontamination, queries
from foldcast.llm.decontamination import Decontaminator
from foldcast.llm.tiling import greedy_string_tiling
from foldcast.llm.words import SymbolMode, split_words
from foldcast.operators.bounded import create_small_df
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
)
from tests.support import get_data_dir, database, collect_sorted_rows


def benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, "end of pattern"], [*text, "end of text"], []

    def match_length(p, t):
        return next(n for n in range(len(pattern)) if pattern[p + n] != text[t + n])

    while True:
        p, t = max(
            product(range(len(pattern)), range(len(text))),
            key=lambda offsets: match_length(*offsets),
        )
        if (n := match_length(p, t)) < min_match:
            return tiles
        tiles.append((p, t, n))
        pattern[p : p + n], text[t : t + n] = [pattern[-1]] * n, [text[-1]] * n


@settings(max_examples=400, deadline=None)
@given(st.text("ab", max_size=30), st.text("abc", max_size=40), st.integers(1, 4))
def test_karp_rabin_tiling_matches_brute_force(pattern, text, min_match):
    hashes = (
        split_words([" ".join(chars)], SymbolMode.DROPPED).hashes
        for chars in (pattern, text)
    )
    assert greedy_string_tiling(*hashes, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_join_based_overlaps_match_brute_force(spark):
    rng = Random(1)
    items = [random_words(rng, rng.randrange(3, 16), vocabulary=5) for _ in range(12)]
    texts = [random_words(rng, rng.randrange(60), vocabulary=6) for _ in range(60)]
    expected = {}
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = brute_force_tiles(item, text, 3)
        if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
            expected[doc_id, item_id] = coverage, sorted(tiles)
    decontaminator = Decontaminator(
        benchmark(spark, enumerate(map(" ".join, items))), min_match=3
    )
    actual = decontaminator.overlaps(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert {
        row[:2]: (row.coverage, list(map(tuple, row.tiles))) for row in actual
    } == expected
    assert len(actual) == len(expected) > 30


def test_flags_reordered_and_edited_passages_but_not_repeated_phrases(spark):
    rng = Random(2)
    item = random_words(rng, 40)
    filler = " ".join(random_words(rng, 30))
    texts = [
        f" {filler} ".join(
            " ".join(chunk) for chunk in reversed(list(batched(item, 5)))
        ),
        "!! ".join(item).upper(),
        " ".join("changed" if i % 10 == 9 else word for i, word in enumerate(item)),
        " ".join(item[:20]),
        " ".join(item[:19]),
        " ".join(item[:10] * 50),
        filler,
    ]
    decontaminator = Decontaminator(benchmark(spark, [(7, " ".join(item))]))
    flags = sorted(
        decontaminator.flag(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.coverage for row in flags] == [1, 1, 0.9, 0.5, 0, 0, 0]
    assert [row.contaminated for row in flags] == [True] * 4 + [False] * 3


@pytest.mark.parametrize("broadcast_limit", [decontamination.MAX_BROADCAST_DIGESTS, 0])
def test_handles_edge_case_rows_in_documents_and_benchmark(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_DIGESTS", broadcast_limit)
    item = "one two three four five"
    items = [(2, item), (2, item), (1, item)]
    items += [(3, None), (4, ""), (5, "too short"), (None, "a " * 9)]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, item),
        (4, item),
        (4, item),
        (4, "clean"),
    ]
    rows += [(5, "word " * 400_000 + item), (6, "a " * 5000)]
    decontaminator = Decontaminator(
        with_conflicting_columns(benchmark(spark, items), "doc_id")
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "item_id", "coverage"
    )
    assert collect_sorted_rows(
        decontaminator.flag(docs_df)
        .where("contaminated")
        .drop("contaminated", "coverage")
    ) == [
        (4, 2, 1),
        (4, 2, 1),
        (5, 2, 1),
        (6, 1, None),
        (None, 2, 1),
    ]
    clean_df = decontaminator.drop_contaminated(docs_df)
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == [
        *rows[:3],
        (4, "clean"),
    ]
    assert clean_df.columns == docs_df.columns and preserves_conflicting_columns(
        clean_df
    )


def test_handles_empty_inputs_and_rejects_zero_threshold(spark):
    rows = [(1, "one two three four")]
    assert (
        Decontaminator(benchmark(spark, rows))
        .flag(make_documents_df(spark, []))
        .isEmpty()
    )
    result_df = Decontaminator(benchmark(spark, [])).drop_contaminated(
        make_documents_df(spark, rows)
    )
    assert collect_sorted_rows(result_df) == rows
    with pytest.raises(ValueError, match="threshold"):
        Decontaminator(benchmark(spark, []), threshold=0)


def test_flags_all_corpus_documents_containing_a_benchmark_item(spark):
    data_dir = get_data_dir("sf0.01")
    normalised_text_sql = r"trim(regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g'))"
    expected = database(data_dir).sql(f"""
        SELECT DISTINCT doc_id FROM (SELECT doc_id, {normalised_text_sql} AS whole FROM documents)
        JOIN (SELECT {normalised_text_sql} AS passage FROM benchmark) ON contains(whole, passage)
    """)
    flagged_df = (
        queries.contamination_flags(spark, data_dir)
        .where("contaminated")
        .select("doc_id")
    )
    assert sorted(flagged_df.collect()) == sorted(expected.fetchall()) != []
