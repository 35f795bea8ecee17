import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from foldcast.llm.frames import hash_sample
from foldcast.llm.words import (
    SymbolMode,
    rolling_hashes,
    ngram_hashes_with_mask,
    split_stems,
    split_words,
)
from tests.support import collect_sorted_rows

PATTERNS = {
    SymbolMode.DROPPED: r"[\p{L}\p{M}\p{N}]+",
    SymbolMode.ATTACHED: r"\S+",
    SymbolMode.OWN_WORDS: r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+",
}


def assert_hashes_match_equality(hashes, values):
    pairs = set(zip(hashes.tolist(), values, strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@pytest.mark.parametrize("symbols", SymbolMode)
@given(st.lists(st.text("aAbéÉя1.!\0😀語 \n\u00a0", max_size=20), max_size=8))
def test_hashes_are_equal_iff_words_are_equal(symbols, texts):
    expected = [regex.findall(PATTERNS[symbols], text.lower()) for text in texts]
    words, stems = split_stems(texts, symbols, [2])
    assert words.counts.tolist() == list(map(len, expected))
    assert_hashes_match_equality(
        words.hashes, [word for tokens in expected for word in tokens]
    )
    assert_hashes_match_equality(
        stems.hashes, [word[:2] for tokens in expected for word in tokens]
    )


def test_word_hash_is_position_independent_in_long_texts():
    texts = ["ab cde " * 100_000, "x" * 500_000, "AB " + "x" * 500_000]
    words = split_words(texts, SymbolMode.DROPPED)
    assert (
        words.counts.tolist() == [200_000, 1, 2] and len(np.unique(words.hashes)) == 3
    )


@given(st.text("ab", max_size=30), st.integers(1, 13))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(letters, length):
    hashes = split_words([" ".join(letters)], SymbolMode.DROPPED).hashes
    ngrams = [
        letters[start : start + length] for start in range(len(letters) - length + 1)
    ]
    assert_hashes_match_equality(rolling_hashes(hashes, length), ngrams)


def test_ngrams_do_not_cross_text_boundaries():
    _, valid_mask = ngram_hashes_with_mask(
        split_words(["a b c", "", "d", "e f"], SymbolMode.DROPPED), 2
    )
    assert valid_mask.tolist() == [True, True, False, False, True, False]


def test_hash_sample_has_requested_size_and_ignores_partitioning(spark):
    samples = [
        collect_sorted_rows(hash_sample(spark.range(0, 5000, 1, n), "id", 40))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
