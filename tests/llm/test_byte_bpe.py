import hashlib
import sys
import unicodedata
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcast.llm import byte_bpe, queries
from foldcast.llm.byte_bpe import SPLIT_PATTERN, Tokenizer
from foldcast.llm.transducer import Merges, Transducer
from foldcast.llm.utf8 import Utf8StreamDecoder
from foldcast.operators.bounded import create_small_df
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import get_data_dir, database, get_physical_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(queries.VOCABULARY_FILE)


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode


@pytest.fixture(scope="module")
def expected(tokenizer):
    return make_reference_encoder(tokenizer.merges.ranks)


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("aehnt's01 \n\t\x1c\x85é😀=-"))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected, text):
    ids = tokenizer.encode(text)
    assert ids.tolist() == expected(text) and tokenizer.decode(ids) == text


def test_assigned_unicode_characters_match_tiktoken(tokenizer, expected):
    characters = map(chr, range(sys.maxunicode))
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    text = "'s  ".join(assigned[:15_000] + assigned[15_000::20])
    assert tokenizer.encode(text).tolist() == expected(text)


def test_multilingual_vocabulary_matches_tiktoken():
    multilingual = Tokenizer.load("byte_bpe_multi_50k.tiktoken")
    text = "Größe привет 日本語のテキスト مرحبا <|endoftext|> niño"
    assert multilingual.encode(text).tolist() == make_reference_encoder(
        multilingual.merges.ranks
    )(text)


@pytest.mark.parametrize("seed", range(30))
def test_overlapping_merges_match_tiktoken_under_cache_eviction(seed):
    rng, ranks = Random(seed), dict(BYTE_RANKS)
    for _ in range(25):
        tokens = list(ranks)
        ids = make_reference_encoder(ranks, ".+")("".join(rng.choices("aab", k=60)))
        index = rng.randrange(len(ids) - 1)
        ranks[tokens[ids[index]] + tokens[ids[index + 1]]] = len(ranks)
    transducer = Transducer(Merges.compile(ranks), max_arcs=40)
    reference_encode = make_reference_encoder(ranks, ".+")
    for length in range(1, 80):
        text = "".join(rng.choices("aab", k=length))
        assert np.frombuffer(
            transducer.encode(text.encode()), "<u4"
        ).tolist() == reference_encode(text)


def test_transducer_lookahead_is_bounded(tokenizer):
    transducer = Transducer(tokenizer.merges)
    token_lengths = list(map(len, tokenizer.merges.ranks))
    state, pending_bytes = 0, 0
    for byte in bytes(Random(0).choices(b"etaoinsh", k=5000)) + b"a" * 5000:
        state, emitted = transducer.step(state, byte)
        pending_bytes += 1 - sum(
            token_lengths[token] for token in np.frombuffer(emitted, "<u4")
        )
        assert pending_bytes <= 32


def test_rejects_invalid_vocabulary():
    with pytest.raises(ValueError, match="256 bytes"):
        Merges.compile({b"a": 0})
    with pytest.raises(ValueError, match="before one of its halves"):
        Merges.compile({**BYTE_RANKS, b"abc": 256, b"ab": 257})


# Lead and continuation bytes at the boundaries of the valid UTF-8 ranges.
UTF8_BOUNDARY_BYTES = [
    0x41,
    0x80,
    0x8F,
    0x90,
    0x9F,
    0xA0,
    0xBF,
    0xC1,
    0xC2,
    0xE0,
    0xE1,
    0xED,
    0xF0,
    0xF4,
    0xF5,
]


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=5).map(bytes),
        max_size=8,
    )
)
def test_chunked_utf8_decoding_matches_one_shot_decoding(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.close()
    assert text == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_each_character_once_complete(tokenizer):
    ids = [
        [tokenizer.merges.ranks[bytes([byte])]] for byte in "aé😀".encode() + b"\xe2"
    ]
    assert list(tokenizer.decode_stream(ids)) == [
        "a",
        "",
        "é",
        "",
        "",
        "",
        "😀",
        "",
        "\ufffd",
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer, packed):
    texts = [None, "", " ", "\0", "né 😀", "né 😀", "a" * 300_000, "long 語 " * 100_000]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "decoded"
    )
    two_step_df = byte_bpe.decode(
        byte_bpe.encode(docs_df, tokenizer, packed=packed), tokenizer
    )
    round_trip_df = byte_bpe.round_trip(docs_df, tokenizer, packed=packed)
    assert [row.decoded for row in round_trip_df.collect()] == [
        text or "" for text in texts
    ]
    assert (
        two_step_df.collect() == round_trip_df.collect()
        and preserves_conflicting_columns(round_trip_df)
    )
    assert "Exchange" not in get_physical_plan(round_trip_df)
    assert byte_bpe.round_trip(docs_df.limit(0), tokenizer).isEmpty()


def test_decode_handles_null_empty_and_invalid_token_ids(spark, tokenizer):
    tokens_df = create_small_df(
        spark, zip([None, [], [64, None, 99_999, 127]]), "token_ids array<int>"
    )
    decoded = [row.decoded for row in byte_bpe.decode(tokens_df, tokenizer).collect()]
    assert decoded == ["", "", "a\ufffd\ufffd\ufffd"]


def test_corpus_token_digests_match_tiktoken(spark, expected):
    data_dir = get_data_dir("sf0.001")
    texts = dict(
        database(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    actual = queries.token_digests(spark, data_dir).collect()
    assert len(actual) == len(texts)
    for doc_id, *digests in actual:
        ids, text = np.array(expected(texts[doc_id]), "<u4"), texts[doc_id].encode()
        assert digests == [
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, text)),
        ]
