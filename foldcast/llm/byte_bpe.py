"""Byte-level BPE with a lazily built transducer for encoding and a streaming decoder.

Encoding and decoding are row-wise transformations and need no shuffle. Null text is treated as an
empty string and produces no tokens; null ids decode to an empty string. Duplicate rows are kept.
Other columns pass through unchanged, unless an output column of the same name overwrites them.
"""

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.texts import (
    TEXT,
    to_list_array,
    to_python_strings,
    make_arrow_udf,
    lengths_to_offsets,
    unique_column_name,
)
from foldcast.llm.transducer import Merges, Transducer
from foldcast.llm.utf8 import Utf8StreamDecoder

TOKEN_IDS = "token_ids"
DECODED = "decoded"

# GPT-2-style pre-tokenization pattern. Tokens never cross the boundaries of the matched pieces.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_MAX_VOCABULARY_BYTES = 64 * 1024 * 1024
_MAX_CACHED_PIECES = 170_000
_MAX_CACHED_PIECE_LENGTH = 12
_TOKENS_PER_CHUNK = 8192


@dataclass(frozen=True)
class Tokenizer:
    """A compiled BPE vocabulary and its pre-tokenization pattern."""

    pattern: regex.Pattern
    merges: Merges = field(compare=False, repr=False)

    @classmethod
    def load(
        cls, name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a vocabulary file with one Base64-encoded token and its rank per line.

        The file is read from `directory`, which defaults to the TOKENIZER_DIR environment variable.
        Executors do not need access to it because the vocabulary is broadcast.
        """
        content = Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        if len(content) > _MAX_VOCABULARY_BYTES:
            raise ValueError(f"{name} is too large to be a vocabulary")
        entries = (line.split() for line in content.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return cls(regex.compile(pattern), Merges.compile(ranks))

    def encode(self, text: str) -> np.ndarray:
        """Encode `text` to token ids. Special token strings are treated as ordinary text."""
        pieces = self.pattern.findall(text, concurrent=False)
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), "<i4")

    def decode_stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Yield the text completed by each chunk of token ids. Unknown ids decode to U+FFFD."""
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            yield decoder.feed(b"".join(map(self._tokens.__getitem__, ids)))
        yield decoder.close()

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to a string."""
        starts = range(0, len(ids), _TOKENS_PER_CHUNK)
        chunks = (ids[start : start + _TOKENS_PER_CHUNK].tolist() for start in starts)
        return "".join(self.decode_stream(chunks))

    @cached_property
    def _pieces(self) -> dict[str, bytes]:
        return _PieceCache(Transducer(self.merges))

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return _TokenLookup((rank, token) for token, rank in self.merges.ranks.items())


def encode(docs: DataFrame, tokenizer: Tokenizer, *, packed: bool = False) -> DataFrame:
    """Encode `text` into `token_ids`: an array or, if `packed`, little-endian int32 bytes."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _to_token_ids_array(
            [tokenizer_bc.value.encode(text) for text in to_python_strings(texts)],
            packed,
        )

    encode_udf = make_arrow_udf(
        docs.sparkSession, encode_batch, _token_ids_type(packed)
    )
    return docs.withColumn(TOKEN_IDS, encode_udf(TEXT))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` (array or packed) into `decoded`. Invalid sequences become U+FFFD."""
    tokenizer_bc = _broadcast_tokenizer(df, tokenizer)
    packed = dict(df.dtypes)[TOKEN_IDS] == "binary"

    def decode_row(ids: pa.Scalar) -> str:
        if packed:
            return tokenizer_bc.value.decode(np.frombuffer(ids.as_buffer(), "<i4"))
        return tokenizer_bc.value.decode(ids.values.fill_null(-1).to_numpy())

    def decode_batch(column: pa.Array) -> list[str]:
        return [decode_row(ids) if ids.is_valid else "" for ids in column]

    return df.withColumn(
        DECODED, make_arrow_udf(df.sparkSession, decode_batch, "string")(TOKEN_IDS)
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, *, packed: bool = False
) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        encoded = [tokenizer_bc.value.encode(text) for text in to_python_strings(texts)]
        decoded = pa.array(
            [tokenizer_bc.value.decode(ids) for ids in encoded], pa.string()
        )
        columns = [_to_token_ids_array(encoded, packed), decoded]
        return pa.StructArray.from_arrays(columns, [TOKEN_IDS, DECODED])

    return_type = f"struct<{TOKEN_IDS}: {_token_ids_type(packed)}, {DECODED}: string>"
    temp_col = unique_column_name("round_trip", docs.columns)
    return (
        docs.withColumn(
            temp_col,
            make_arrow_udf(docs.sparkSession, round_trip_batch, return_type)(TEXT),
        )
        .withColumns({name: F.col(temp_col)[name] for name in (TOKEN_IDS, DECODED)})
        .drop(temp_col)
    )


class _TokenLookup(dict):
    def __missing__(self, token_id: int) -> bytes:
        return "\N{REPLACEMENT CHARACTER}".encode()


class _PieceCache(dict):
    """Bounded cache of transducer output. Only short pieces are cached, since they repeat often."""

    def __init__(self, transducer: Transducer):
        self._transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        tokens = self._transducer.encode(piece.encode())
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = tokens
        return tokens


def _broadcast_tokenizer(df: DataFrame, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast a copy without cached transitions. Workers cache their own until the next job."""
    return df.sparkSession.sparkContext.broadcast(replace(tokenizer))


def _token_ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _to_token_ids_array(encoded: Sequence[np.ndarray], packed: bool) -> pa.Array:
    if packed:
        return pa.array([ids.tobytes() for ids in encoded], pa.binary())
    return to_list_array(
        lengths_to_offsets([len(ids) for ids in encoded]), np.concatenate(encoded)
    )
