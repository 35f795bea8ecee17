"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to tokens.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own bytes (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). A
nondeterministic transducer therefore only has to guess token boundaries and check adjacent pairs.
Each deterministic state tracks all remaining candidates and emits a token once they agree on it.
"""

import struct
import sys
from collections.abc import Mapping
from dataclasses import dataclass

_NEVER = sys.maxsize
_STATE_BITS = 24
_STATE_MASK = 2**_STATE_BITS - 1


@dataclass(frozen=True)
class Merges:
    """A ranked BPE vocabulary and the merge pair that produces each token."""

    ranks: dict[bytes, int]
    halves: dict[int, tuple[int, int]]

    @classmethod
    def compile(cls, ranks: Mapping[bytes, int]) -> "Merges":
        """Derive each token's final merge. Tokens unreachable by merges only match whole pieces."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merge_pairs = {}
        for token, rank in ranks.items():
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                pair_ranks = [
                    ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])
                ]
                if (min_rank := min(pair_ranks)) == _NEVER:
                    break
                i = pair_ranks.index(min_rank)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if len(parts) == 2:
                if any(len(part) > 1 and ranks[part] > rank for part in parts):
                    raise ValueError(
                        f"the token {token!r} is ranked before one of its halves"
                    )
                merge_pairs[rank] = ranks[parts[0]], ranks[parts[1]]
        return cls(dict(ranks), merge_pairs)


class Transducer:
    """A deterministic BPE transducer whose arcs are built lazily as the input needs them.

    A state is identified by its lookahead: the bytes read but not yet emitted. For each prefix of
    the lookahead, it also stores the last token of that prefix's encoding. At `max_arcs` the cache
    is cleared and rebuilt, which bounds memory without affecting results. An arc is packed into
    one integer, with the output ID in the high bits and the target state in the low bits.
    """

    def __init__(self, merges: Merges, max_arcs: int = 340_000):
        self._ranks = merges.ranks
        self._halves = merges.halves
        self._max_arcs = max_arcs
        self._merged = {pair: rank for rank, pair in merges.halves.items()}
        reachable = {
            t: rank
            for t, rank in merges.ranks.items()
            if len(t) == 1 or rank in merges.halves
        }
        self._lengths = {rank: len(token) for token, rank in reachable.items()}
        self._unfinished = {
            token[:end] for token in reachable for end in range(len(token))
        }
        self._longest = max(self._lengths.values())
        self._arcs = {}
        self._state_numbers = {}
        self._output_numbers = {}
        self._aheads = []
        self._endings = []
        self._finals = []
        self._outputs = []
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece of text as token IDs packed into little-endian 32-bit integers."""
        if piece in self._ranks:
            return _pack_tokens([self._ranks[piece]])
        arcs = self._arcs
        outputs = self._outputs
        state = 0
        emitted = []
        for byte in piece:
            state = arcs.get(state << 8 | byte) or self._build_arc(state, byte)
            if state > _STATE_MASK:
                emitted.append(outputs[state >> _STATE_BITS])
                state &= _STATE_MASK
        return b"".join(emitted) + self._finals[state]

    def step(self, state: int, byte: int) -> tuple[int, bytes]:
        """Consume one byte and return the next state and emitted tokens. The initial state is 0."""
        arc = self._arcs.get(state << 8 | byte) or self._build_arc(state, byte)
        return arc & _STATE_MASK, self._outputs[arc >> _STATE_BITS]

    def finish(self, state: int) -> bytes:
        """Return the tokens still pending when the piece ends in `state`."""
        return self._finals[state]

    def _build_arc(self, state: int, byte: int) -> int:
        lookahead, last_tokens = self._aheads[state], self._endings[state]
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._state(lookahead, last_tokens)
        lookahead += bytes([byte])
        starts = range(max(0, len(lookahead) - self._longest), len(lookahead))
        last_tokens += (self._last_token(lookahead, last_tokens, starts),)

        # A future token can only start where the remaining bytes are a proper token prefix.
        # Backtrack from those offsets until the encodings converge; everything earlier is final.
        candidates = {
            start for start in starts if lookahead[start:] in self._unfinished
        }
        boundary = len(lookahead)
        while candidates:
            candidates.add(boundary - self._lengths[last_tokens[boundary - 1]])
            candidates.remove(boundary := max(candidates))
        target = self._state(lookahead[boundary:], last_tokens[boundary:])
        arc = self._arcs[state << 8 | byte] = (
            self._output(last_tokens, boundary) << _STATE_BITS | target
        )
        return arc

    def _last_token(
        self, lookahead: bytes, last_tokens: tuple[int, ...], starts: range
    ) -> int:
        """Return the unique suffix token of `lookahead` that can follow the preceding encoding."""
        for start in starts[:-1]:
            if (token := self._ranks.get(lookahead[start:])) not in self._lengths:
                continue
            if not start or self._stay_apart(last_tokens[start - 1], token):
                return token
        return self._ranks[lookahead[-1:]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge spans two adjacent tokens by undoing their merges, latest first."""
        left_limit = right_limit = _NEVER
        while True:
            # Ties in rank go to the leftmost merge.
            cross_rank = self._merged.get((left, right), _NEVER)
            if cross_rank < left_limit and cross_rank <= right_limit:
                return False
            if left in self._halves and (left > right or right not in self._halves):
                left_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                right_limit, right = right, self._halves[right][0]
            else:
                return True

    def _output(self, last_tokens: tuple[int, ...], end: int) -> int:
        """Intern the encoding of the first `end` lookahead bytes and return its output ID."""
        reversed_tokens = []
        while end:
            reversed_tokens.append(token := last_tokens[end - 1])
            end -= self._lengths[token]
        packed = _pack_tokens(reversed_tokens[::-1])
        output_id = self._output_numbers.setdefault(packed, len(self._outputs))
        if output_id == len(self._outputs):
            self._outputs.append(packed)
        return output_id

    def _state(self, lookahead: bytes, last_tokens: tuple[int, ...]) -> int:
        state_id = self._state_numbers.setdefault(lookahead, len(self._aheads))
        if state_id == len(self._aheads):
            self._aheads.append(lookahead)
            self._endings.append(last_tokens)
            self._finals.append(
                self._outputs[self._output(last_tokens, len(last_tokens))]
            )
        return state_id

    def _forget(self) -> None:
        state_tables = self._state_numbers, self._aheads, self._endings, self._finals
        for table in (self._arcs, self._output_numbers, self._outputs, *state_tables):
            table.clear()
        self._state(b"", ())


def _pack_tokens(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)
