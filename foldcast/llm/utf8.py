"""Incremental UTF-8 decoding for byte streams in which a character may span chunks."""

_READY, _BROKEN = 0, -1

# State machine for well-formed UTF-8 per the Unicode standard. Each state lists its valid byte
# ranges as (low, high, next state). States 1 to 3 expect that many continuation bytes. States 4 to
# 7 follow lead bytes whose second byte could give an overlong encoding, a surrogate or a code
# point above U+10FFFF.
_TRANSITION_RANGES = (
    (
        (0x00, 0x7F, _READY),
        (0xC2, 0xDF, 1),
        (0xE0, 0xE0, 4),
        (0xE1, 0xEC, 2),
        (0xED, 0xED, 5),
        (0xEE, 0xEF, 2),
        (0xF0, 0xF0, 6),
        (0xF1, 0xF3, 3),
        (0xF4, 0xF4, 7),
    ),
    ((0x80, 0xBF, _READY),),
    ((0x80, 0xBF, 1),),
    ((0x80, 0xBF, 2),),
    ((0xA0, 0xBF, 1),),
    ((0x80, 0x9F, 1),),
    ((0x90, 0xBF, 2),),
    ((0x80, 0x8F, 2),),
)
_TRANSITION_TABLE = [
    [
        next((target for low, high, target in arcs if low <= byte <= high), _BROKEN)
        for byte in range(256)
    ]
    for arcs in _TRANSITION_RANGES
]


class Utf8StreamDecoder:
    """Emits complete characters and buffers a trailing partial one. Invalid bytes become U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Consume `chunk` and return the newly completed text."""
        buffer = self._held + chunk
        # UTF-8 is self-synchronizing, so the last three bytes determine the decoder state.
        state, n_incomplete = _READY, 0
        for byte in buffer[-3:]:
            state = _TRANSITION_TABLE[state][byte]
            n_incomplete = n_incomplete + 1
            if state == _BROKEN:
                state = _TRANSITION_TABLE[_READY][byte]
                n_incomplete = 1
            if state in (_READY, _BROKEN):
                state, n_incomplete = _READY, 0
        n_complete = len(buffer) - n_incomplete
        self._held = buffer[n_complete:]
        return buffer[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """End the stream. Return U+FFFD if it ended mid-character, otherwise an empty string."""
        remainder, self._held = self._held, b""
        return "\N{REPLACEMENT CHARACTER}" if remainder else ""
