"""Detect personally identifiable information (PII) and credentials in a batch of texts."""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from foldcast.llm.addresses import NUMBER_FIRST_PATTERN, NUMBER_LAST_PATTERN
from foldcast.llm.names import (
    GENDER_BY_NAME,
    GIVEN,
    INTRODUCTIONS,
    NAME_PATTERN,
    SURNAME,
    TITLES,
)
from foldcast.llm.texts import to_python_strings


class Mention(NamedTuple):
    """An entity span in code points. Variants of an entity share `kind` and normalised `value`."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(account: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _normalise_alphanumeric(raw: str) -> str:
    return "".join(filter(str.isalnum, raw)).lower()


def _normalise_address(raw: str) -> str:
    return raw.replace(",", "").lower()


def _normalise_card(raw: str) -> str | None:
    # A mistyped card number is still sensitive, so 16-digit numbers need not pass validation.
    digits = _normalise_alphanumeric(raw)
    is_valid = digits[0] in "23456" and not luhn_remainder(digits)
    return digits if is_valid or len(digits) == 16 else None


def _normalise_iban(raw: str) -> str | None:
    return (
        _normalise_alphanumeric(raw)
        if iban_remainder(_normalise_alphanumeric(raw)) == 1
        else None
    )


def _normalise_ipv6(raw: str) -> str | None:
    try:
        ipaddress.IPv6Address(raw)
    except ValueError:
        return None
    return raw.lower()


class _Detector(NamedTuple):
    """A regex detector. `hint` prefilters whole batches; `pattern` runs only on matching texts.

    Text before a `\\K` is context and is excluded from the mention. `value` normalises a match and
    returns None for a false positive.
    """

    kind: str
    hint: str
    pattern: str
    value: Callable[[str], str | None]

    def __call__(self, text: str) -> Iterator[Mention]:
        for match in regex.finditer(self.pattern, text):
            if value := self.value(match[0]):
                yield Mention(*match.span(), self.kind, value)


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_KEY_PREFIX = r"(?:gh[pousr]_|github_pat_|sk-|sk_live_|xox[abprs]-|AIza)"
_SECRET_NAME = r"""(?:password|passwd|pwd|secret|token|api[_-]?key)["']? {0,3}[=:]"""

# In priority order: earlier detectors take precedence when matches overlap.
_DETECTORS = (
    _Detector(
        "email", "@", r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}", str.lower
    ),
    _Detector("secret", "A[KS]IA", r"(?a)A[KS]IA\K[A-Z\d]{16}(?![A-Z\d])", str),
    _Detector("secret", _KEY_PREFIX, rf"(?a)\b{_KEY_PREFIX}\K[\w-]{{20,}}", str),
    _Detector(
        "secret",
        "[=:]",
        rf"""(?ai){_SECRET_NAME} {{0,3}}["']?\K(?=[^\s"']{{0,64}}\d)[^\s"']{{5,}}\w""",
        str,
    ),
    _Detector(
        "iban",
        r"[A-Z]{2}\d\d",
        r"(?a)\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2})?\b",
        _normalise_iban,
    ),
    _Detector(
        "ipv4",
        r"\d\.\d+\.\d",
        rf"(?a)(?<!\d\.?)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
        str,
    ),
    _Detector(
        "ipv6",
        "[=:]",
        r"(?ai)(?<![\w:])[\da-f]{4}:(?:[\da-f]{0,4}:){1,6}[\da-f]{1,4}(?!:?\w)",
        _normalise_ipv6,
    ),
    _Detector(
        "mac_address",
        "[=:]",
        r"(?ai)(?<![\w:])[\da-f]{2}(?::[\da-f]{2}){5}(?!:?\w)",
        str.lower,
    ),
    _Detector(
        "card",
        r"\d{4}",
        r"(?a)(?<!\d\.?)\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)",
        _normalise_card,
    ),
    _Detector(
        "social_security",
        r"-\d\d-\d",
        r"(?a)(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)",
        _normalise_alphanumeric,
    ),
    _Detector(
        "phone",
        r"\d[ .-]\d{4}",
        r"(?a)(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
        _normalise_alphanumeric,
    ),
    _Detector(
        "phone",
        r"\+\d",
        r"(?a)\+(?:\d{1,3}[ .-]|[17]|\d\d)\K\(?\d(?:\)?[ .-]?\d){6,11}(?!\d)",
        _normalise_alphanumeric,
    ),
    _Detector(
        "street_address",
        r"\d[A-Z]?,? [A-Za-z]",
        NUMBER_FIRST_PATTERN,
        _normalise_address,
    ),
    _Detector("street_address", r"[^\d\s] \d", NUMBER_LAST_PATTERN, _normalise_address),
)

_KNOWN_NAMES = "|".join(map(str.capitalize, GENDER_BY_NAME))
_TITLES = "|".join(TITLES)
_INTRODUCTION_PATTERN = f"(?i:{'|'.join(INTRODUCTIONS)})"
_PERSON_HINT = rf"(?:{_KNOWN_NAMES}|(?:{_TITLES})\.?|{_INTRODUCTION_PATTERN}) [^a-z]"
_PERSON_PATTERN = (
    rf"\b(?:(?P<title>{_TITLES})\.? )+(?:(?P<given>{NAME_PATTERN}) )?(?P<surname>{NAME_PATTERN})"
    rf"|\b(?:(?P<given>{_KNOWN_NAMES}) ){{1,3}}(?:\p{{Lu}}\. )?(?P<surname>{NAME_PATTERN})"
    rf"|(?<=\b{_INTRODUCTION_PATTERN} )(?P<given>{NAME_PATTERN})(?: (?:\p{{Lu}}\. )?(?P<surname>{NAME_PATTERN}))?"
)


def find_mentions(column: pa.Array) -> list[list[Mention]]:
    """Return the non-overlapping mentions in each text, sorted by position."""
    texts = to_python_strings(column)
    mentions_by_row: list[list[Mention]] = [[] for _ in texts]
    detectors = [
        *((detector.hint, detector) for detector in _DETECTORS),
        (_PERSON_HINT, _find_person_mentions),
    ]
    rows_by_hint = {
        hint: _matching_row_indices(column, hint)
        for hint in {hint for hint, _ in detectors}
    }
    for hint, detect in detectors:
        for row in rows_by_hint[hint]:
            if mentions := list(detect(texts[row])):
                mentions_by_row[row] += mentions
                mask_edits = [
                    (m.start, m.end, "\n" * (m.end - m.start)) for m in mentions
                ]
                texts[row] = replace_spans(texts[row], mask_edits)
    return [sorted(mentions) for mentions in mentions_by_row]


def replace_spans(text: str, edits: list[tuple[int, int, str]]) -> str:
    """Apply `(start, end, replacement)` edits to `text`. Edits must be sorted by position."""
    pieces, cursor = [], 0
    for start, end, replacement in edits:
        pieces += text[cursor:start], replacement
        cursor = end
    return "".join(pieces) + text[cursor:]


def _matching_row_indices(column: pa.Array, hint: str) -> np.ndarray:
    return pc.indices_nonzero(pc.match_substring_regex(column, hint)).to_numpy()


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Yield each part of a full, titled or introduced name, including standalone occurrences."""
    kind_by_name = {}
    for match in regex.finditer(_PERSON_PATTERN, text):
        if match["given"] != match["surname"]:
            kind_from_title = next(map(TITLES.get, match.captures("title")), GIVEN)
            for part in _split_name_parts(match.captures("given")):
                kind_by_name.setdefault(part, GENDER_BY_NAME.get(part, kind_from_title))
            for part in _split_name_parts(match.captures("surname")):
                kind_by_name.setdefault(part, SURNAME)
    for match in regex.finditer(r"\b\p{Lu}\p{L}+", text) if kind_by_name else ():
        if kind := kind_by_name.get(value := match[0].lower()):
            yield Mention(*match.span(), kind, value)


def _split_name_parts(names: list[str]) -> list[str]:
    return regex.findall(r"\p{L}{2,}", " ".join(names).lower())
