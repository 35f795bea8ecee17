"""Generate keyed surrogates for PII entities, preserving entity type, script, gender and format."""

import hmac
import string
import unicodedata
from functools import cache
from itertools import cycle, islice
from random import Random

import regex

from foldcast.llm.addresses import GENERIC_TERMS_PATTERN
from foldcast.llm.entities import iban_remainder, luhn_remainder
from foldcast.llm.names import FEMALE, GIVEN, MALE, NAME_KINDS, NAME_LEXICONS, SURNAME

# After this many collisions, the format is considered exhausted and candidates get extra digits.
FORMAT_PRESERVING_ATTEMPTS = 37

_COMMON_NAME_ATTEMPTS = 3
_OCTET_WIDTH_ATTEMPTS = 5
_HEX_ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF")


def generate_candidate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a candidate surrogate for an entity. It does not reveal the value without `key`."""
    rng = Random(hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256"))
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, value, attempt)
    n_extra_digits = (attempt - FORMAT_PRESERVING_ATTEMPTS) // 4 + 1
    return _generate_identifier(rng, kind, value, attempt) + "".join(
        rng.choices(string.digits, k=n_extra_digits)
    )


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the casing and separators of the original mention to its surrogate."""
    if kind in NAME_KINDS:
        return surrogate.upper() if original.isupper() else surrogate.capitalize()
    if kind in ("secret", "ipv4"):
        return surrogate
    surrogate_chars = filter(str.isalnum, surrogate)

    def replace_char(old: str) -> str:
        new = next(surrogate_chars, "") if old.isalnum() else old
        return new.upper() if old.isupper() else new

    return "".join(map(replace_char, original)) + "".join(surrogate_chars)


def _generate_identifier(rng: Random, kind: str, value: str, attempt: int) -> str:
    def randomise_chars(text: str) -> str:
        return "".join(rng.choice(_same_script_chars(char)) for char in text)

    match kind:
        case "email":
            name, dot, tld = value.rpartition(".")
            return randomise_chars(name) + dot + tld
        case "street_address":
            parts = regex.split(f"({GENERIC_TERMS_PATTERN})", value)
            parts[::2] = [
                _generate_pseudowords(rng, identifying_part)
                for identifying_part in parts[::2]
            ]
            return "".join(parts)
        case "phone":
            return (
                "0" if value[0] == "0" else rng.choice("23456789")
            ) + randomise_chars(value[1:])
        case "card":
            number = value[0] + randomise_chars(value[1:-1])
            return f"{number}{-luhn_remainder(f'{number}0') % 10}"
        case "iban":
            country = value[:2]
            account = randomise_chars(value[4:])
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ipv4" if attempt < _OCTET_WIDTH_ATTEMPTS:
            limits = [10 ** len(octet) for octet in value.split(".")]
            return ".".join(
                str(rng.randrange(limit // 10, min(limit, 255))) for limit in limits
            )
        case "ipv4":
            return ".".join(str(rng.randrange(1, 255)) for _ in range(4))
    for alphabet in (string.digits, *_HEX_ALPHABETS):
        if all(char in alphabet for char in value if char.isalnum()):
            return "".join(
                rng.choice(alphabet) if char in alphabet else char for char in value
            )
    return randomise_chars(value)


def _generate_pseudowords(rng: Random, text: str) -> str:
    """Replace words with pronounceable pseudowords and numbers with random ones of equal length."""

    def replace_token(token: regex.Match) -> str:
        first_char, length = token[0][0], len(token[0])
        if first_char in string.digits:
            return str(rng.randrange(10 ** (length - 1), 10**length))
        lexicon = NAME_LEXICONS.get(_unicode_script(first_char))
        alphabets = (
            [lexicon.consonants, lexicon.vowels]
            if lexicon
            else [_same_script_chars(first_char)]
        )
        return "".join(map(rng.choice, islice(cycle(alphabets), length)))

    return regex.sub(r"[0-9]+|\p{L}+", replace_token, text)


def _generate_name(rng: Random, kind: str, value: str, attempt: int) -> str:
    n_syllables = 1 + (attempt + 5) // 8
    lexicon = NAME_LEXICONS.get(_unicode_script(value[0]))
    if lexicon is None:
        return "".join(
            rng.choices(_same_script_chars(value[0]), k=len(value) + n_syllables - 1)
        )
    if kind == SURNAME:
        # In languages with gendered surnames, the last letter indicates the gender.
        is_feminine = any(
            value[-1] == ending[-1] for ending in lexicon.surname_endings[FEMALE]
        )
        endings = lexicon.surname_endings[FEMALE if is_feminine else MALE]
    else:
        gender = rng.choice([FEMALE, MALE]) if kind == GIVEN else kind
        if attempt < _COMMON_NAME_ATTEMPTS:
            return rng.choice(lexicon.given_names[gender])
        endings = lexicon.given_endings[gender]
    alphabets = [lexicon.consonants, lexicon.vowels] * n_syllables
    return "".join(map(rng.choice, alphabets)) + rng.choice(endings)


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


@cache
def _same_script_chars(char: str) -> str:
    """Return nearby characters of the same script and case, or just `char` if not alphanumeric."""
    if not char.isalnum():
        return char
    block_start = ord(char) // 128 * 128
    char_class = (unicodedata.category(char), _unicode_script(char))
    block = map(chr, range(block_start, block_start + 128))
    return "".join(
        c for c in block if (unicodedata.category(c), _unicode_script(c)) == char_class
    )
