"""Street address regexes for English, French, German and Spanish. All require a house number."""

from foldcast.llm.names import NAME_PATTERN

# Street types for each language, and the particles that link a street type to a name.
_ENGLISH_STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd"
_FRENCH_STREET_TYPES = "rue|avenue|boulevard|impasse|chemin|quai"
_GERMAN_STREET_TYPES = r"Straße|Strasse|Str\.|Weg|Gasse|Allee|Platz"
_SPANISH_STREET_TYPES = "Calle|Avenida|Paseo|Plaza"
_NAME_PARTICLES = "de|del|des|du|la|las|los"

_STREET_NAME = rf"(?:(?:{_NAME_PARTICLES}) ){{0,2}}{NAME_PATTERN}(?: {NAME_PATTERN})?"

NUMBER_FIRST_PATTERN = (
    rf"\b[0-9]{{1,5}}[A-Z]? (?:{NAME_PATTERN} ){{1,3}}(?:{_ENGLISH_STREET_TYPES})\b"
    rf"|\b[0-9]{{1,4}},? (?i:{_FRENCH_STREET_TYPES}) {_STREET_NAME}"
)
NUMBER_LAST_PATTERN = (
    rf"\b(?:\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_GERMAN_STREET_TYPES.lower()}| (?:{_GERMAN_STREET_TYPES}))"
    rf"|(?:{_SPANISH_STREET_TYPES}) {_STREET_NAME},?) [0-9]{{1,4}}[a-z]?\b"
)

# Non-identifying terms in a lowercased address. German street types are suffixed to the name.
GENERIC_TERMS_PATTERN = rf"\b(?:{_ENGLISH_STREET_TYPES}|{_FRENCH_STREET_TYPES}|{_SPANISH_STREET_TYPES}|{_NAME_PARTICLES})\b|(?:{_GERMAN_STREET_TYPES})(?= [0-9])".lower()
