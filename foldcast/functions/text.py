"""Text extraction from JSON columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ESCAPED_SURROGATE = r"\\uD[89AB]"


def extract_json_field(json_col: str, field_name: str) -> Column:
    """Extract a top-level field of a JSON object: strings unquoted, other values as compact JSON.

    Returns null if the document is not a valid object, or the field is missing or JSON null.
    """
    path = f"$.{field_name}"
    # `get_json_object` accepts single quotes and ignores trailing content. To reject those, parse
    # the document strictly as the first of two array elements and check that exactly two result.
    wrapped = F.concat(F.lit("["), json_col, F.lit(",{}]"))
    is_valid = (
        F.array_size(F.from_json(wrapped, "array<struct<_: string>>", _STRICT_JSON))
        == 2
    )
    # `get_json_object` also escapes emoji and other non-BMP characters; variant parsing does not.
    text = F.get_json_object(json_col, path)
    unescaped = F.try_variant_get(F.try_parse_json(json_col), path, "string")
    return F.when(
        is_valid, F.coalesce(F.when(text.rlike(_ESCAPED_SURROGATE), unescaped), text)
    )
