"""Quoting helpers and builders for the SQL expressions used in feature definitions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

Scalar = str | bool | int | float | date


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def aliased_exprs(columns: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of column name to expression."""
    return [f"{expression} AS {quoted(name)}" for name, expression in columns.items()]


def literal(value: Scalar) -> str:
    """Format a Python value as a Spark SQL literal of the matching type."""
    if isinstance(value, str):
        # Escape `${...}` to prevent Spark's variable substitution.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"DOUBLE('{value}')"
    return str(value)


def array_of(values: Iterable[Scalar]) -> str:
    """Build a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def in_list_expr(expression: str, values: Iterable[Scalar]) -> str:
    """Build an `IN` predicate for `expression`, or `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def array_index_expr(array: str, expression: str) -> str:
    """Build an expression for the zero-based index of a value in an array, or null if absent."""
    return f"int(nullif(array_position({array}, {expression}), 0) - 1)"


def literal_expr(value: Sequence | Mapping, dtype: str) -> str:
    """Encode a large or nested literal as JSON, which parses quickly and is constant-folded."""
    return f"from_json({literal(json.dumps(value, default=str))}, {literal(dtype)})"


def binary_search_strides(length: int) -> list[int]:
    """Return the descending power-of-two strides for a binary search over `length` values."""
    return [2**power for power in reversed(range(length.bit_length()))]


def binary_search_expr(
    sorted_array: str, strides: str, value: str, result_expr: str = "_found"
) -> str:
    """Build a binary search over an ascending array that evaluates to `result_expr`.

    `result_expr` can reference `_found`, the number of elements less than or equal to `value`.
    """
    merge_expr = f"IF(get({sorted_array}, _found + _step - 1) <= {value}, _found + _step, _found)"
    return f"aggregate({strides}, 0, (_found, _step) -> {merge_expr}, _found -> {result_expr})"
