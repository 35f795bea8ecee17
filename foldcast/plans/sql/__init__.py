"""Reference implementations of the predefined queries in DuckDB SQL.

These statements favour readability over scalability and share no code with the Spark plans.
The tests compare the results of both. `{{name}}` is a placeholder for the statement in `name.sql`.
"""

import re
from pathlib import Path


def load_cross_check_sql(name: str) -> str:
    """Load the statement in `<name>.sql`, recursively expanding its placeholders."""
    template = (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_cross_check_sql(match[1])}", template
    )
