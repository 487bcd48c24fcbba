"""Reference DuckDB SQL over the extracts. Tests compare each Spark query's output with its reference result.

The statements favour clarity over performance and share no logic with the Spark code.
"""

import re
from importlib.resources import files


def expand_subqueries(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)


def statement(name: str) -> str:
    """Load `<name>.sql` and expand its subquery placeholders."""
    return expand_subqueries(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def has_statement(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()
