"""Reference queries for the jobs, written in plain DuckDB SQL and not optimized for scale.

The queries live in ``sql/`` next to the jobs, reference tables by name and assume each job's
default arguments. Tests compare job output against them. A ``${name}`` placeholder expands to
the query in ``name.sql``.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the named SQL query, recursively expanding its placeholders."""
    for package in ("plans", "streaming"):
        path = files("rookledger") / package / "sql" / f"{name}.sql"
        if path.is_file():
            template = path.read_text(encoding="utf-8")
            return re.sub(r"\$\{(\w+)\}", lambda match: load_sql(match[1]), template)
    raise KeyError(name)
