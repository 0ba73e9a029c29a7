"""DuckDB reference implementations of the queries over the input tables, written for clarity rather than scale.

Each file is named after the query it implements. A `{name}` placeholder expands to the subquery in another file or
to one of the shared SQL fragments in `parts`.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SELECT for a query or shared fragment by recursively expanding its placeholders."""
    (path,) = _SQL_FOLDER.rglob(f"{name}.sql")
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{build_statement(match[1])})",
        path.read_text(encoding="utf-8"),
    )
