"""DuckDB reference SQL for each exact query, in a file named after the query.

The statements define the expected results and are not optimized for scale. Tests validate the
Spark jobs against them. They run on views named after the tables and may reference the shared
CTEs in ``_definitions.sql``.
"""

from importlib.resources import files

_DEFINITIONS_FILE = "_definitions.sql"


def with_definitions(statement: str) -> str:
    """Wrap the statement in a subquery and prepend the shared CTE definitions."""
    definitions = (files(__name__) / _DEFINITIONS_FILE).read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{statement}\n)"


def load_statements() -> dict[str, str]:
    """Load all SQL statements with the shared definitions prepended, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): with_definitions(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(files(__name__).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and file.name != _DEFINITIONS_FILE
    }
