"""DuckDB reference implementations of the exact corpus queries, one ``<query>.sql`` file each.

The statements are not designed to scale and assume unique ids. The tests validate the Spark jobs
against them.
"""

from importlib.resources import files


def statement(query_name: str) -> str:
    """Load the SQL for a ``credlens.llm.queries`` function. It expects views named after the tables."""
    return (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
