"""Reference SQL for the exact queries, in DuckDB's dialect.

Each package stores its statements in its ``sql`` folder, named after the query. They favor
readability over scalability, and the tests validate the Spark jobs against them. ``{landing}`` and
``{layers}`` are placeholders for the common table expressions (CTEs) in ``shared_sql``.
"""

from importlib.resources import files

_SHARED_CTES = ("landing", "layers")


def load_statement(package: str, name: str) -> str:
    """Load the full SQL for a package's query, which reads views named after the input tables."""
    return with_shared_ctes(_read_resource(package, "sql", f"{name}.sql"))


def with_shared_ctes(query: str) -> str:
    """Replace the shared CTE placeholders in a query with their definitions."""
    for name in _SHARED_CTES:
        query = query.replace(
            f"{{{name}}}", _read_resource("shared_sql", f"{name}.sql")
        )
    return query


def _read_resource(*path: str) -> str:
    return files("playstrata").joinpath(*path).read_text(encoding="utf-8").strip()
