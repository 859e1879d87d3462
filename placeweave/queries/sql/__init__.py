"""DuckDB SQL reference implementations of the queries, over views named after the input tables.

These statements favour readability over speed and share no code with the Spark jobs; the tests compare their results.
Each file in ``shared/`` defines a relation that the statements and other shared files can reference.
"""

import re
from importlib.resources import files
from textwrap import indent


def load_statements() -> dict[str, str]:
    """Load the available SQL statements by query name, excluding shared relations."""
    return _read_sql_files(".")


def resolve_shared_relations(sql: str) -> dict[str, str]:
    """Return the shared relations that a statement transitively depends on, in topological order."""
    shared_relations = _read_sql_files("shared")
    dependencies = {}
    for name in re.findall(r"\w+", re.sub(r"--.*", "", sql)):
        if name in shared_relations and name not in dependencies:
            dependencies |= resolve_shared_relations(shared_relations[name]) | {
                name: shared_relations[name]
            }
    return dependencies


def build_standalone_sql(query: str) -> str:
    """Build a self-contained statement for a query by prepending its shared relations as CTEs."""
    sql = load_statements()[query]
    ctes = [
        f"{name} AS MATERIALIZED (\n{indent(body, '    ')})"
        for name, body in resolve_shared_relations(sql).items()
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{indent(sql, '    ')})"
        if ctes
        else sql
    )


def _read_sql_files(directory: str) -> dict[str, str]:
    entries = (files(__name__) / directory).iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in entries
        if file.name.endswith(".sql")
    }
