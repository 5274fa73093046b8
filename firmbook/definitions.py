"""Reference SQL definitions of the queries, used to validate results with DuckDB.

Each definition is stored in ``sql/<name>.sql`` next to the query's code. It reads the raw extracts
by table name and may reference other definitions by name.
"""

import functools
import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@functools.cache
def _load_definitions() -> dict[str, str]:
    paths = Path(__file__).parent.glob("**/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def get_definition_names() -> set[str]:
    return set(_load_definitions())


def _find_referenced_definitions(statement: str) -> list[str]:
    return sorted(set(_TABLE_NAME.findall(statement)) & get_definition_names())


def build_standalone_sql(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    definitions = _load_definitions()
    dependencies: dict[str, list[str]] = {}
    pending = _find_referenced_definitions(statement)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_referenced_definitions(definitions[name])
            pending += dependencies[name]
    if not dependencies:
        return statement
    sorted_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(f"{name} AS (\n{definitions[name]})" for name in sorted_names)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query."""
    return build_standalone_sql(_load_definitions()[name])
