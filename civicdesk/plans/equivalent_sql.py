"""Single-node DuckDB reference SQL that defines the expected result of each query.

The statements in ``sql/`` favour clear correctness over performance, and the tests compare query
results against them. They read each input from a view of the same name. When a statement selects
from another statement, that dependency is included as a common table expression (CTE).
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement ``name`` in topological order."""
    direct_deps = sorted(
        set(re.findall(r"(?:FROM|JOIN) (\w+)", _read_sql(name))).intersection(names())
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*_resolve_dependencies(direct_dep), direct_dep]
        )
    )


def statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies as CTEs."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_read_sql(dep)})"
        for dep in _resolve_dependencies(name)
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_read_sql(name)})"
        if ctes
        else _read_sql(name)
    )
