"""Reference SQL queries for validating job results on another engine.

Each query is stored next to its job as ``NAME.sql``, uses the DuckDB dialect, assumes UTC and
references input tables by name. A ``-- uses: a, b as c`` directive declares other queries to
include as CTEs; ``b as c`` overrides the table or query ``c`` with ``b``, including within ``a``.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _with_ctes(views: dict[str, str], query: str) -> str:
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _add_view(name: str, views: dict[str, str]) -> None:
    """Add the named query to ``views``, after recursively adding its dependencies."""
    if name in views:
        return
    sql = _files()[name].read_text(encoding="utf-8")
    deps = [
        dep.partition(" as ")
        for line in _USES_DIRECTIVE.findall(sql)
        for dep in line.split(", ")
    ]
    overrides = {alias: f"FROM {dep_name}" for dep_name, _, alias in deps if alias}
    # Dependencies that read an override go in a nested scope, separate from their default versions.
    for dep_name, _, alias in deps:
        _add_view(dep_name, overrides if overrides and not alias else views)
    views[name] = _with_ctes(overrides, sql) if overrides else sql


def has_expected_sql(name: str) -> bool:
    """Return whether the named job has a reference SQL query."""
    return name in _files()


def load_expected_sql(name: str) -> str:
    """Load the named reference query with its dependencies inlined as CTEs."""
    views: dict[str, str] = {}
    _add_view(name, views)
    return _with_ctes(views, f"FROM {name}")
