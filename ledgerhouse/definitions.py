"""Reference definitions of each job's output in plain, unoptimized DuckDB SQL. Tests compare the jobs against them.

A definition is a `.sql` file next to the job's module, and references the input tables by name. Two comment
directives declare dependencies between definitions:

    -- uses: first, second      makes these other definitions available as tables
    -- with: table = other      overrides `table` with the definition `other`, here and in all dependencies
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _parse_declarations(name: str, keyword: str) -> list[str]:
    lines = re.findall(
        rf"^-- {keyword}: (.+)$", _load_sql_sources()[name], re.MULTILINE
    )
    return [item for line in lines for item in line.split(", ")]


def _resolve_dependencies(name: str, overrides: Collection[str]) -> dict[str, str]:
    """Return the SQL of a definition and its dependencies in topological order, skipping those in `overrides`."""
    ctes = {}
    for dependency in _parse_declarations(name, "uses"):
        if dependency not in overrides:
            ctes |= (
                {dependency: build_definition_sql(dependency)}
                if _parse_declarations(dependency, "with")
                else _resolve_dependencies(dependency, overrides)
            )
    return ctes | {name: _load_sql_sources()[name]}


def has_definition(name: str) -> bool:
    return name in _load_sql_sources()


def build_definition_sql(name: str) -> str:
    """Build a self-contained SELECT statement for a definition, with its dependencies as CTEs."""
    overrides = {
        table: build_definition_sql(replacement)
        for table, replacement in (
            item.split(" = ") for item in _parse_declarations(name, "with")
        )
    }
    ctes = overrides | _resolve_dependencies(name, overrides)
    clauses = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql}\n)" for table, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
