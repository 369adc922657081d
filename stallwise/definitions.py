"""Reference SQL definitions of job outputs, used as documentation and in tests.

Each ``<name>.sql`` file next to a job defines its expected result under the default settings, in
DuckDB SQL over views named after the source tables. A ``-- uses: a, b`` line declares other
definitions that it queries as tables. The jobs themselves never run this SQL.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [
        *(resolved for dep in deps for resolved in _resolve_dependencies(dep)),
        name,
    ]


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies inlined as CTEs."""
    ctes = [
        f"{dep} AS (\n{_load_sql_files()[dep]})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
