"""Reference SQL statements that define the expected output of the reports.

Each ``sql/<name>.sql`` file next to a report's code defines its result in DuckDB SQL, over views named
after the input tables. The tests compare the Spark output against these statements. A ``-- uses: a, b``
line makes the statements ``a`` and ``b`` available as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [
        *(
            resolved_dep
            for dep in direct_deps
            for resolved_dep in _resolve_dependencies(dep)
        ),
        name,
    ]


def has_statement(name: str) -> bool:
    """Return whether the named result has reference SQL. Estimates and trained models have no fixed output."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained SELECT for the named result, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
