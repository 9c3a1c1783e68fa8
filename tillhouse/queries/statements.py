"""DuckDB reference SQL for validating query results against a second engine.

A SQL file declares its dependencies in a comment such as ``-- uses: silver_store``.
"""

from __future__ import annotations

import re
from collections.abc import Container
from pathlib import Path

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}

_USES_PATTERN = re.compile(r"^-- uses: (.*)", re.MULTILINE)


def build_statement(name: str, materialized: Container[str] = ()) -> str:
    """Build a single SQL statement for the named query, with its dependencies as CTEs.

    Steps in ``materialized`` are omitted so that they resolve to tables of the same name.
    """
    cte_names = (
        step for step in _resolve_dependencies(name) if step not in materialized
    )
    ctes = ",\n".join(
        f"{step} AS (\n{SQL_FILES[step].read_text()})" for step in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = " ".join(_USES_PATTERN.findall(SQL_FILES[name].read_text())).split()
    return [
        *dict.fromkeys(
            step for dep in dependencies for step in _resolve_dependencies(dep)
        ),
        name,
    ]
