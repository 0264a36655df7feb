"""Reference SQL definitions of the reports, written in DuckDB's dialect against the input tables.

The statements live in each package's `sql` directory. They favour readability over performance, so they document
the reports and let a second engine validate them. A `-- uses: a, b AS c` directive includes other statements as
CTEs. The first definition of a name takes precedence, so a statement can override an input of later statements.
"""

from __future__ import annotations

import re
from pathlib import Path


def list_definition_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_definition(name: str) -> str:
    """Load the named statement as self-contained SQL."""
    return with_dependencies(list_definition_files()[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    files, ctes = list_definition_files(), {}

    def add_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                name, _, alias = dependency.partition(" AS ")
                dependency_sql = files[name].read_text(encoding="utf-8")
                add_dependencies(dependency_sql)
                ctes.setdefault(alias or name, dependency_sql)

    add_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
