"""Load the plain SQL equivalents of the jobs, which query views named after the input tables.

A SQL file can declare dependencies on other files with a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its dependencies inlined."""
    return inline_dependencies(_read_sql_file(name))


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for names in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in names.split(", "):
            sql = _read_sql_file(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _read_sql_file(name: str) -> str:
    (path,) = _PLANS_DIR.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
