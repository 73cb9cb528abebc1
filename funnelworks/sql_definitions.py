"""Reference SQL definitions of the query results, in the DuckDB dialect.

They are deliberately naive, using inequality joins and windows over entire keys, so that they validate the
distributed plans independently. A file's ``-- uses:`` line lists the definitions it depends on, and
``{{name}}`` inlines a full definition as a subquery whose table names resolve in the enclosing scope.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _files()[name].read_text(encoding="utf-8")
    resolved: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            resolved |= _resolve_dependencies(dependency)
    return resolved | {
        name: re.sub(
            r"\{\{(\w+)\}\}", lambda match: build_definition_sql(match[1]), sql
        )
    }


def has_definition(name: str) -> bool:
    return name in _files()


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement that computes ``name`` from the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
