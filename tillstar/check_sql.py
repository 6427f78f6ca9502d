"""DuckDB reference queries for the job outputs, written independently of the Spark code.

The queries live in ``sql`` folders next to the jobs and serve as executable documentation; the
tests run them against the same tables. A query declares its dependencies in a comment, and each
dependency is prepended as a common table expression (CTE):

    -- uses: record_fields, typed(staged_cells)

The second form substitutes its argument for ``$input`` in ``typed.sql`` and names the CTE
``typed_staged_cells``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("**/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a query's transitive dependencies by CTE name, in topological order."""
    ctes: dict[str, str] = {}
    declarations = " ".join(
        re.findall(r"^-- uses: (.*)$", _load_sql_files()[name], re.MULTILINE)
    )
    for dependency, argument in re.findall(r"(\w+)(?:\((\w+)\))?", declarations):
        if argument in _load_sql_files():
            ctes |= _resolve_dependencies(argument) | {
                argument: _load_sql_files()[argument]
            }
        alias = f"{dependency}_{argument}" if argument else dependency
        ctes |= _resolve_dependencies(dependency) | {
            alias: _load_sql_files()[dependency].replace("$input", argument)
        }
    return ctes


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained ``SELECT`` over the input tables."""
    cte_sql = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_dependencies(name).items()
    )
    return (
        f"WITH {cte_sql}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if cte_sql
        else _load_sql_files()[name]
    )
