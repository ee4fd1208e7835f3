"""Reference SQL for the jobs' outputs, which tests run on DuckDB and compare with Spark's results.

The statements are stored next to the jobs, in ``plans/sql`` and ``streaming/sql``. A statement references operational
tables by name, and can reference other statements by declaring them as dependencies on a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build a single query for the statement ``name``, with its dependencies as common table expressions."""
    sql_by_name: dict[str, str] = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def _find_sql_files() -> dict:
    sql_dirs = (
        files("parcelflow") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        entry.name.removesuffix(".sql"): entry
        for sql_dir in sql_dirs
        for entry in sql_dir.iterdir()
    }


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    if name not in sql_by_name:
        sql = _find_sql_files()[name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                _collect_dependencies(dependency, sql_by_name)
        sql_by_name[name] = sql
