"""Reference SQL queries for validating job output with DuckDB.

Each query is stored in the ``sql`` directory next to its job. An optional first line ``-- uses: a, b``
declares other queries to include as CTEs; with ``a as t``, later queries read ``a`` in place of ``t``.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

SQL_FOLDERS = tuple(
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
)
_USES_DIRECTIVE = "-- uses:"


def find_sql_files(sql_dirs: Sequence[Path] = SQL_FOLDERS) -> dict[str, Path]:
    """Map each query name to its SQL file."""
    return {path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")}


def build_sql_statement(name: str, sql_dirs: Sequence[Path] = SQL_FOLDERS) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    paths = find_sql_files(sql_dirs)
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str | None = None) -> None:
        if (alias or query_name) in ctes:
            return
        sql = paths[query_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            dependencies, sql = sql.removeprefix(_USES_DIRECTIVE).split("\n", 1)
            for dependency in dependencies.split(","):
                add_cte(*dependency.strip().split(" as "))
        ctes[alias or query_name] = sql

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
