"""DuckDB reference queries for validating results on small datasets.

Each package stores them in its ``sql`` directory, one file per result. They favour clarity and
correctness over speed. A statement reads the raw tables and may reference other statements by name.
Each raw table also has a variant with missing-value markers replaced by null, such as
``nulled_patents``. A statement may override one of these with a CTE, then use a ``({name})``
placeholder to inline another statement as a subquery that is re-evaluated against the override.
"""

from __future__ import annotations

import functools
import re
from importlib import resources

from grantbook.functions.missing import MISSING_VALUE_MARKERS
from grantbook.schemas import RAW_SCHEMAS

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_INLINE_SUBQUERY_PATTERN = re.compile(r"\(\{([a-z_]+)\}\)")
_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_VALUE_MARKERS)
_NULLIFY_MISSING_SQL = f"SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ({_MISSING_MARKERS_SQL}) THEN COLUMNS(*) END FROM "


@functools.cache
def _load_statements() -> dict[str, str]:
    sql_dirs = [package / "sql" for package in resources.files(__package__).iterdir()]
    files = [
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    ]
    return {
        "missing_spellings": f"SELECT unnest([{_MISSING_MARKERS_SQL}]) AS spelling",
        **{
            f"nulled_{table.removeprefix('raw_')}": _NULLIFY_MISSING_SQL + table
            for table in RAW_SCHEMAS
        },
        **{file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files},
    }


def has_duckdb_sql(name: str) -> bool:
    """Return whether a reference query exists for the named result."""
    return name in _load_statements()


def duckdb_sql(name: str, statement: str | None = None) -> str:
    """Build a self-contained query for the named result or a custom ``statement``."""
    statements = {**_load_statements(), **({name: statement} if statement else {})}
    return _build_cte_query(name, statements)


def _build_cte_query(name: str, statements: dict[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = statements[relation]
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        unshadowed = {
            key: value
            for key, value in statements.items()
            if f"WITH {key} AS" not in sql
        }
        ctes[relation] = _INLINE_SUBQUERY_PATTERN.sub(
            lambda match: f"({_build_cte_query(match[1], unshadowed)})", sql
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{relation} AS (\n{sql}\n)" for relation, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
