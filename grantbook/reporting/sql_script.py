"""Run analysts' SQL scripts against the stored tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from grantbook.sources.warehouse import Warehouse

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
_NAME = re.compile(r"^\s*--\s*name:\s*(\w+)", re.MULTILINE)


def standard_queries() -> str:
    """Return the seven standard analytical queries as a single SQL script."""
    return (
        resources.files(__package__).joinpath("standard_queries.sql").read_text("utf-8")
    )


def split_script(script: str) -> dict[str, str]:
    """Split a script into statements keyed by ``-- name: ...`` comment, else ``statement_<n>``."""
    sql_texts = [
        sql.strip()
        for sql in _STATEMENT.findall(script)
        if re.sub(_COMMENT, "", sql, flags=re.DOTALL).strip()
    ]
    statements = {}
    for index, sql in enumerate(sql_texts, 1):
        name_match = _NAME.search(sql)
        name = name_match[1] if name_match else f"statement_{index}"
        if name in statements:
            raise ValueError(f"Two statements are named {name}")
        statements[name] = sql
    return statements


def run_sql(
    spark: SparkSession,
    table_dir: str,
    script: str,
    parameters: Mapping[str, object] | None = None,
) -> dict[str, DataFrame]:
    """Run each statement in ``script``, binding ``:parameters``, and return the full results.

    Tables in ``table_dir`` are registered as views of the same name, which remain in the session.
    """
    Warehouse(spark, table_dir).register_views()
    return {
        name: spark.sql(sql, dict(parameters or {}))
        for name, sql in split_script(script).items()
    }
