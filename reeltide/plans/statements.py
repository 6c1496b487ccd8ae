"""Helpers for loading the SQL files stored alongside the queries."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_query_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL over the same table names, or None if the query has none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        expand_subqueries(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def expand_subqueries(sql: str) -> str:
    """Recursively replace each `$NAME` placeholder with the shared subquery of that name."""

    def load_subquery(match: re.Match) -> str:
        view_path = resources.files(__package__) / "views" / f"{match[1]}.sql"
        return f"({expand_subqueries(view_path.read_text(encoding='utf-8'))})"

    return re.sub(r"\$(\w+)", load_subquery, sql)
