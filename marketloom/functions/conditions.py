"""Predicates over long value lists that can be pushed down to Parquet scans.

Each predicate is passed to Spark as a single SQL expression, because ``Column.isin`` makes one JVM call per value.
"""

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SAFE_LITERAL_PATTERN = re.compile(r"[\w ^.=-]*")


def is_in(column: str, values: Iterable[str | int | date]) -> Column:
    """Check whether the column equals any of the values."""
    sql_literals = ", ".join(map(_to_sql_literal, values))
    return expr(f"`{column}` IN ({sql_literals})" if sql_literals else "false")


def starts_with_any(column: str, prefixes: Iterable[str]) -> Column:
    """Check whether the column starts with any of the prefixes."""
    return expr(
        " OR ".join(
            f"startswith(`{column}`, {_to_sql_literal(prefix)})" for prefix in prefixes
        )
        or "false"
    )


def _to_sql_literal(value: str | int | date) -> str:
    if isinstance(value, str):
        # Hex literals are unaffected by session settings for quoting, backslash escapes and variable substitution.
        return (
            f"'{value}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS string)"
        )
    if isinstance(value, date):
        return (
            f"TIMESTAMP_NTZ '{value}'"
            if isinstance(value, datetime)
            else f"DATE '{value}'"
        )
    return f"{value:d}"
