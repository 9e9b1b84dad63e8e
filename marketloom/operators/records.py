"""Input validation, ticker normalization and filtering, and record deduplication."""

from collections.abc import Iterable, Sequence
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, upper

from marketloom.functions.conditions import is_in, starts_with_any
from marketloom.functions.numbers import nan_to_null
from marketloom.functions.text import named, quoted, spellings

_MAX_PUSHED_CASE_VARIANTS = 20_000
MAX_PUSHED_PREFIXES = 128
PREFIX_LENGTHS = (4, 3, 2, 1)


def require_columns(
    rows: DataFrame, columns: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return ``rows`` unchanged, or raise a ``ValueError`` naming ``dataset_name`` and its missing columns."""
    missing = [column for column in columns if column not in rows.columns]
    if missing:
        raise ValueError(
            f"{dataset_name} lacks the required column(s): {', '.join(missing)}"
        )
    return rows


def without_nan(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    return rows.withColumns({name: nan_to_null(named(name)) for name in float_columns})


def upper_tickers(rows: DataFrame) -> DataFrame:
    """Uppercase ``ticker`` for use as a join key, since casing differs between sources."""
    return rows.withColumn("ticker", upper("ticker"))


def normalize_tickers(tickers: str | Iterable[str]) -> list[str]:
    """Return one or more tickers as a sorted, deduplicated, uppercase list."""
    return sorted(
        {
            ticker.upper()
            for ticker in ([tickers] if isinstance(tickers, str) else tickers)
        }
    )


def filter_by_tickers(
    rows: DataFrame, tickers: str | Iterable[str] | None
) -> DataFrame:
    """Filter case-insensitively to one or more tickers. Return all rows if ``tickers`` is None.

    A predicate on ``upper(ticker)`` cannot be pushed down to the scan. To allow data skipping, also filter on every
    case variant or, if there are too many, on their longest prefixes that fit within ``MAX_PUSHED_PREFIXES``.
    """
    if tickers is None:
        return rows
    normalized = normalize_tickers(tickers)
    filtered = (
        rows.withColumn("_symbol", upper("ticker"))
        .filter(is_in("_symbol", normalized))
        .drop("_symbol")
    )
    case_variants = list(
        islice(
            chain.from_iterable(map(spellings, normalized)),
            _MAX_PUSHED_CASE_VARIANTS + 1,
        )
    )
    if len(case_variants) <= _MAX_PUSHED_CASE_VARIANTS:
        return filtered.filter(is_in("ticker", case_variants))
    for length in PREFIX_LENGTHS:
        prefixes = {
            prefix for ticker in normalized for prefix in spellings(ticker, length)
        }
        if len(prefixes) <= MAX_PUSHED_PREFIXES:
            return filtered.filter(starts_with_any("ticker", sorted(prefixes)))
    return filtered


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``position_col``.

    Spark plans this as a partial and a final ``WindowGroupLimit``: each map task applies the limit before the
    shuffle, so a hot key sends at most ``n`` rows per task. This optimization applies for ``n`` up to 1,000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(position_col, row_number).filter(col(position_col) <= n)


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``version_cols``. Scales like ``top_n_per_key``."""
    partition_by = ", ".join(map(quoted, keys))
    order_by = ", ".join(f"{quoted(column)} DESC" for column in version_cols)
    row_number = expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return rows.withColumn("_age", row_number).filter("_age = 1").drop("_age")
