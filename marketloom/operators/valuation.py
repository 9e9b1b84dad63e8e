"""Valuation models: the magic formula, the Graham number and the Lynch value.

NaN is treated as missing. Division by zero returns signed infinity, and undefined results are null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sqrt, when

from marketloom.functions.numbers import divide, nan_to_null
from marketloom.operators.ordering import RankSpec, with_average_ranks
from marketloom.operators.records import require_columns

MAGIC_INPUTS = (
    "ticker",
    "sector_key",
    "enterprise_value",
    "ebit",
    "working_capital",
    "net_tangible_assets",
)
GRAHAM_INPUTS = ("trailing_eps", "book_value", "current_price")
LYNCH_INPUTS = ("earnings_growth", "trailing_eps", "current_price")

# Graham's price ceiling: a P/E of 15 multiplied by a P/B of 1.5.
GRAHAM_MULTIPLE = 22.5


def magic_ratios() -> dict[str, Column]:
    """Build the magic formula expressions: earnings yield and return on capital."""
    return {
        "earnings_yield": divide(col("ebit"), col("enterprise_value")),
        "return_on_capital": divide(
            col("ebit"), col("working_capital") + col("net_tangible_assets")
        ),
    }


def graham_columns() -> dict[str, Column]:
    """Build the Graham number (null if EPS and book value have opposite signs) and the ratio of price to it."""
    # Adding 0.0 normalizes the -0.0 that sqrt(-0.0) returns.
    graham_number = (
        nan_to_null(sqrt(GRAHAM_MULTIPLE * col("trailing_eps") * col("book_value")))
        + 0.0
    )
    return {
        "graham_number": graham_number,
        "current_price_graham_comparison": divide(col("current_price"), graham_number),
    }


def lynch_columns() -> dict[str, Column]:
    """Build the Lynch value (defined here as EPS after one period of growth) and the ratio of price to it."""
    lynch_value = nan_to_null(col("trailing_eps") * (col("earnings_growth") + 1))
    return {
        "growth_rate": col("earnings_growth"),
        "peter_lynch_value": lynch_value,
        "current_price_lynch_comparison": divide(col("current_price"), lynch_value),
    }


def price_ratios() -> dict[str, Column]:
    """Build only the Graham and Lynch price ratios. Each is null if any of its inputs is missing."""
    return {
        "graham_ratio": graham_columns()["current_price_graham_comparison"],
        "lynch_ratio": lynch_columns()["current_price_lynch_comparison"],
    }


def with_graham_number(companies_df: DataFrame) -> DataFrame:
    """Drop rows with a missing Graham input and add ``graham_columns``."""
    return _drop_incomplete_rows(
        companies_df, GRAHAM_INPUTS, "the Graham number"
    ).withColumns(graham_columns())


def with_lynch_value(companies_df: DataFrame) -> DataFrame:
    """Drop rows with a missing Lynch input and add ``lynch_columns``."""
    return _drop_incomplete_rows(
        companies_df, LYNCH_INPUTS, "the Lynch value"
    ).withColumns(lynch_columns())


def with_magic_ratios(companies_df: DataFrame) -> DataFrame:
    """Drop rows with a missing magic formula input and add ``magic_ratios``."""
    return _drop_incomplete_rows(
        companies_df, MAGIC_INPUTS, "the magic formula"
    ).withColumns(magic_ratios())


def rank_by_magic_formula(
    companies_df: DataFrame,
    key_cols: Sequence[str],
    within: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rank rows with complete inputs by both ratios, market-wide and per sector, and sum the ranks.

    ``key_cols`` identify a row, each ``within`` group is ranked separately, and ``keep`` lists passthrough columns.
    """
    selected_cols = dict.fromkeys(
        [*key_cols, *within, "ticker", "sector_key", *keep, *magic_ratios()]
    )
    return _with_magic_ranks(
        with_magic_ratios(companies_df).select(*selected_cols), key_cols, within
    )


def with_all_valuations(companies_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add the columns of all three valuations. A valuation's columns are null where any of its inputs is null."""
    valuations_df = companies_df.withColumns(
        _null_if_incomplete(MAGIC_INPUTS, magic_ratios())
        | _null_if_incomplete(GRAHAM_INPUTS, graham_columns())
        | _null_if_incomplete(LYNCH_INPUTS, lynch_columns())
    )
    return _with_magic_ranks(valuations_df, key_cols, ())


def _drop_incomplete_rows(
    companies_df: DataFrame, required_cols: Sequence[str], valuation_name: str
) -> DataFrame:
    return require_columns(
        companies_df, required_cols, f"the input of {valuation_name}"
    ).dropna(subset=list(required_cols))


def _null_if_incomplete(
    required_cols: Sequence[str], exprs: Mapping[str, Column]
) -> dict[str, Column]:
    is_complete = lit(True)
    for name in required_cols:
        is_complete &= col(name).isNotNull()
    return {name: when(is_complete, expr) for name, expr in exprs.items()}


def _with_magic_ranks(
    df: DataFrame, key_cols: Sequence[str], within: Sequence[str]
) -> DataFrame:
    market_ranks = {
        f"{ratio}_rank": RankSpec(ratio, descending=True) for ratio in magic_ratios()
    }
    sector_ranks = {
        f"{ratio}_sector_rank": RankSpec(ratio, descending=True, group="sector_key")
        for ratio in magic_ratios()
    }
    total_ranks = {
        "total_rank": sum(map(col, market_ranks)),
        "total_sector_rank": sum(map(col, sector_ranks)),
    }
    return (
        with_average_ranks(df, key_cols, market_ranks | sector_ranks, within)
        .withColumns(total_ranks)
        .drop(*sector_ranks)
    )
