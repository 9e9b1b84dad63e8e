"""Jobs for companies' annual financial statements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.records import filter_by_tickers, upper_tickers
from marketloom.operators.statements import (
    item_growth,
    latest_items,
    period_ratios,
    find_restatements,
    pivot_statement,
)
from marketloom.sinks.tables import publish
from marketloom.sources.statement_lines import (
    merge_statement_items,
    get_latest_items,
    normalize_lines,
)
from marketloom.sources.tables import read_whole_table

MAIN_ITEMS = {
    "balance_sheet": (
        "total_assets",
        "total_liabilities",
        "stockholders_equity",
        "current_assets",
        "working_capital",
        "net_tangible_assets",
        "total_debt",
        "net_ppe",
    ),
    "income": (
        "total_revenue",
        "cost_of_revenue",
        "gross_profit",
        "ebit",
        "ebitda",
        "tax_provision",
        "net_income",
    ),
    "cash_flow": (
        "operating_cash_flow",
        "capital_expenditure",
        "free_cash_flow",
        "investing_cash_flow",
        "financing_cash_flow",
        "cash_dividends_paid",
        "net_income",
    ),
}


def balance_sheet_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    items: Sequence[str] | None = None,
    latest_only: bool = False,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot balance sheets to one row per company and period, with a column per line item.

    ``items`` selects the columns; if omitted, returns ``MAIN_ITEMS`` and writes all items to ``balance_sheet_table``.
    ``latest_only`` keeps only each company's most recent period. If ``tickers`` is set, only those are read.
    """
    return _build_statement_table(
        _read_statement_lines(spark, data_dir, tickers),
        "balance_sheet",
        output_dir,
        items,
        latest_only,
    )


def income_statement_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    items: Sequence[str] | None = None,
    latest_only: bool = False,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot income statements to one row per company and period, with a column per line item.

    ``items`` selects the columns; if omitted, returns ``MAIN_ITEMS`` and writes all items to ``income_table``.
    ``latest_only`` keeps only each company's most recent period. If ``tickers`` is set, only those are read.
    """
    return _build_statement_table(
        _read_statement_lines(spark, data_dir, tickers),
        "income",
        output_dir,
        items,
        latest_only,
    )


def cash_flow_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    items: Sequence[str] | None = None,
    latest_only: bool = False,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot cash-flow statements to one row per company and period, with a column per line item.

    ``items`` selects the columns; if omitted, returns ``MAIN_ITEMS`` and writes all items to ``cash_flow_table``.
    ``latest_only`` keeps only each company's most recent period. If ``tickers`` is set, only those are read.
    """
    return _build_statement_table(
        _read_statement_lines(spark, data_dir, tickers),
        "cash_flow",
        output_dir,
        items,
        latest_only,
    )


def latest_statements(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Return the line items for the most recent period of each company's three statements."""
    return latest_items(
        normalize_lines(_read_statement_lines(spark, data_dir, tickers))
    )


def statement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line item's period-over-period growth and its streak of consecutive increases."""
    return item_growth(get_latest_items(_read_statement_lines(spark, data_dir)))


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every restatement, where a later fetch changed a previously reported amount."""
    return find_restatements(normalize_lines(_read_statement_lines(spark, data_dir)))


def statement_ratios(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Compute profitability, liquidity and debt ratios per company and period from statement lines and details."""
    tables = (
        read_whole_table(spark, data_dir, name)
        for name in ("statement_lines", "statement_details")
    )
    return period_ratios(
        merge_statement_items(
            *(upper_tickers(filter_by_tickers(table, tickers)) for table in tables)
        )
    )


def _read_statement_lines(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None
) -> DataFrame:
    return filter_by_tickers(
        read_whole_table(spark, data_dir, "statement_lines"), tickers
    )


def _build_statement_table(
    lines: DataFrame,
    kind: str,
    output_dir: str | None,
    items: Sequence[str] | None,
    latest_only: bool,
) -> DataFrame:
    current_items = (
        latest_items(normalize_lines(lines)) if latest_only else get_latest_items(lines)
    )
    if output_dir:
        publish(
            pivot_statement(current_items, kind, items), output_dir, f"{kind}_table"
        )
    return pivot_statement(
        current_items, kind, MAIN_ITEMS[kind] if items is None else items
    )
