"""Reshape and compare statement items, keyed by ``ticker``, ``statement_kind``, ``period_end`` and ``item_key``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, row_number, when

from marketloom.functions.numbers import is_finite, relative_change, safe_ratio
from marketloom.operators.records import get_latest_records
from marketloom.operators.reshape import (
    collect_column_names,
    resolve_name_collisions,
    pivot_to_wide,
)
from marketloom.operators.timelines import with_previous_value

_SERIES_KEY = ["ticker", "statement_kind", "item_key"]
_ITEM_KEY = ["ticker", "statement_kind", "period_end", "item_key"]

_RATIO_ITEMS = {
    "income": (
        *("total_revenue", "gross_profit", "ebit", "net_income"),
        *("depreciation", "selling_general_and_administration"),
    ),
    "balance_sheet": (
        *(
            "total_assets",
            "current_assets",
            "accounts_receivable",
            "net_ppe",
            "working_capital",
        ),
        *(
            "total_liabilities",
            "current_liabilities",
            "long_term_debt",
            "retained_earnings",
            "ordinary_shares_number",
        ),
    ),
    "cash_flow": ("operating_cash_flow",),
}


def pivot_statement(
    items_df: DataFrame, statement_kind: str, item_keys: Sequence[str] | None = None
) -> DataFrame:
    """Pivot one statement kind to a row per company and period, with a column per item key (all keys by default)."""
    statement_df = items_df.filter(col("statement_kind") == statement_kind)
    if item_keys is None:
        item_keys = collect_column_names(statement_df.select("item_key"))
    key_cols = ["ticker", "period_end"]
    return pivot_to_wide(
        statement_df,
        key_cols,
        "item_key",
        "amount",
        resolve_name_collisions(item_keys, key_cols),
    )


def latest_items(lines_df: DataFrame) -> DataFrame:
    """Return the current items of each statement's latest period, given normalized lines from any number of fetches.

    Lines are first deduplicated to one per item, which bounds each window partition by the statement's item count.
    """
    deduplicated_df = get_latest_records(
        lines_df, _SERIES_KEY, ["period_end", "fetched_at", "line_id"]
    )
    latest_period = F.max("period_end").over(
        Window.partitionBy("ticker", "statement_kind")
    )
    latest_df = deduplicated_df.withColumn("latest", latest_period).filter(
        col("period_end") == col("latest")
    )
    return latest_df.select(*_SERIES_KEY, "period_end", "amount")


def item_amount_aggregates(items_by_kind: Mapping[str, Sequence[str]]) -> list[Column]:
    """Build aggregate expressions that pivot each item in ``items_by_kind`` into its own column."""
    return [
        F.max(
            when(
                (col("statement_kind") == kind) & (col("item_key") == item_key),
                col("amount"),
            )
        ).alias(item_key)
        for kind, item_keys in items_by_kind.items()
        for item_key in item_keys
    ]


def latest_figures(
    lines_df: DataFrame, items_by_kind: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per company with the given items of its latest statements and their periods as ``<kind>_date``."""
    date_aggs = [
        F.max(when(col("statement_kind") == kind, col("period_end"))).alias(
            f"{kind}_date"
        )
        for kind in items_by_kind
    ]
    return (
        latest_items(lines_df)
        .groupBy("ticker")
        .agg(*date_aggs, *item_amount_aggregates(items_by_kind))
    )


def period_ratios(items_df: DataFrame) -> DataFrame:
    """Compute profitability, liquidity, debt and earnings quality ratios per company and period, as fractions."""
    ratio_exprs = (ratio.alias(name) for name, ratio in ratio_columns().items())
    size_cols = ("total_revenue", "total_liabilities", "ordinary_shares_number")
    return period_figures(items_df).select(
        "ticker", "period_end", *size_cols, *ratio_exprs
    )


def period_figures(
    items_df: DataFrame, extra_items: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Pivot the inputs of ``ratio_columns``, plus any ``extra_items``, to one row per company and period."""
    return items_df.groupBy("ticker", "period_end").agg(
        *item_amount_aggregates(_RATIO_ITEMS),
        *item_amount_aggregates(extra_items or {}),
    )


def ratio_columns() -> dict[str, Column]:
    """Build the ratio expressions for the output of ``period_figures``.

    Each ratio requires all of its inputs from the same period and a positive denominator.
    """
    assets = col("total_assets")
    revenue = col("total_revenue")
    net_ppe = col("net_ppe")
    net_income = col("net_income")
    cash_flow = col("operating_cash_flow")
    debt = col("long_term_debt")
    ratio_operands = {
        "roa": (net_income, assets),
        "cash_roa": (cash_flow, assets),
        "accruals": (net_income - cash_flow, assets),
        "ebit_to_assets": (col("ebit"), assets),
        "asset_turnover": (revenue, assets),
        "working_to_assets": (col("working_capital"), assets),
        "retained_to_assets": (col("retained_earnings"), assets),
        "debt_to_assets": (debt, assets),
        "leverage": (col("current_liabilities") + debt, assets),
        "soft_assets": (assets - col("current_assets") - net_ppe, assets),
        "gross_margin": (col("gross_profit"), revenue),
        "receivables_to_sales": (col("accounts_receivable"), revenue),
        "overhead_to_sales": (col("selling_general_and_administration"), revenue),
        "current_ratio": (col("current_assets"), col("current_liabilities")),
        "depreciation_rate": (col("depreciation"), col("depreciation") + net_ppe),
    }
    return {name: safe_ratio(*operands) for name, operands in ratio_operands.items()}


def item_growth(items_df: DataFrame) -> DataFrame:
    """Compute period-over-period growth and the current streak of consecutive increases for each finite amount."""
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("period_end")
    amount = col("amount")
    previous_amount = lag("amount").over(series_window)
    growth_df = items_df.filter(is_finite(amount)).withColumns(
        {
            "previous_period": lag("period_end").over(series_window),
            "growth": relative_change(amount, previous_amount),
            "has_risen": coalesce(amount > previous_amount, lit(False)),
            "period_no": row_number().over(series_window),
        }
    )
    streak_start = F.max(when(~col("has_risen"), col("period_no"))).over(series_window)
    rising_periods = (col("period_no") - streak_start).alias("rising_periods")
    return growth_df.select(
        *_SERIES_KEY,
        "period_end",
        "amount",
        "previous_period",
        "growth",
        rising_periods,
    )


def find_restatements(lines_df: DataFrame) -> DataFrame:
    """Return one row for each fetch that changed an item's amount from its previous non-null value."""
    readings_df = get_latest_records(
        lines_df, [*_ITEM_KEY, "fetched_at"], ["line_id"]
    ).filter(col("amount").isNotNull())
    lagged_df = with_previous_value(
        readings_df, _ITEM_KEY, ["fetched_at"], "amount", "old_amount"
    )
    return lagged_df.filter(col("amount") != col("old_amount")).select(
        *_ITEM_KEY,
        col("fetched_at").alias("restated_at"),
        "old_amount",
        col("amount").alias("new_amount"),
    )
