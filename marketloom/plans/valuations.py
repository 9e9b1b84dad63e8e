"""Company valuation jobs based on typed fundamentals or on raw statements and payloads."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, try_divide, when

from marketloom import files
from marketloom.operators import valuation
from marketloom.operators.factors import with_approx_percentiles
from marketloom.operators.joins import Facts
from marketloom.operators.quality import quality_scores
from marketloom.operators.records import get_latest_records, upper_tickers
from marketloom.operators.screening import take_top_rows
from marketloom.operators.selection import ascending_sort_keys
from marketloom.operators.snapshots import fair_values
from marketloom.operators.statements import latest_figures
from marketloom.plans.summaries import summary_metrics_wide
from marketloom.sinks.tables import publish
from marketloom.sources.info_payloads import current_info, profile_field, statistic
from marketloom.sources.statement_lines import merge_statement_items, normalize_lines
from marketloom.sources.summary_pages import FETCH_VERSION_COLUMNS, block_reason
from marketloom.sources.tables import read_bodies, read_table, table_path

_RATIOS = ("earnings_yield", "return_on_capital")
_TOTALS = ("total_rank", "total_sector_rank")


def magic_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by earnings yield and return on capital, market-wide and within their sector."""
    return valuation.rank_by_magic_formula(
        read_table(spark, data_dir, "companies"), ["company_id"]
    )


def magic_formula_top30(
    spark: SparkSession, data_dir: str, count: int = 30
) -> DataFrame:
    """Return the top companies by magic formula rank (30 by default)."""
    companies_df = read_table(spark, data_dir, "companies")
    ranked_df = valuation.rank_by_magic_formula(
        companies_df, ["company_id"], keep=["company_name"]
    )
    top_df = take_top_rows(
        ranked_df,
        [*ascending_sort_keys(col("total_rank")), "ticker", "company_id"],
        count,
    )
    return top_df.select(
        "row_position",
        "company_id",
        "ticker",
        "company_name",
        "sector_key",
        *_RATIOS,
        *_TOTALS,
    )


def approx_magic_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's market percentiles for the two magic formula ratios, to within 1%, without sorting."""
    ratios_df = valuation.with_magic_ratios(read_table(spark, data_dir, "companies"))
    columns = {
        "yield_percentile": "earnings_yield",
        "capital_percentile": "return_on_capital",
    }
    return with_approx_percentiles(
        ratios_df.select("company_id", "ticker", *_RATIOS), columns
    )


def graham_number(
    spark: SparkSession, data_dir: str, keep_all_columns: bool = False
) -> DataFrame:
    """Compare each company's price with its Graham number, sqrt(22.5 * EPS * book value per share)."""
    valuations_df = valuation.with_graham_number(
        read_table(spark, data_dir, "companies")
    )
    if keep_all_columns:
        return valuations_df
    return valuations_df.select(
        "company_id", "ticker", "current_price", *valuation.graham_columns()
    )


def lynch_value(
    spark: SparkSession, data_dir: str, keep_all_columns: bool = False
) -> DataFrame:
    """Compare each company's price with its Lynch value, its earnings per share after one period of growth."""
    valuations_df = valuation.with_lynch_value(read_table(spark, data_dir, "companies"))
    if keep_all_columns:
        return valuations_df
    return valuations_df.select(
        "company_id", "ticker", "current_price", *valuation.lynch_columns()
    )


def assemble_valuation_inputs(
    spark: SparkSession, data_dir: str, profile_keys: Sequence[str] = ()
) -> DataFrame:
    """Join each company's profile, statistics and latest statements into the input for the three valuations.

    Missing values are not filled from older payloads or periods. ``profile_keys`` lists extra profile columns to add.
    """
    info_df = current_info(upper_tickers(read_bodies(spark, data_dir, "info_payloads")))
    stat_names = (
        "enterprise_value",
        "trailing_eps",
        "book_value",
        "earnings_growth",
        "current_price",
    )
    base_df = info_df.select(
        "ticker",
        *map(profile_field, ["sector_key", *profile_keys]),
        *map(statistic, stat_names),
    )

    lines_df = normalize_lines(
        upper_tickers(read_table(spark, data_dir, "statement_lines"))
    )
    line_items = {
        "income": ["ebit"],
        "balance_sheet": ["working_capital", "net_tangible_assets"],
    }
    figures_df = latest_figures(
        lines_df.filter(col("statement_kind").isin(*line_items)), line_items
    ).select(
        "ticker",
        "income_date",
        "ebit",
        col("balance_sheet_date").alias("balance_date"),
        *line_items["balance_sheet"],
    )
    return base_df.join(figures_df, "ticker", "left")


def valuation_from_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each company's magic formula ranks, Graham number and Lynch value from raw payloads and statements.

    Writes ``valuations``.
    """
    result_df = valuation.with_all_valuations(
        assemble_valuation_inputs(spark, data_dir), ["ticker"]
    )
    columns = [
        *_RATIOS,
        *_TOTALS,
        *valuation.graham_columns(),
        *valuation.lynch_columns(),
    ]
    return publish(
        result_df.select("ticker", "sector_key", *columns).drop("growth_rate"),
        output_dir,
        "valuations",
    )


def valuation_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's reported price-to-Graham and price-to-Lynch ratios, falling back to computed values."""
    metrics = {"graham": "price_to_graham_number", "lynch": "price_to_lynch_fair_value"}
    reported_df = _read_reported_metrics(spark, data_dir, list(metrics.values()))
    listings_df = upper_tickers(read_table(spark, data_dir, "companies")).filter(
        col("ticker").isNotNull()
    )
    computed_df = get_latest_records(
        listings_df, ["ticker"], ["company_id"]
    ).withColumns(valuation.price_ratios())
    ratio_columns = (
        _coalesce_with_source(
            col(metric), col(f"{name}_ratio"), f"{name}_ratio", f"{name}_source"
        )
        for name, metric in metrics.items()
    )
    return reported_df.join(computed_df, "ticker", "full").select(
        "ticker", *chain.from_iterable(ratio_columns)
    )


def fair_value_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's fair value from its historical multiples, as a fallback for the summary page's ratio.

    ``ratio_source`` indicates whether ``price_to_fair_value`` came from the page or was computed. Summary pages never
    affect ``fair_value``.
    """
    name = "price_to_fair_value"
    fair_values_df = fair_values(read_table(spark, data_dir, "company_history"))
    joined_df = fair_values_df.join(
        _read_reported_metrics(spark, data_dir, [name]), "ticker", "full"
    ).fillna({"estimate_count": 0})
    ratio_columns = _coalesce_with_source(
        col(name), try_divide("current_price", "fair_value"), name, "ratio_source"
    )
    return joined_df.select(
        "ticker", "snapshot_date", "estimate_count", "fair_value", *ratio_columns
    )


def _read_reported_metrics(
    spark: SparkSession, data_dir: str, metrics: Sequence[str]
) -> DataFrame:
    """Return every ticker with a summary page fetch, along with the ``metrics`` from its latest usable page."""
    tickers_df = (
        upper_tickers(read_table(spark, data_dir, "summary_pages"))
        .select("ticker")
        .distinct()
    )
    return tickers_df.join(
        summary_metrics_wide(spark, data_dir, metrics), "ticker", "left"
    )


def _coalesce_with_source(
    reported: Column, computed: Column, name: str, source_name: str
) -> tuple[Column, Column]:
    source = (
        when(reported.isNotNull(), "summary")
        .when(computed.isNotNull(), "computed")
        .otherwise("none")
    )
    return coalesce(reported, computed).alias(name), source.alias(source_name)


def quality_scores_from_statements(
    spark: SparkSession, data_dir: str, blocked_only: bool = True
) -> DataFrame:
    """Compute the strength (F), distress (Z) and manipulation (M) scores of companies whose summary page is blocked.

    A company is blocked if its latest fetch was; ``block_reason`` gives the cause. If ``blocked_only`` is false, every
    company with statements is scored. The optional ``statement_details`` table fills in missing items.
    """
    pages_df = upper_tickers(read_table(spark, data_dir, "summary_pages")).withColumn(
        "block_reason", block_reason()
    )
    latest_df = get_latest_records(pages_df, ["ticker"], FETCH_VERSION_COLUMNS).select(
        "ticker", "block_reason"
    )
    blocked = Facts.store(latest_df.filter(col("block_reason").isNotNull()))

    lines_df = read_table(spark, data_dir, "statement_lines")
    has_details = files.exists(spark, table_path(data_dir, "statement_details"))
    details_df = (
        read_table(spark, data_dir, "statement_details")
        if has_details
        else lines_df.limit(0)
    )
    input_dfs = map(
        upper_tickers,
        (lines_df, details_df, read_bodies(spark, data_dir, "info_payloads")),
    )
    if blocked_only:
        input_dfs = (blocked.join(df, ["ticker"], "left_semi") for df in input_dfs)
    lines_df, details_df, payloads_df = input_dfs
    market_caps_df = current_info(payloads_df).select("ticker", statistic("market_cap"))
    return blocked.join(
        quality_scores(merge_statement_items(lines_df, details_df), market_caps_df),
        ["ticker"],
        "left",
    )
