"""Jobs that look up and reconcile company data across sources."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from marketloom.functions.arrays import constant_array
from marketloom.functions.numbers import finite_or_null, parse_cell
from marketloom.operators.metrics import VALUE_COLUMNS, summary_rows
from marketloom.operators.records import (
    get_latest_records,
    filter_by_tickers,
    normalize_tickers,
    upper_tickers,
)
from marketloom.operators.statements import latest_items
from marketloom.operators.views import merge_first_rows
from marketloom.plans.summaries import summary_metrics_wide
from marketloom.plans.typed_screens import mega_cap_screen
from marketloom.sources.info_payloads import (
    PROFILE_KEYS,
    current_info,
    statistic,
    explode_typed_members,
)
from marketloom.sources.statement_lines import get_latest_items, normalize_lines
from marketloom.sources.summary_pages import (
    FETCH_VERSION_COLUMNS,
    parse_pages,
    with_metrics,
)
from marketloom.sources.tables import read_bodies, read_whole_table
from marketloom.sources.view_export import extract_export_view_rows

# Maps each lookup section to its source table.
SECTIONS = {
    "summary": "summary_pages",
    "profile": "info_payloads",
    "statistics": "info_payloads",
    "balance_sheet": "statement_lines",
    "income": "statement_lines",
    "cash_flow": "statement_lines",
}

# Figures reported by multiple sources, mapped to their names in the screener and on the summary page.
SCREENER_FIELDS = {
    "price": "price",
    "pe": "p/e",
    "roa": "roa",
    "roe": "roe",
    "pb": "p/b",
    "debt_eq": "debt/eq",
}
SUMMARY_METRICS = {
    "price": "price",
    "pe": "pe_ratio_ttm",
    "roa": "roa",
    "roe": "roe",
    "pb": "pb_ratio",
}


def company_lookup(
    spark: SparkSession,
    data_dir: str,
    tickers: str | Sequence[str] | None = None,
    sections: Sequence[str] = tuple(SECTIONS),
    latest_only: bool = False,
) -> DataFrame:
    """Look up the latest summary (or blocked-page record), profile, statistics and statements of one or more companies.

    ``tickers`` are case-insensitive and default to the results of ``mega_cap_screen``. Only their records are read, and
    only from the tables that ``sections`` requires. ``latest_only`` limits each statement to its most recent period.
    A ticker with no data gets a single row with the section ``none``.
    """
    if not sections or not SECTIONS.keys() >= set(sections):
        raise ValueError(
            f"unknown section(s) in {list(sections)}; choose one or more of {', '.join(SECTIONS)}"
        )
    if tickers is None:
        tickers = [
            row.ticker
            for row in mega_cap_screen(spark, data_dir)
            .select("ticker")
            .dropna()
            .collect()
        ]
    tickers = normalize_tickers(tickers)

    extractors = {
        "summary_pages": _summary_items,
        "info_payloads": _info_items,
        "statement_lines": lambda lines_df: _statement_items(lines_df, latest_only),
    }
    section_dfs = []
    for table in dict.fromkeys(SECTIONS[section] for section in sections):
        items_df = extractors[table](
            upper_tickers(
                filter_by_tickers(read_whole_table(spark, data_dir, table), tickers)
            )
        )
        section_dfs.append(
            items_df.filter(
                col("section").isin(
                    [name for name in sections if SECTIONS[name] == table]
                )
            )
        )

    tickers_df = spark.range(1, numPartitions=1).select(
        explode(constant_array(tickers, "string")).alias("ticker")
    )
    return tickers_df.join(
        reduce(DataFrame.union, section_dfs), "ticker", "left"
    ).fillna({"section": "none", "item": ""})


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the figures that the screener, the summary page and the info payload report for the same company.

    Only the current record of each source is used. When two or more sources report a figure, ``spread`` is the range
    of their values and ``relative_spread`` is that range divided by the largest absolute value.
    """
    view_rows_df = extract_export_view_rows(
        read_whole_table(spark, data_dir, "view_rows")
    )
    screener_exprs = {
        figure: parse_cell(col("cells")[field])
        for figure, field in SCREENER_FIELDS.items()
    }
    summary_exprs = {figure: col(metric) for figure, metric in SUMMARY_METRICS.items()}
    info_exprs = {
        "price": statistic("current_price"),
        "pe": statistic("trailingpe"),
        "roa": 100 * statistic("return_on_assets"),
        "debt_eq": statistic("debt_to_equity") / 100,
    }
    source_specs = {
        "screener_value": (
            merge_first_rows(view_rows_df, list(SCREENER_FIELDS.values())),
            screener_exprs,
        ),
        "summary_value": (
            summary_metrics_wide(spark, data_dir, list(SUMMARY_METRICS.values())),
            summary_exprs,
        ),
        "info_value": (
            current_info(upper_tickers(read_bodies(spark, data_dir, "info_payloads"))),
            info_exprs,
        ),
    }
    figures_df = reduce(
        DataFrame.union,
        (
            _unpivot_source_figures(source, *spec)
            for source, spec in source_specs.items()
        ),
    )

    value = col("value")
    spread = when(count(value) > 1, F.max(value) - F.min(value))
    comparison_df = figures_df.groupBy("ticker", "figure").agg(
        *(
            F.max(when(col("source") == source, value)).alias(source)
            for source in source_specs
        ),
        count(value).cast("int").alias("source_count"),
        spread.alias("spread"),
        when(spread == 0, 0.0)
        .otherwise(try_divide(spread, F.max(F.abs(value))))
        .alias("relative_spread"),
    )
    return comparison_df.filter(col("source_count") > 0)


def _unpivot_source_figures(
    source: str, companies: DataFrame, figure_exprs: dict[str, Column]
) -> DataFrame:
    figure_structs = [
        struct(lit(figure).alias("figure"), value.alias("value"))
        for figure, value in figure_exprs.items()
    ]
    unpivoted_df = companies.select(
        "ticker", lit(source).alias("source"), inline(array(*figure_structs))
    )
    return unpivoted_df.withColumn("value", finite_or_null(col("value")))


def _to_lookup_items(
    rows: DataFrame, section: Column, period_end: Column, item: str
) -> DataFrame:
    key_exprs = (
        section.alias("section"),
        period_end.cast("date").alias("period_end"),
        col(item).alias("item"),
    )
    return rows.select("ticker", *key_exprs, *VALUE_COLUMNS)


def _summary_items(pages: DataFrame) -> DataFrame:
    metrics_df = summary_rows(
        with_metrics(
            parse_pages(get_latest_records(pages, ["ticker"], FETCH_VERSION_COLUMNS))
        )
    )
    return _to_lookup_items(metrics_df, lit("summary"), lit(None), "metric")


def _info_items(payloads: DataFrame) -> DataFrame:
    section = when(col("stat_key").isin(*PROFILE_KEYS), "profile").otherwise(
        "statistics"
    )
    return _to_lookup_items(
        explode_typed_members(current_info(payloads)), section, lit(None), "stat_key"
    )


def _statement_items(lines_df: DataFrame, latest_only: bool) -> DataFrame:
    items_df = (
        latest_items(normalize_lines(lines_df))
        if latest_only
        else get_latest_items(lines_df)
    )
    value_kind = when(col("amount").isNull(), "null").otherwise("number")
    typed_df = items_df.withColumns(
        {
            "kind": value_kind,
            "num_value": col("amount"),
            "text_value": lit(None).cast("string"),
        }
    )
    return _to_lookup_items(
        typed_df, col("statement_kind"), col("period_end"), "item_key"
    )
