"""Jobs for daily price bars.

When ``store_dir`` (the output directory of a load) is set, jobs read the stored ``daily_bars`` instead of the raw
downloads. That table is already deduplicated, and its layout makes reading a few symbols or a short period cheap.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log

from marketloom.functions.dates import trailing_period_bounds
from marketloom.models.components import compute_principal_components
from marketloom.operators import bars
from marketloom.operators.reshape import pivot_to_wide
from marketloom.runtime import materialize, get_shuffle_partitions
from marketloom.settings import AS_OF, BENCHMARK
from marketloom.sinks.tables import publish
from marketloom.sources.catalog import (
    default_codes,
    default_entries,
    resolve_source_codes,
)
from marketloom.sources.price_history import read_prices
from marketloom.sources.tables import read_whole_table

# Maps each column of the standard panel to the display name of its instrument.
PANEL_COLUMNS = {
    "broad_index": "Broad 400 Index",
    "volatility": "Volatility Gauge",
    "bond_yield": "10Y Bond Yield",
    "bullion": "Bullion",
    "oil": "Oil (Coastal Crude)",
    "currency_index": "C.U. Currency Index",
}


def price_history_daily(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    period: str = "2y",
    as_of: date = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the current daily bars in a trailing ``period``, for ``symbols`` or for all tickers if omitted."""
    return read_prices(
        spark, data_dir, store_dir, symbols, trailing_period_bounds(as_of, period)
    ).daily()


def price_history_weekly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    symbols: Sequence[str] | None = None,
    period: str = "2y",
    interval: str = "1wk",
    as_of: date = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Return bars with their OHLC4 average; defaults to two years of weekly bars (Monday start) for all tickers.

    Writes ``price_history_<interval>``.
    """
    daily_bars = read_prices(
        spark, data_dir, store_dir, symbols, trailing_period_bounds(as_of, period)
    ).days()
    return publish(
        bars.build_interval_bars(daily_bars, interval),
        output_dir,
        f"price_history_{interval}",
    )


def resample_bars(
    spark: SparkSession,
    data_dir: str,
    intervals: Sequence[str] = ("1mo", "3mo"),
    store_dir: str | None = None,
) -> DataFrame:
    """Resample the full price history to calendar periods; defaults to months and quarters."""
    return bars.resample(read_prices(spark, data_dir, store_dir).days(), intervals)


def market_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instruments: Mapping[str, str] | None = None,
    period: str = "2y",
    as_of: date = AS_OF,
    interval: str = "1wk",
    store_dir: str | None = None,
) -> DataFrame:
    """Align the OHLC4 averages of market instruments on a shared date axis, weekly by default, leaving gaps null.

    ``instruments`` maps display names to symbols; an empty map selects the catalog defaults. If omitted, the six
    standard columns are returned. The date column is ``week_start``, or ``period_start`` for any other ``interval``.
    Writes ``market_panel``, with display names as column names.
    """
    catalog = read_whole_table(spark, data_dir, "series_catalog")

    def build_panel(symbols: Mapping[str, str | None]) -> DataFrame:
        tickers = {name: symbol and symbol.upper() for name, symbol in symbols.items()}
        resolved_tickers = [ticker for ticker in tickers.values() if ticker is not None]
        history = price_history_weekly(
            spark, data_dir, None, resolved_tickers, period, interval, as_of, store_dir
        )
        return pivot_to_wide(
            history, [bars.period_start_column(interval)], "ticker", "ohlc4", tickers
        )

    if instruments is not None:
        return publish(
            build_panel(instruments or default_codes(catalog, "market")),
            output_dir,
            "market_panel",
        )
    if output_dir:
        publish(
            build_panel(default_codes(catalog, "market")), output_dir, "market_panel"
        )
    return build_panel(resolve_source_codes(catalog, "market", PANEL_COLUMNS))


def price_risk_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each ticker's total return, volatility and maximum drawdown over its full price history."""
    return bars.risk_profile(read_prices(spark, data_dir, store_dir).daily())


def price_gaps(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = BENCHMARK,
    store_dir: str | None = None,
) -> DataFrame:
    """Find the ranges of trading days missing from each ticker's price history, so they can be backfilled."""
    calendar = bars.trading_days(
        read_prices(spark, data_dir, store_dir, benchmark).daily()
    )
    return bars.find_price_gaps(
        read_prices(spark, data_dir, store_dir).daily(), calendar
    )


def price_trends(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute moving averages, 52-week range and 52-week change per ticker and day, for price trend screening."""
    daily_bars = read_prices(spark, data_dir, store_dir, symbols).daily()
    if symbols is None:
        # The window functions are expensive relative to the input size, so stop Spark from coalescing the partitions.
        daily_bars = daily_bars.repartition(
            get_shuffle_partitions(daily_bars), "ticker"
        )
    return bars.trends(daily_bars)


def market_sensitivity(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute each ticker's beta to each default market instrument from two years of weekly returns."""
    growth = materialize(
        bars.weekly_growth(
            price_history_weekly(spark, data_dir, as_of=as_of, store_dir=store_dir)
        )
    )
    return bars.compute_betas(
        growth,
        default_entries(read_whole_table(spark, data_dir, "series_catalog"), "market"),
    )


def return_factor_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factor_count: int = 3,
    as_of: date = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Run PCA on two years of weekly log returns for all tickers and return each ticker's factor loadings.

    Writes the weekly factor values to ``return_factors``.
    """
    growth = bars.weekly_growth(
        price_history_weekly(spark, data_dir, as_of=as_of, store_dir=store_dir)
    )
    returns = growth.withColumn("log_return", log("growth"))
    loadings, factors = compute_principal_components(
        returns, factor_count, bars.MIN_WEEKS
    )
    publish(factors, output_dir, "return_factors")
    return loadings
