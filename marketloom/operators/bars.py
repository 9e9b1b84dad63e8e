"""Resampling and summarising price bars.

Inputs have one bar per ticker and date, so every per-ticker window is bounded by the calendar. Inputs named
``daily_bars`` also have a ``week_start`` column, by which they may already be partitioned.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    expr,
    get,
    lag,
    log,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    upper,
    when,
)

from marketloom.functions.arrays import constant_array, bisect_right
from marketloom.functions.dates import explode_periods, period_start
from marketloom.functions.numbers import correlation, positive_or_null, regression_slope
from marketloom.operators.joins import skew_aware_join

TRADING_DAYS_PER_YEAR = 252
MOVING_AVERAGES = (50, 200)
_DAYS_IN_52_WEEKS = 364

# Less than half a year of weekly returns is too small a sample for reliable estimates.
MIN_WEEKS = 26


def ohlc4() -> Column:
    """Return the mean of a bar's open, high, low and close, or null if any is missing."""
    return expr("nanvl((open_price + high_price + low_price + close_price) / 4, NULL)")


def period_start_column(interval: str) -> str:
    """Return the name of the column that holds a bar's start date for ``interval``."""
    return "week_start" if interval == "1wk" else "period_start"


def build_interval_bars(daily_bars: DataFrame, interval: str = "1wk") -> DataFrame:
    """Aggregate daily bars to ``interval`` and add ``ohlc4``. ``period_start_column`` names the start date column."""
    start = (
        "week_start"
        if interval == "1wk"
        else period_start(col("bar_date"), interval).alias("period_start")
    )
    return (
        daily_bars.groupBy("ticker", start)
        .agg(*_ohlcv_aggregates())
        .withColumn("ohlc4", ohlc4())
    )


def resample(daily_bars: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Resample daily bars to each of ``intervals`` in a single pass."""
    exploded = daily_bars.select("*", explode_periods(col("bar_date"), intervals))
    return exploded.groupBy("ticker", "bar_interval", "period_start").agg(
        *_ohlcv_aggregates()
    )


def _ohlcv_aggregates() -> list[Column]:
    """Return the OHLCV aggregates for one period, using its first non-null open and last non-null close."""
    return [
        expr(
            "min_by(open_price, if(open_price IS NULL, NULL, bar_date)) AS open_price"
        ),
        expr("max(high_price) AS high_price"),
        expr("min(low_price) AS low_price"),
        expr(
            "max_by(close_price, if(close_price IS NULL, NULL, bar_date)) AS close_price"
        ),
        expr("sum(volume) AS volume"),
        expr("count(*) AS bar_count"),
    ]


def weekly_growth(weekly: DataFrame) -> DataFrame:
    """Compute ``growth``, the ratio of each week's close to the previous week's, where both are finite and positive."""
    ticker_window = Window.partitionBy("ticker").orderBy("week_start")
    close = positive_or_null(col("close_price"))
    is_consecutive = datediff("week_start", lag("week_start").over(ticker_window)) == 7
    growth = when(is_consecutive, close / lag(close).over(ticker_window))
    return weekly.select("ticker", "week_start", growth.alias("growth")).filter(
        col("growth").isNotNull()
    )


def risk_profile(daily: DataFrame) -> DataFrame:
    """Compute total return, annualised volatility and maximum drawdown from each ticker's finite, positive closes."""
    ticker_window = Window.partitionBy("ticker").orderBy("bar_date")
    close = col("close_price")
    returns = daily.filter(positive_or_null(close).isNotNull()).withColumns(
        {
            "log_return": log(close / lag(close).over(ticker_window)),
            "drawdown": 1 - close / F.max(close).over(ticker_window),
        }
    )
    return returns.groupBy("ticker").agg(
        count("*").alias("close_count"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        (max_by(close, "bar_date") / min_by(close, "bar_date") - 1).alias(
            "total_return"
        ),
        (stddev_samp("log_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
            "volatility"
        ),
        F.max("drawdown").alias("max_drawdown"),
    )


def trends(daily: DataFrame) -> DataFrame:
    """Compute 50- and 200-bar moving averages and the 52-week range and change for each finite, positive close.

    A moving average requires a full window of closes, but may span gaps. The change is measured from ``base_date``,
    the latest close that is at least 52 weeks old. There is no look-ahead: no row depends on a later one.
    """
    close = col("close_price")
    closes = daily.filter(positive_or_null(close).isNotNull())
    ticker_window = Window.partitionBy("ticker").orderBy("bar_date")
    # SQL range frames work on dates directly. ``rangeBetween`` needs a day number, an extra column to shuffle.
    range_prefix = "PARTITION BY ticker ORDER BY bar_date RANGE BETWEEN"
    year_window = f"({range_prefix} {_DAYS_IN_52_WEEKS} PRECEDING AND CURRENT ROW)"
    base_window = (
        f"({range_prefix} UNBOUNDED PRECEDING AND {_DAYS_IN_52_WEEKS} PRECEDING)"
    )
    moving_averages = [
        when(
            row_number().over(ticker_window) >= length,
            avg(close).over(ticker_window.rowsBetween(1 - length, 0)),
        )
        for length in MOVING_AVERAGES
    ]
    return closes.select(
        "ticker",
        "bar_date",
        close,
        *(
            mean.alias(f"mean_{length}")
            for mean, length in zip(moving_averages, MOVING_AVERAGES)
        ),
        expr(f"max(close_price) OVER {year_window} AS high_52w"),
        expr(f"min(close_price) OVER {year_window} AS low_52w"),
        expr(f"last(bar_date) OVER {base_window} AS base_date"),
        expr(f"close_price / last(close_price) OVER {base_window} - 1 AS change_52w"),
    )


def trading_days(benchmark: DataFrame) -> list[date]:
    """Return the sorted dates on which the benchmark's daily bars have a close."""
    return sorted(
        benchmark.filter(col("close_price").isNotNull())
        .agg(collect_set("bar_date"))
        .first()[0]
    )


def find_price_gaps(daily: DataFrame, trading_dates: Sequence[date]) -> DataFrame:
    """Find runs of consecutive ``trading_dates`` on which a ticker has no price, between its first and last prices.

    The trading calendar has at most one entry per day, so it is passed as an array literal and binary-searched rather
    than joined. The cost scales with the number of existing bars, not the number of missing days.
    """
    priced = daily.filter(col("close_price").isNotNull())
    calendar = constant_array(trading_dates, "date")
    length = len(trading_dates)

    ticker_window = Window.partitionBy("ticker").orderBy("bar_date")
    date_gaps = priced.withColumn(
        "previous", lag("bar_date").over(ticker_window)
    ).filter(datediff("bar_date", "previous") > 1)
    start, end = col("start"), col("end")
    missing_ranges = date_gaps.withColumns(
        {
            "start": bisect_right(calendar, length, col("previous")),
            "end": bisect_right(calendar, length, date_sub("bar_date", 1)),
        }
    ).filter(get(calendar, start) < col("bar_date"))
    # A price on a non-trading day does not end a gap, so merge ranges with no priced trading day between them.
    return (
        missing_ranges.withColumn(
            "days_not_skipped", end - F.sum(end - start).over(ticker_window)
        )
        .groupBy("ticker", "days_not_skipped")
        .agg(
            get(calendar, F.min(start)).alias("gap_start"),
            get(calendar, F.max(end) - 1).alias("gap_end"),
            F.sum(end - start).alias("missing_days"),
        )
        .drop("days_not_skipped")
    )


def compute_betas(growth: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute beta and correlation of each ticker's ``weekly_growth`` against each catalog entry in ``instruments``."""
    returns = growth.select("ticker", "week_start", (col("growth") - 1).alias("own"))
    benchmarks = instruments.select(
        "display_name", upper("source_code").alias("ticker")
    )
    market_returns = returns.join(benchmarks, "ticker").select(
        "display_name", "week_start", col("own").alias("market")
    )
    return (
        skew_aware_join(returns, market_returns, ["week_start"])
        .groupBy("ticker", "display_name")
        .agg(
            count("*").alias("week_count"),
            regression_slope("own", "market").alias("beta"),
            correlation("own", "market").alias("correlation"),
        )
        .filter(col("week_count") >= MIN_WEEKS)
    )


def get_latest_closes(daily: DataFrame) -> DataFrame:
    """Return each ticker's latest closing price and its date."""
    return (
        daily.filter(col("close_price").isNotNull())
        .groupBy("ticker")
        .agg(
            F.max("bar_date").alias("last_close_date"),
            max_by("close_price", "bar_date").alias("last_close"),
        )
    )
