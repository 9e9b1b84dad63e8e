"""Clean and deduplicate daily price bars from downloads that may overlap and contain corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from marketloom.functions.dates import period_start
from marketloom.operators.records import get_latest_records, upper_tickers

BAR_KEY_COLUMNS = ("ticker", "bar_date")
BAR_VERSION_COLUMNS = ("fetched_at", "bar_id")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def clean_bars(bars: DataFrame) -> DataFrame:
    """Drop bars without a date, uppercase tickers and replace NaN with null. Implausible prices are left unchanged."""
    price_exprs = (f"nanvl({column}, NULL) AS {column}" for column in PRICE_COLUMNS)
    return (
        upper_tickers(bars)
        .filter("bar_date IS NOT NULL")
        .selectExpr(*BAR_KEY_COLUMNS, *price_exprs, "volume", *BAR_VERSION_COLUMNS)
    )


def current_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each ticker and date, without merging fields across versions.

    The result has at most one row per ticker and day regardless of download count, so windows by ticker are safe.
    """
    return get_latest_records(
        clean_bars(bars), BAR_KEY_COLUMNS, BAR_VERSION_COLUMNS
    ).drop(*BAR_VERSION_COLUMNS)


def get_latest_bars_by_week(bars: DataFrame) -> DataFrame:
    """Group the latest bars by ticker and ``week_start``; ``days`` holds a bar or null for each day of the week.

    This is a single aggregation with a fixed-size buffer, so it supports partial aggregation before the shuffle,
    needs no further shuffle for weekly resampling, and can also be used as streaming state.
    """
    bar_struct = f"struct({', '.join([*BAR_VERSION_COLUMNS, 'bar_date', *PRICE_COLUMNS, 'volume'])})"
    day_exprs = ", ".join(
        f"max({bar_struct}) FILTER (WHERE weekday = {day})" for day in range(7)
    )
    week_start = period_start(col("bar_date"), "1wk").alias("week_start")
    bars_with_weekday = clean_bars(bars).selectExpr("*", "weekday(bar_date) AS weekday")
    return bars_with_weekday.groupBy("ticker", week_start).agg(
        expr(f"array({day_exprs}) AS days")
    )


def explode_weekly_bars(weeks: DataFrame) -> DataFrame:
    """Explode the output of ``get_latest_bars_by_week`` into one row per daily bar, with its ``week_start``."""
    return weeks.selectExpr("ticker", "week_start", "inline(days)").filter(
        "bar_date IS NOT NULL"
    )


def get_rejected_bars(bars: DataFrame) -> DataFrame:
    """Return the bars that ``clean_bars`` drops, with the rejection ``reason``."""
    return bars.filter(col("bar_date").isNull()).withColumn("reason", lit("no_date"))
