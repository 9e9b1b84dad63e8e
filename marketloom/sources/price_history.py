"""Read price bars by ticker and date range, from either the raw downloads or the loaded bar table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from marketloom.functions.conditions import is_in
from marketloom.functions.dates import in_range, period_start
from marketloom.operators.joins import Facts
from marketloom.operators.pruning import KeySet
from marketloom.operators.records import filter_by_tickers, normalize_tickers
from marketloom.runtime import MAX_BROADCAST_BYTES, get_limit
from marketloom.sinks.layout import BarTable
from marketloom.sources.price_bars import (
    BAR_KEY_COLUMNS,
    BAR_VERSION_COLUMNS,
    current_bars,
    get_latest_bars_by_week,
    explode_weekly_bars,
)
from marketloom.sources.tables import read_whole_table


@dataclass(frozen=True)
class PriceHistory:
    """Selected bars, held as ``versions`` that may supersede each other, a deduplicated ``base``, or both."""

    versions: DataFrame | None
    base: DataFrame | None = None

    def daily(self) -> DataFrame:
        """Return the same result as ``current_bars``, shuffling only the base rows that ``versions`` may supersede."""
        if self.base is None:
            return current_bars(self.versions)
        if self.versions is None:
            return self.base.drop(*BAR_VERSION_COLUMNS)
        changed_keys = Facts.store(
            self.versions.select(*BAR_KEY_COLUMNS), F.min(unix_date("bar_date"))
        )
        is_recent = col("bar_date") >= date_from_unix_date(
            lit(changed_keys.measures[0])
        )
        unaffected_bars = self.base.filter(~is_recent)
        affected_bars = self.base.filter(is_recent)
        if changed_keys.size <= get_limit(self.base, MAX_BROADCAST_BYTES):
            unaffected_bars = changed_keys.join(self.base, BAR_KEY_COLUMNS, "left_anti")
            affected_bars = changed_keys.join(
                affected_bars, BAR_KEY_COLUMNS, "left_semi"
            )
        return unaffected_bars.drop(*BAR_VERSION_COLUMNS).union(
            current_bars(affected_bars.union(self.versions))
        )

    def days(self) -> DataFrame:
        """Return the daily bars with ``week_start`` for resampling. Weekly bars then need only one shuffle in total."""
        if self.base is None:
            return explode_weekly_bars(get_latest_bars_by_week(self.versions))
        return self.daily().withColumn(
            "week_start", period_start(col("bar_date"), "1wk")
        )


def read_prices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    symbols: str | Sequence[str] | KeySet | None = None,
    span: tuple[Column | None, Column | None] = (None, None),
) -> PriceHistory:
    """Read the bars for ``symbols`` (default: all tickers) in the inclusive, optionally open-ended date range ``span``.

    Reads ``daily_bars`` in ``store_dir`` if given, and the input table ``price_bars`` otherwise. Both filters are
    pushed down to the scan, but only the stored table is laid out for effective data skipping.
    """
    if not store_dir:
        bars = read_whole_table(spark, data_dir, "price_bars").filter(
            in_range(col("bar_date"), *span)
        )
        return PriceHistory(
            symbols.select_tickers(bars)
            if isinstance(symbols, KeySet)
            else filter_by_tickers(bars, symbols)
        )

    def union_and_filter(*commits: DataFrame) -> DataFrame:
        bars = reduce(DataFrame.union, commits).drop("ohlc4")
        if isinstance(symbols, KeySet):
            return symbols.select(bars)
        return (
            bars
            if symbols is None
            else bars.filter(is_in("ticker", normalize_tickers(symbols)))
        )

    # Commits are compacted by size, so the oldest is usually by far the largest.
    base_commit, *later_commits = BarTable(spark, store_dir).commits_between(*span)
    return PriceHistory(
        union_and_filter(*later_commits) if later_commits else None,
        union_and_filter(base_commit),
    )
