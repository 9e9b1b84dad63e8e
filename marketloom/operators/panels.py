"""Alignment of economic series and market instruments to common calendar periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, inline, max_by, struct, when

from marketloom.functions.dates import explode_periods
from marketloom.operators.bars import ohlc4, resample
from marketloom.runtime import materialize

_PERIOD = ["bar_interval", "period_start"]


def align_periods(
    series_df: DataFrame,
    observations_df: DataFrame,
    instruments_df: DataFrame,
    daily_bars_df: DataFrame,
    intervals: Sequence[str],
) -> DataFrame:
    """Build a dense panel with one row per interval, period and entry (a series or an instrument).

    The panel covers every period in which any entry has a reading, and includes entries without data. ``series_df``
    joins to the current ``observations_df`` on ``series_id``, and ``instruments_df`` to ``daily_bars_df`` on
    ``ticker``. ``reading_count`` counts an entry's dates in the period, with or without a value. ``period_value`` is a
    series' last non-null value in the period, or the OHLC4 average of an instrument's bar.
    """
    last_value = max_by(
        "obs_value", when(col("obs_value").isNotNull(), col("obs_date"))
    )
    by_period = observations_df.select(
        "*", explode_periods(col("obs_date"), intervals)
    ).groupBy("series_id", *_PERIOD)
    series_values_df = by_period.agg(
        count("*").alias("reading_count"), last_value.alias("period_value")
    ).join(series_df, "series_id")
    bars_df = (
        resample(daily_bars_df, intervals)
        .join(instruments_df, "ticker")
        .select(*_PERIOD, "display_name", "bar_count", ohlc4())
    )
    values_df = materialize(
        series_values_df.select(
            *_PERIOD, "display_name", "reading_count", "period_value"
        ).union(bars_df)
    )

    # Small enough to collect into an array: the number of periods is bounded by the calendar.
    periods = values_df.agg(collect_set(struct(*_PERIOD))).scalar()
    entries_df = series_df.select("display_name", "source_kind").union(
        instruments_df.select("display_name", "source_kind")
    )
    grid_df = entries_df.withColumn("axis", periods).select(
        *entries_df.columns, inline("axis")
    )
    return grid_df.join(values_df, [*_PERIOD, "display_name"], "left").fillna(
        {"reading_count": 0}
    )
