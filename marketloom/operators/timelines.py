"""Time-series operators over the fetch history of a key.

A key's history is unbounded and can be heavily skewed toward one day, so no window spans all rows of a key or day.
Each operator first works within one-minute buckets, then across buckets using at most two rows from each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    hour,
    lag,
    lead,
    lit,
    max_by,
    minute,
    struct,
    unix_date,
    when,
)

from marketloom.operators.joins import skew_aware_join
from marketloom.runtime import materialize, get_shuffle_partitions

MINUTE_KEY = ("day", "_minute")


def with_previous_value(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each key as ``output_col``.

    ``value_col`` must be non-null, and the first of ``order_cols`` must be a timestamp.
    """
    minute_window = Window.partitionBy(*key_cols, "_minute").orderBy(*order_cols)
    previous_value = lag(value_col).over(minute_window)
    next_value = lead(value_col).over(minute_window)
    interior_minute = when(
        previous_value.isNotNull() & next_value.isNotNull(), col("_minute")
    )
    bucketed_df = df.withColumn("_minute", _epoch_minute(order_cols[0])).withColumns(
        {output_col: previous_value, "_inner": interior_minute}
    )
    # Each minute's first and last rows share the null ``_inner`` partition; interior rows stay partitioned by minute.
    boundary_window = Window.partitionBy(*key_cols, "_inner").orderBy(*order_cols)
    return bucketed_df.withColumn(
        output_col, coalesce(output_col, lag(value_col).over(boundary_window))
    ).drop("_minute", "_inner")


def repartition_by_minute(
    df: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Add the ``MINUTE_KEY`` columns derived from ``time_col``, and repartition by key and minute.

    Downstream steps that group by at least those columns, such as ``daily_periods``, then avoid a shuffle. The
    partition count is explicit to prevent coalescing, because the row count may still grow downstream.
    """
    return _with_minute_key(df, time_col).repartition(
        get_shuffle_partitions(df), *key_cols, *MINUTE_KEY
    )


def daily_periods(
    readings_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse consecutive readings with equal ``value_cols`` into runs within each minute of each ``day``.

    Expects at most one reading per key and timestamp. Each day's output depends only on that day's readings. Use
    ``merge_daily_periods`` to combine the runs into complete validity periods.
    """
    initial_runs_df = _with_minute_key(readings_df, time_col).select(
        *key_cols,
        struct(*value_cols).alias("_value"),
        col(time_col).alias("valid_from"),
        lit(None).cast(readings_df.schema[time_col].dataType).alias("valid_to"),
        lit(1).alias("reading_count"),
        *MINUTE_KEY,
    )
    return _merge_adjacent_runs(initial_runs_df, [*key_cols, *MINUTE_KEY])


def merge_daily_periods(daily_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per run of equal values, with its ``valid_from``, ``valid_to`` and ``reading_count``.

    ``valid_to`` is the start of the next run, or null for the last run.
    """
    # Only the first and last run of a minute can extend into another minute.
    is_interior = (col("_run") > 1) & col("valid_to").isNotNull()
    periods_df = _merge_adjacent_runs(
        daily_df.withColumn("_inner", when(is_interior, col("_minute"))),
        [*key_cols, "_inner"],
    )
    return periods_df.select(
        *key_cols, "valid_from", "valid_to", "_value.*", "reading_count"
    )


def _epoch_minute(time_col: str) -> Column:
    """Return a timestamp's minutes since the epoch, from its date and time fields without time zone conversion."""
    return (
        unix_date(col(time_col).cast("date")).cast("long") * 24 + hour(time_col)
    ) * 60 + minute(time_col)


def _with_minute_key(df: DataFrame, time_col: str) -> DataFrame:
    """Add the ``MINUTE_KEY`` columns if missing. Recomputing them would make Spark lose track of the partitioning."""
    if "_minute" in df.columns:
        return df
    return df.withColumns(
        {"day": col(time_col).cast("date"), "_minute": _epoch_minute(time_col)}
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Merge each open-ended run with the next if their values match; otherwise close it at the next run's start."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    is_continuation = (
        lag("_value").over(window).eqNullSafe(col("_value"))
        & lag("valid_to").over(window).isNull()
    )
    return (
        runs_df.withColumns(
            {
                "_starts": ~is_continuation,
                "_until": coalesce("valid_to", lead("valid_from").over(window)),
            }
        )
        .withColumn("_run", count_if("_starts").over(window))
        .groupBy(*partition_cols, "_run", "_value")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("_until", "valid_from").alias("valid_to"),
            F.sum("reading_count").alias("reading_count"),
        )
    )


def as_of_join(
    df: DataFrame, join_key: Column, time_col: str, facts_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the latest fact for each row's ``join_key`` at or before its ``time_col``, as the struct ``output_col``.

    The columns of ``facts_df`` must be in this order: key, timestamp, any tie-breakers, values. Both sides are
    first reduced to one row per key and timestamp. Scans ``df`` twice.
    """
    fact_key_col, fact_time_col, *value_cols = facts_df.columns
    join_cols = ["_key", "_time"]
    left_df = df.withColumns({"_key": join_key, "_time": col(time_col)})
    right_df = facts_df.select(
        fact_key_col, fact_time_col, struct(fact_time_col, *value_cols)
    ).toDF(*join_cols, "_fact")
    timeline_df = materialize(
        right_df.unionByName(left_df.select(*join_cols), allowMissingColumns=True)
        .groupBy(*join_cols)
        .agg(F.max("_fact").alias("_fact"))
        .withColumn("_minute", _epoch_minute("_time"))
    )
    prior_minutes_window = (
        Window.partitionBy("_key")
        .orderBy("_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_facts_df = timeline_df.groupBy("_key", "_minute").agg(
        F.max(F.max("_fact")).over(prior_minutes_window).alias("_before")
    )
    latest_in_minute = F.max("_fact").over(
        Window.partitionBy("_key", "_minute").orderBy("_time")
    )
    filled_df = timeline_df.join(prior_facts_df, ["_key", "_minute"]).select(
        *join_cols, coalesce(latest_in_minute, "_before").alias(output_col)
    )
    return skew_aware_join(left_df, filled_df, join_cols, "left").drop(*join_cols)
