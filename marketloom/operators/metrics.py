"""Typed views of summary pages, whose raw values are stored in the ``metrics`` map column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline_outer,
    lag,
    lit,
    percentile_approx,
    posexplode_outer,
    struct,
    transform_values,
    translate,
    trunc,
    when,
    xxhash64,
)

from marketloom.functions.arrays import bind_once
from marketloom.functions.text import WHITESPACE
from marketloom.operators.records import get_latest_records
from marketloom.operators.timelines import (
    MINUTE_KEY,
    daily_periods,
    repartition_by_minute,
)
from marketloom.runtime import materialize

VALUE_COLUMNS = ("kind", "num_value", "text_value")

# Matches amounts such as -$1,234.50 or 12%. Requires a digit, and no whitespace between the minus sign and the digits.
_AMOUNT_PATTERN = (
    r"\A(?:-\$?|\$?\p{IsWhite_Space}*+)(?=[,.]*+[0-9])[0-9,]++(?:\.[0-9]++)?%?\z"
)

# HyperLogLog sketches with 2^14 registers have a standard error below one percent.
_SKETCH_BITS = 14


def _infer_kind(raw: Column) -> Column:
    """Classify a raw value as ``missing``, an ``int`` or ``float`` amount, or ``text`` such as ``8/10`` or ``1.2B``."""
    numeric_kind = when(raw.contains("."), "float").otherwise("int")
    return (
        when(raw.isin("", "-"), "missing")
        .when(raw.rlike(_AMOUNT_PATTERN), numeric_kind)
        .when(raw.isNotNull(), "text")
    )


def _parse_number(raw: Column, kind: Column) -> Column:
    """Parse an amount as an unscaled double. Return null for other kinds."""
    return when(
        kind.isin("int", "float"),
        translate(raw, "$,%" + WHITESPACE, "").try_cast("double"),
    )


def _value_columns(raw: Column, kind: Column) -> list[Column]:
    return [
        _parse_number(raw, kind).alias("num_value"),
        when(kind == "text", raw).alias("text_value"),
    ]


def typed_metrics() -> Column:
    """Return the ``metrics`` map with each raw value parsed into a struct of the ``VALUE_COLUMNS``."""
    return transform_values(
        "metrics",
        lambda _, raw: bind_once(
            _infer_kind(raw),
            lambda kind: struct(kind.alias("kind"), *_value_columns(raw, kind)),
        ),
    )


def numeric_metric_columns(metric_names: Sequence[str]) -> list[Column]:
    """Return a numeric column for each named metric, null where the metric is absent, missing or text."""
    raw_values = {name: col("metrics")[name] for name in metric_names}
    return [
        _parse_number(raw, _infer_kind(raw)).alias(name)
        for name, raw in raw_values.items()
    ]


def _explode_typed_metrics(pages_df: DataFrame) -> DataFrame:
    """Return one row per page and metric. A page without metrics gets one row with a null ``metric``."""
    return (
        pages_df.select(
            "*", posexplode_outer("metrics").alias("metric_no", "metric", "raw")
        )
        .withColumn("kind", _infer_kind(col("raw")))
        .select("*", *_value_columns(col("raw"), col("kind")))
        .drop("metrics", "raw")
    )


def metric_rows(pages_df: DataFrame) -> DataFrame:
    """Return one row per page and metric, with the ``VALUE_COLUMNS``."""
    return _explode_typed_metrics(pages_df).filter(col("metric").isNotNull())


def summary_rows(pages_df: DataFrame) -> DataFrame:
    """Return one row per page and metric. A blocked or empty page gets one placeholder row whose metric is ''."""
    placeholder_kind = when(col("detail").isNotNull(), "blocked").otherwise("empty")
    return _explode_typed_metrics(pages_df).select(
        "fetch_id",
        "ticker",
        coalesce("metric", lit("")).alias("metric"),
        coalesce("kind", placeholder_kind).alias("kind"),
        "num_value",
        coalesce("text_value", "detail").alias("text_value"),
    )


def daily_metric_periods(pages_df: DataFrame) -> DataFrame:
    """Compute how long each ticker's metrics held each value per day. A page that omits a metric doesn't affect it."""
    # Repartition before exploding to avoid shuffling the ticker and timestamp with every metric.
    repartitioned_df = repartition_by_minute(pages_df, ["ticker"], "fetched_at")
    readings_df = get_latest_records(
        metric_rows(repartitioned_df),
        ["ticker", "metric", *MINUTE_KEY, "fetched_at"],
        ["fetch_id"],
    )
    return daily_periods(readings_df, ["ticker", "metric"], "fetched_at", VALUE_COLUMNS)


def monthly_metric_coverage(pages_df: DataFrame) -> DataFrame:
    """Compute the share of each month's pages that contain each known metric, flagging drops of more than half."""
    monthly_counts_df = materialize(
        metric_rows(pages_df.withColumn("month_start", trunc("fetched_at", "month")))
        .groupBy("month_start", "metric")
        .agg(
            count("*").alias("present_count"),
            count_if(col("kind").isin("int", "float")).alias("numeric_count"),
            count_if(col("metric_no") == 0).alias("pages_begun"),
        )
    )
    # Small enough to collect into an array: one entry per calendar month.
    months_df = monthly_counts_df.groupBy("month_start").agg(
        F.sum("pages_begun").alias("page_count")
    )
    month_list = months_df.agg(
        collect_list(struct("month_start", "page_count"))
    ).scalar()
    grid_df = (
        monthly_counts_df.select("metric")
        .distinct()
        .withColumn("months", month_list)
        .select("metric", inline_outer("months"))
    )

    coverage_df = grid_df.join(
        monthly_counts_df, ["month_start", "metric"], "left"
    ).fillna(0, ["present_count", "numeric_count"])
    share = col("present_count") / col("page_count")
    previous_share = lag(share).over(
        Window.partitionBy("metric").orderBy("month_start")
    )
    return coverage_df.select(
        "month_start",
        "metric",
        "page_count",
        "present_count",
        "numeric_count",
        share.alias("present_share"),
        coalesce(share < previous_share / 2, lit(False)).alias("has_dropped"),
    )


def sketch_metrics(pages_df: DataFrame) -> DataFrame:
    """Per metric, count pages exactly and estimate distinct tickers, distinct numbers and the median in fixed memory."""

    def approx_distinct(column: Column) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _SKETCH_BITS)
        )

    return (
        metric_rows(pages_df)
        .groupBy("metric")
        .agg(
            count("*").alias("page_count"),
            count("num_value").alias("numeric_count"),
            approx_distinct(col("ticker")).alias("ticker_count"),
            approx_distinct(col("num_value")).alias("distinct_numbers"),
            percentile_approx("num_value", 0.5, 1000).alias("median_value"),
        )
    )
