"""Normalize and deduplicate financial statement lines, which hold one amount per fetch, statement, period and label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from marketloom.functions.numbers import finite_or_null, nan_to_null
from marketloom.functions.text import snake_case
from marketloom.operators.records import get_latest_records

ITEM_KEY_COLUMNS = ("ticker", "statement_kind", "period_end", "item_key")
LINE_VERSION_COLUMNS = ("fetched_at", "line_id")


def _has_period_and_label() -> Column:
    return (
        col("period_end").isNotNull()
        & col("line_item").isNotNull()
        & (col("line_item") != "")
    )


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that have a period and a label, and normalize the label to a snake_case ``item_key``."""
    valid_lines = lines.filter(_has_period_and_label()).withColumn(
        "item_key", snake_case(col("line_item"))
    )
    return valid_lines.select(
        *ITEM_KEY_COLUMNS, nan_to_null("amount").alias("amount"), *LINE_VERSION_COLUMNS
    )


def get_latest_items(lines: DataFrame) -> DataFrame:
    """Return the latest reported amount for each item, even if it is null."""
    return get_latest_records(
        normalize_lines(lines), ITEM_KEY_COLUMNS, LINE_VERSION_COLUMNS
    ).select(*ITEM_KEY_COLUMNS, "amount")


def merge_statement_items(lines: DataFrame, details: DataFrame) -> DataFrame:
    """Merge the latest items of both tables, treating infinite amounts as null. ``details`` is only a fallback."""
    is_detail = col("is_detail")
    version = struct(*LINE_VERSION_COLUMNS)
    combined = normalize_lines(lines).withColumn("is_detail", lit(False))
    combined = combined.union(
        normalize_lines(details).withColumn("is_detail", lit(True))
    )
    amounts = (
        finite_or_null(max_by("amount", when(source_filter, version)))
        for source_filter in (~is_detail, is_detail)
    )
    return combined.groupBy(*ITEM_KEY_COLUMNS).agg(coalesce(*amounts).alias("amount"))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``normalize_lines`` drops, with the rejection ``reason``."""
    reason = when(col("period_end").isNull(), "no_period").otherwise("no_label")
    return lines.filter(~_has_period_and_label()).withColumn("reason", reason)
