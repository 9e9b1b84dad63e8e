"""Upsert a batch of source records into the current tables of an output directory and quarantine its rejects.

Every merge keeps the latest row per key, so late, partial and replayed batches are all safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, size

from marketloom.operators.bars import ohlc4
from marketloom.operators.metrics import typed_metrics
from marketloom.runtime import cached
from marketloom.sinks.stores import open_table
from marketloom.sources import (
    info_payloads,
    macro_payloads,
    price_bars,
    statement_lines,
    summary_pages,
)


def merge_bars(bars: DataFrame, folder: str) -> None:
    """Upsert into ``daily_bars``. Bars without a date are quarantined."""
    _merge(price_bars.get_rejected_bars(bars), folder, "price_bars_quarantine")
    _merge(
        price_bars.clean_bars(bars).withColumn("ohlc4", ohlc4()), folder, "daily_bars"
    )


def merge_lines(lines: DataFrame, folder: str) -> None:
    """Upsert into ``statement_items``. Lines without a period or a label are quarantined."""
    _merge(
        statement_lines.get_rejected_lines(lines), folder, "statement_lines_quarantine"
    )
    _merge(statement_lines.normalize_lines(lines), folder, "statement_items")


def merge_details(lines: DataFrame, folder: str) -> None:
    """Upsert into ``statement_detail_items``, like ``merge_lines``. The two sources have independent line IDs."""
    _merge(
        statement_lines.get_rejected_lines(lines),
        folder,
        "statement_details_quarantine",
    )
    _merge(statement_lines.normalize_lines(lines), folder, "statement_detail_items")


def merge_observations(payloads: DataFrame, folder: str) -> None:
    """Upsert into ``macro_observations``. Malformed payloads and entries without a valid date are quarantined."""
    parsed_df = macro_payloads.parse_payloads(payloads)
    with cached(parsed_df):
        _merge(
            macro_payloads.get_rejected_entries(parsed_df),
            folder,
            "macro_payloads_quarantine",
        )
        _merge(
            macro_payloads.extract_observations(parsed_df), folder, "macro_observations"
        )


def merge_info(payloads: DataFrame, folder: str) -> None:
    """Upsert into ``current_profiles`` and ``current_statistics``. Payloads that aren't JSON objects are quarantined."""
    malformed_df = info_payloads.unreadable_payloads(payloads).withColumn(
        "reason", lit("unreadable")
    )
    _merge(malformed_df, folder, "info_payloads_quarantine")
    info_df = info_payloads.current_info(payloads, *info_payloads.PAYLOAD_VERSION)
    with cached(info_df):
        _merge(info_payloads.profiles(info_df), folder, "current_profiles")
        _merge(
            info_df.withColumn("statistics", info_payloads.statistics_map()).drop(
                "info"
            ),
            folder,
            "current_statistics",
        )


def merge_summaries(pages: DataFrame, folder: str) -> None:
    """Upsert into ``current_metrics``. Blocked pages and pages without any metrics are quarantined."""
    parsed_df = summary_pages.with_metrics(summary_pages.parse_pages(pages))
    has_metrics = size("metrics") > 0
    reason = coalesce("reason", lit("no_metrics"))
    with cached(parsed_df):
        rejected_df = (
            parsed_df.filter(~has_metrics).withColumn("reason", reason).drop("metrics")
        )
        _merge(rejected_df, folder, "summary_pages_quarantine")
        valid_df = (
            parsed_df.filter(has_metrics)
            .withColumn("metrics", typed_metrics())
            .drop("reason", "detail")
        )
        _merge(valid_df, folder, "current_metrics")


def _merge(df: DataFrame, folder: str, table_name: str) -> None:
    open_table(df.sparkSession, folder, table_name).merge(df)
