"""Registry of the tables maintained by batch and streaming loads, and a factory for opening any output table."""

from pyspark.sql import SparkSession

from marketloom.operators.snapshots import SNAPSHOT_VERSION
from marketloom.sinks.layout import BarTable, SortedTable
from marketloom.sinks.tables import KeyedTable, PeriodTable, StoredTable, SummaryTable
from marketloom.sources.info_payloads import PAYLOAD_VERSION
from marketloom.sources.macro_payloads import (
    OBSERVATION_KEY_COLUMNS,
    OBSERVATION_VERSION_COLUMNS,
)
from marketloom.sources.screener_pages import PAGE_KEY_COLUMNS, PAGE_VERSION_COLUMNS
from marketloom.sources.statement_lines import ITEM_KEY_COLUMNS, LINE_VERSION_COLUMNS
from marketloom.sources.summary_pages import FETCH_VERSION_COLUMNS

# Tables that keep the latest row per key, as (key columns, version columns).
KEYED_TABLES = {
    "macro_observations": (OBSERVATION_KEY_COLUMNS, OBSERVATION_VERSION_COLUMNS),
    "statement_items": (ITEM_KEY_COLUMNS, LINE_VERSION_COLUMNS),
    "statement_detail_items": (ITEM_KEY_COLUMNS, LINE_VERSION_COLUMNS),
    "current_profiles": (("ticker",), PAYLOAD_VERSION),
    "current_statistics": (("ticker",), PAYLOAD_VERSION),
    "current_metrics": (("ticker",), FETCH_VERSION_COLUMNS),
    "current_fundamentals": (("ticker",), ("snapshot_date", *SNAPSHOT_VERSION)),
    "price_bars_quarantine": (("bar_id",), ("fetched_at",)),
    "statement_lines_quarantine": (("line_id",), ("fetched_at",)),
    "statement_details_quarantine": (("line_id",), ("fetched_at",)),
    "info_payloads_quarantine": (("payload_id",), ("fetched_at",)),
    "macro_payloads_quarantine": (("response_id", "entry_no"), ("fetched_at",)),
    "summary_pages_quarantine": (("fetch_id",), ("fetched_at",)),
}

# Keyed tables that are also sorted, because batches look up rows by their first key column.
SORTED_TABLES = {
    "screener_page_records": (PAGE_KEY_COLUMNS, PAGE_VERSION_COLUMNS),
    "summary_readings": (("fetch_day", "ticker", "fetch_id"), ("fetched_at",)),
    "summary_fetches": (("hour_start", "fetch_id"), ("fetched_at",)),
}

# Derived tables with one row per key.
SUMMARY_TABLES = {
    "weekly_bars": ("ticker", "week_start"),
    "block_rate": ("hour_start",),
    "latest_values": ("series_id",),
    "screen_completion": ("screen_id",),
}

# Validity period tables, as (columns grouping the rows that are rebuilt together, keys whose values are tracked).
PERIOD_TABLES = {"summary_metric_history": (("ticker", "day"), ("ticker", "metric"))}


def open_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    """Open the Parquet table ``name`` in an output directory, using the same table class as the job that writes it."""
    if name in KEYED_TABLES:
        return KeyedTable(spark, folder, name, *KEYED_TABLES[name])
    if name in SORTED_TABLES:
        return SortedTable(spark, folder, name, *SORTED_TABLES[name])
    if name == "daily_bars":
        return BarTable(spark, folder, name)
    if name in SUMMARY_TABLES:
        return SummaryTable(spark, folder, name, SUMMARY_TABLES[name])
    if name in PERIOD_TABLES:
        return PeriodTable(spark, folder, name, *PERIOD_TABLES[name])
    return StoredTable(spark, folder, name)
