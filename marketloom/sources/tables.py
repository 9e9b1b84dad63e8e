"""Schemas and readers for the fourteen input tables.

Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``. Timestamps are timezone-naive UTC. Tables
with ``fetched_at`` are append-only: a redelivered record keeps its ID, while a refetch gets a new one. The *latest*
record is the one with the greatest ``fetched_at``, with ties broken by the highest ID.
"""

from pyspark.sql import DataFrame, SparkSession

from marketloom import files
from marketloom.operators.records import require_columns

_FUNDAMENTAL_FIELDS = {
    **dict.fromkeys(("sector", "sector_key", "industry", "country"), "string"),
    **dict.fromkeys(
        (
            "market_cap",
            "roa",
            "roe",
            "p_fcf",
            "debt_eq",
            "eps_past_5y",
            "insider_trans",
        ),
        "double",
    ),
    **dict.fromkeys(
        ("enterprise_value", "ebit", "working_capital", "net_tangible_assets"), "double"
    ),
    **dict.fromkeys(
        ("trailing_eps", "book_value", "earnings_growth", "current_price"), "double"
    ),
}

SCHEMAS = {
    "companies": {
        "company_id": "bigint",
        "ticker": "string",
        "company_name": "string",
        **_FUNDAMENTAL_FIELDS,
    },
    "company_history": {
        "snapshot_id": "bigint",
        "ticker": "string",
        "snapshot_date": "date",
        "fetched_at": "timestamp_ntz",
        **_FUNDAMENTAL_FIELDS,
    },
    "screen_requests": {
        "screen_id": "bigint",
        "requested_at": "timestamp_ntz",
        "url": "string",
        "filters": "string",
        "sort_order": "string",
        "row_limit": "int",
    },
    "screener_pages": {
        "page_id": "bigint",
        "screen_id": "bigint",
        "view_code": "int",
        "page_offset": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "view_rows": {
        "row_id": "bigint",
        "view_code": "int",
        "cells": "array<struct<header:string,cell:string>>",
    },
    "summary_pages": {
        "fetch_id": "bigint",
        "ticker": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "info_payloads": {
        "payload_id": "bigint",
        "ticker": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "statement_lines": {
        "line_id": "bigint",
        "ticker": "string",
        "statement_kind": "string",
        "period_end": "date",
        "line_item": "string",
        "amount": "double",
        "fetched_at": "timestamp_ntz",
    },
    "price_bars": {
        "bar_id": "bigint",
        "ticker": "string",
        "bar_date": "date",
        **dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price"), "double"
        ),
        "volume": "bigint",
        "fetched_at": "timestamp_ntz",
    },
    "macro_payloads": {
        "response_id": "bigint",
        "series_id": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "macro_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "series_list": "array<struct<display_name:string,series_id:string>>",
        "look_back_years": "int",
        "latest_only": "boolean",
    },
    "series_catalog": {
        "display_name": "string",
        "source_kind": "string",
        "source_code": "string",
        "is_default": "boolean",
    },
}
SCHEMAS["custom_screens"] = SCHEMAS["screen_requests"]
SCHEMAS["statement_details"] = SCHEMAS["statement_lines"]

# Above roughly this many bytes on disk per core, Spark's input splits already keep all cores busy.
_BYTES_PER_CORE = 8 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared types.

    Declared columns missing from the files are omitted rather than read as nulls, so a job that needs one fails with
    an error naming the column.
    """
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no input table at {path}")
    df = spark.read.parquet(path)
    declared_dtypes = [
        (column, dtype)
        for column, dtype in SCHEMAS[name].items()
        if column in df.columns
    ]
    # Each read lists all of the table's files, so only read again if the stored schema differs from the declared one.
    if df.dtypes == declared_dtypes:
        return df
    return spark.read.schema(", ".join(map(" ".join, declared_dtypes))).parquet(path)


def read_whole_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising an error if any declared column is missing."""
    return require_columns(
        read_table(spark, data_dir, name), SCHEMAS[name], f"the table {name}"
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, for processing that is expensive relative to the input size.

    Larger tables keep their input partitioning, regardless of how few files they have.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    scan = df._jdf.queryExecution().analyzed().collectLeaves().head()
    return (
        df.repartition(cores)
        if int(scan.stats().sizeInBytes()) < cores * _BYTES_PER_CORE
        else df
    )


def read_bodies(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of pages or payloads, repartitioning it if it is small.

    Bodies compress so well that a few tasks would otherwise do all the parsing.
    """
    return repartition_if_small(read_whole_table(spark, data_dir, name))
