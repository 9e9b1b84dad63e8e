"""Test that wide tables are written with one column per line item or field, regardless of column count."""

from datetime import date, datetime

import pyarrow.parquet as pq

from marketloom.plans import market_export, statements
from tests.support.tables import write_table

NUM_COLUMNS = 5_010


def test_writes_one_column_per_line_item(spark, tmp_path):
    base_line = {
        "statement_kind": "income",
        "period_end": date(2023, 12, 31),
        "fetched_at": datetime(2024, 1, 1),
    }
    lines = [
        dict(base_line, line_id=n, ticker="AB"[n % 2], line_item=f"item {n}", amount=n)
        for n in range(NUM_COLUMNS)
    ]
    statements.income_statement_table(
        spark, write_table(tmp_path, "statement_lines", lines), str(tmp_path)
    )
    row_a, row_b = (
        pq.read_table(tmp_path / "income_table").sort_by("ticker").to_pylist()
    )
    actual = [(row_a[f"item_{n}"], row_b[f"item_{n}"]) for n in range(NUM_COLUMNS)]
    assert actual == [(None, n) if n % 2 else (n, None) for n in range(NUM_COLUMNS)]


def test_writes_one_column_per_exported_field(spark, tmp_path):
    cells = [
        {"header": f"F{n}", "cell": f"{n}%" if n % 10 == 0 else "text"}
        for n in range(NUM_COLUMNS)
    ]
    row = {
        "row_id": 1,
        "view_code": 111,
        "cells": [{"header": "Ticker", "cell": "A"}, *cells],
    }
    market_export.coerce_numeric_majority(
        spark, write_table(tmp_path, "view_rows", [row]), str(tmp_path)
    )
    (actual,) = pq.read_table(tmp_path / "market_typed_by_majority").to_pylist()
    assert [actual[f"f{n}"] for n in range(NUM_COLUMNS)] == [
        n if n % 10 == 0 else "text" for n in range(NUM_COLUMNS)
    ]
