"""Tests that price jobs return the same rows from stored bars as from raw downloads, and prune their scans."""

from contextlib import nullcontext
from datetime import date, datetime
from itertools import product

import pyarrow.parquet as pq
import pytest

from marketloom.jobs import JOBS
from marketloom.sinks import layout
from marketloom.sinks.layout import BarTable
from marketloom.sinks.merges import merge_bars
from marketloom.sinks.tables import StoredTable
from marketloom.sources import price_history
from marketloom.sources.price_bars import current_bars
from tests.support.compare import assert_same_rows
from tests.support.runs import as_if_large, collect_and_count_reads, get_physical_plan
from tests.support.tables import read_input_rows, write_table


@pytest.fixture(scope="module")
def store_dir(spark, awkward_dir, tmp_path_factory):
    """Upsert the edge-case bars in two batches with overlapping keys and return the store directory."""
    root_dir = tmp_path_factory.mktemp("store")
    for i in (0, 1):
        batch_dir = write_table(
            root_dir / str(i),
            "price_bars",
            read_input_rows(awkward_dir, "price_bars")[i::2],
        )
        JOBS["daily_bars_upsert"](spark, batch_dir, str(root_dir))
    return str(root_dir)


def test_symbol_and_period_query_prunes_row_groups_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROW_GROUP_BYTES", 64 * 2**10)
    downloads_df = spark.range(500 * 730).selectExpr(
        *(
            "id AS bar_id",
            "concat('t', id % 500) AS ticker",
            "date_add(DATE '2023-01-01', int(id / 500)) AS bar_date",
        ),
        *(f"double(id) AS {price}_price" for price in ("open", "high", "low", "close")),
        *("id AS volume", "TIMESTAMP_NTZ '2025-01-01' AS fetched_at"),
    )
    merge_bars(downloads_df, str(tmp_path))
    footers = [
        pq.read_metadata(file)
        for file in tmp_path.glob("daily_bars/*/quarter=*/*.parquet")
    ]
    row_group_sizes = [
        footer.row_group(n).num_rows
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert len(row_group_sizes) > 100

    def query_symbol(symbol):
        bars_df = JOBS["price_history_daily"](
            spark, "nowhere", [symbol], "1mo", date(2024, 6, 15), str(tmp_path)
        )
        assert "Exchange" not in get_physical_plan(bars_df)
        return collect_and_count_reads(bars_df)

    bars, files_read, rows_read = query_symbol("t123")
    assert len(bars) == 32 and files_read <= 2 and rows_read <= 2 * max(row_group_sizes)
    assert query_symbol("t123x")[::2] == ([], 0)


@pytest.mark.parametrize(
    ("limits", "shuffled"), [(nullcontext, 2 + 3), (as_if_large, 2 * 3 + 3)]
)
def test_only_bars_overlapping_later_loads_are_deduplicated(
    spark, tmp_path, monkeypatch, limits, shuffled
):
    def upsert_bars(fetch_day, keys):
        fetch = {"volume": fetch_day, "fetched_at": datetime(2024, 6, fetch_day)}
        bars = [
            fetch | {"bar_id": n, "ticker": t, "bar_date": date(2024, 5, day)}
            for n, (t, day) in enumerate(keys)
        ]
        JOBS["daily_bars_upsert"](
            spark,
            write_table(tmp_path / str(fetch_day), "price_bars", bars),
            str(tmp_path),
        )

    upsert_bars(5, product("AB", range(1, 11)))
    upsert_bars(6, [("A", 10), ("A", 11)])
    upsert_bars(4, [("B", 8)])
    dedup_counts = []
    monkeypatch.setattr(
        price_history,
        "current_bars",
        lambda df: dedup_counts.append(df.count()) or current_bars(df),
    )
    with limits(spark):
        rows = JOBS["price_history_daily"](spark, "", store_dir=str(tmp_path)).collect()
    assert sorted(
        (bar.ticker, bar.bar_date.day) for bar in rows if bar.volume != 5
    ) == [("A", 10), ("A", 11)]
    assert len(rows) == 21 and dedup_counts == [shuffled]


def test_reads_commit_without_quarter_partitions(spark, store_dir, tmp_path):
    StoredTable(spark, str(tmp_path), "daily_bars").append(
        BarTable(spark, store_dir).read()
    )
    flat_df, partitioned_df = (
        JOBS["price_history_daily"](spark, "", store_dir=d)
        for d in (str(tmp_path), store_dir)
    )
    assert_same_rows(flat_df.collect(), partitioned_df.collect())
    with pytest.raises(FileNotFoundError, match="no bars"):
        JOBS["price_trends"](spark, "", store_dir=f"{tmp_path}/elsewhere")
