"""Tests that the refresh produces the same tables and report regardless of batching, interruptions and reruns."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from marketloom.plans.refresh import refresh_research_tables
from marketloom.sources.intake import IngestionTracker
from tests.support.runs import (
    collect_and_count_reads,
    get_physical_plan,
    recorded_plans,
)
from tests.support.tables import read_input_rows, write_table


@pytest.fixture
def bars(awkward_dir):
    return [
        bar | {"bar_id": bar_id}
        for bar_id, bar in enumerate(read_input_rows(awkward_dir, "price_bars")[:6])
    ]


def collect_loaded_batches(spark, folder, batch_bytes=2**30):
    """Run an incremental load and return the sorted bar IDs and the number of files read for each batch."""
    batches = []

    def record_batch(batch_df):
        rows, files_read, _ = collect_and_count_reads(batch_df)
        batches.append((sorted(row.bar_id for row in rows), files_read))

    IngestionTracker(spark, str(folder), "price_bars", f"{folder}/output").load_new(
        record_batch, batch_bytes
    )
    return batches


def test_incremental_load_processes_only_new_files_and_records(spark, tmp_path, bars):
    for part in (0, 1):
        write_table(
            tmp_path, "price_bars", bars[2 * part : 2 * part + 2], part=f"{part} of 9"
        )
    assert collect_loaded_batches(spark, tmp_path, batch_bytes=1) == [
        ([0, 1], 1),
        ([2, 3], 1),
    ]
    write_table(tmp_path, "price_bars", bars[3:], part=2)
    assert collect_loaded_batches(spark, tmp_path) == [([4, 5], 1)]
    assert collect_loaded_batches(spark, tmp_path) == []


def test_initial_load_avoids_redundant_scans_of_files_and_rejects(
    spark, tmp_path, bars, monkeypatch
):
    landing_dir = write_table(tmp_path, "price_bars", bars)
    plans = []
    df_class = type(spark.range(0))
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    with recorded_plans(spark, plans.append):
        report_df = refresh_research_tables(
            spark, landing_dir, f"{landing_dir}/output", ["price_bars"]
        )
    scans = [plan for plan in plans if "price_bars.parquet" in plan]
    assert len(scans) == 4
    assert sum("regexp_extract" in plan for plan in scans) == 1
    assert get_physical_plan(report_df).count(") Exchange") == 2


@pytest.mark.parametrize("bytes_per_commit", [1, 2**30])
def test_report_counts_handle_nulls_duplicate_ids_and_empty_file(
    spark, tmp_path, bytes_per_commit
):
    bar = {
        "bar_id": 1,
        "ticker": "a",
        "bar_date": date(2024, 5, 1),
        "fetched_at": datetime(2024, 6, 1),
    }
    null_date_bar = bar | {"bar_id": 2, "bar_date": None}
    parts = [
        [bar, bar, bar | {"ticker": None}, null_date_bar, null_date_bar],
        [],
        [null_date_bar, bar | {"bar_id": 3, "fetched_at": None}, {"bar_id": 4}],
    ]
    for part, rows in enumerate(parts):
        landing_dir = write_table(tmp_path, "price_bars", rows, part=part)
    for _ in range(2):
        report_df = refresh_research_tables(
            spark,
            landing_dir,
            f"{landing_dir}/output",
            ["price_bars"],
            bytes_per_commit,
        )
        counts_by_date = {row.fetch_date: row[2:] for row in report_df.collect()}
        assert counts_by_date == {
            date(2024, 6, 1): (6, 4, 1, 1, 0),
            None: (2, 0, 1, 0, 1),
        }


def test_file_with_appended_rows_is_not_double_counted(spark, tmp_path, bars):
    for rows in (bars[:3], bars + bars[:1]):
        data_dir = write_table(tmp_path, "price_bars", rows)
        report_df = refresh_research_tables(spark, data_dir, data_dir, ["price_bars"])
    assert report_df.agg(F.sum("delivered_count"), F.sum("repeat_count")).first() == (
        7,
        1,
    )


def test_unknown_source_or_missing_table_raises_before_writing(spark, tmp_path, bars):
    landing_dir = write_table(tmp_path, "price_bars", bars)
    output_dir = tmp_path / "output"
    with pytest.raises(ValueError, match="weather"):
        refresh_research_tables(
            spark, landing_dir, str(output_dir), ["price_bars", "weather"]
        )
    with pytest.raises(FileNotFoundError, match="statement_lines"):
        refresh_research_tables(spark, landing_dir, str(output_dir))
    assert not output_dir.exists()
