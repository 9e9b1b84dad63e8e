"""Tests that Arrow UDFs receive pages in small batches regardless of partition size. All pages are synthetic."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketloom.jobs import JOBS
from tests.support.runs import with_limits
from tests.support.tables import write_table

PAGES, PAGE_BYTES, BATCH_ROWS = 200, 10_000, 100
FETCHED_AT = datetime(2024, 1, 2)


@pytest.fixture(scope="module")
def long_pages(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("long_pages")
    padding = f"<!--{'x' * PAGE_BYTES}-->"
    summary = dict(
        fetched_at=FETCHED_AT,
        http_status=200,
        body=f"{padding}<table><tr><td class=semi-bold>ROA<td>1.5",
    )
    write_table(
        input_dir,
        "summary_pages",
        [dict(summary, fetch_id=n, ticker=f"T{n}") for n in range(PAGES)],
    )
    table_html = "<table id=screener-table><tr><td>Ticker<td>ROA<tr><td>T<td>1.5%"
    screener = dict(
        view_code=111, page_offset=1, fetched_at=FETCHED_AT, body=padding + table_html
    )
    write_table(
        input_dir,
        "screener_pages",
        [dict(screener, page_id=n, screen_id=n) for n in range(PAGES)],
    )
    return write_table(input_dir, "company_history", [])


@pytest.fixture
def rows_from_small_batches(spark, long_pages, monkeypatch):
    """Return a job runner that collects rows and asserts each page is parsed once, in batches of <= BATCH_ROWS / 10."""

    class ListAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return []

        def addInPlace(self, first, second):
            return first + second

    batch_sizes = spark.sparkContext.accumulator([], ListAccumulatorParam())
    original_arrow_udf = arrow_udf

    def instrumented_arrow_udf(func, return_type):
        def read_batch(bodies: pa.Array) -> pa.Array:
            batch_sizes.add([len(bodies) - bodies.null_count])
            return func(bodies)

        return original_arrow_udf(read_batch, return_type)

    def run_job(job_name):
        with with_limits(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": BATCH_ROWS}
        ):
            rows = JOBS[job_name](spark, long_pages).collect()
        assert (
            sum(batch_sizes.value) == PAGES
            and max(batch_sizes.value) <= BATCH_ROWS // 10
        )
        return rows

    monkeypatch.setattr(F, "arrow_udf", instrumented_arrow_udf)
    return run_job


def test_layout_drift(rows_from_small_batches):
    rows = rows_from_small_batches("summary_layout_drift")
    assert [row[1:] for row in rows] == [("roa", PAGES, PAGES, PAGES, 1.0, False)]


def test_company_summary(rows_from_small_batches):
    rows = rows_from_small_batches("company_summary")
    assert sorted(rows) == [
        (n, f"T{n}", "roa", "float", 1.5, None) for n in range(PAGES)
    ]


def test_fair_values(rows_from_small_batches):
    rows = rows_from_small_batches("fair_value_from_history")
    assert sorted(rows) == sorted(
        (f"T{n}", None, 0, None, None, "none") for n in range(PAGES)
    )


def test_scored_fields(rows_from_small_batches):
    rows = rows_from_small_batches("scored_screen_fields")
    assert sorted(rows) == [
        (n, 1, "t", "roa", "factor", 1.5, None) for n in range(PAGES)
    ]


def test_table_cells(rows_from_small_batches):
    rows = rows_from_small_batches("screener_table_extract")
    cells = [(1, "Ticker", "T"), (2, "ROA", "1.5%")]
    assert sorted(rows) == [
        (n, 111, 1, 1, *cell) for n in range(PAGES) for cell in cells
    ]


def test_metric_profile(rows_from_small_batches):
    rows = rows_from_small_batches("approx_metric_profile")
    assert [(row.metric, row.page_count, row.median_value) for row in rows] == [
        ("roa", PAGES, 1.5)
    ]
