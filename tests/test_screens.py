"""Tests for stock screens: view merging, type inference, filtering and result output."""

import json
import math
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from marketloom.operators.field_types import infer_majority_types
from marketloom.operators.views import MaterializedViews, merge_view_rows
from marketloom.plans import market_export, screens, tools
from marketloom.runtime import materialize
from marketloom.sinks.documents import BLOCK_ROWS, screen_documents
from marketloom.sources.tables import read_table
from marketloom.sources.view_export import extract_export_view_rows
from tests.support.compare import assert_same_rows
from tests.support.runs import get_physical_plan, recorded_plans
from tests.support.tables import (
    collect_as_dicts,
    stored,
    read_json_documents,
    write_table,
)

NOON = datetime(2024, 5, 1, 12)


def write_export(folder, views):
    """Write the ``view_rows`` table. ``views`` maps view codes to tables whose first row is the header."""
    rows = [
        {
            "view_code": view_code,
            "cells": [
                {"header": header, "cell": cell} for header, cell in zip(headers, row)
            ],
        }
        for view_code, (headers, *rows) in views.items()
        for row in rows
    ]
    return write_table(
        folder,
        "view_rows",
        [row | {"row_id": row_id} for row_id, row in enumerate(rows)],
    )


def write_requests(folder, *requests):
    rows = [
        {"screen_id": screen_id, "requested_at": NOON, **request}
        for screen_id, request in enumerate(requests, 1)
    ]
    return write_table(folder, "screen_requests", rows)


@pytest.fixture
def stored_screen(tmp_path):
    """Write three screen requests: one with fetched pages, one without, and one that is invalid."""
    rows = [
        "Ticker<td>ROA<td>Note",
        "AAA<td>1%<td>x",
        "ZZZ<td>1,009",
        'MMM<td>-<td>say "}"',
    ]
    body = (
        "<table id=screener-table>"
        + "".join(f"<tr><td>{row}" for row in rows)
        + "</table>"
    )
    pager = "<a class=screener-pages>3</a><a class=screener-pages>next</a>"
    pages = [
        {
            "page_id": offset,
            "screen_id": 1,
            "view_code": 111,
            "page_offset": offset,
            "fetched_at": NOON,
            "body": text,
        }
        for offset, text in ((0, body + pager), (1, body), (21, "<p>Try later</p>"))
    ]
    write_table(tmp_path, "screener_pages", pages)
    return write_requests(
        tmp_path,
        {"filters": "a"},
        {"filters": "b", "sort_order": "pe"},
        {"row_limit": 5},
    )


def test_merge_takes_shared_fields_from_first_view_and_avoids_column_name_collisions(
    spark, tmp_path
):
    views = {
        111: [("Ticker", "Price", "price"), ("A", "1", "8"), ("", "7", "7")],
        161: [
            ("TICKER", "Price", "No.", "Variant No"),
            ("a", "9", "5", "x"),
            ("B", "2", "6", "y"),
        ],
    }
    market_export.merge_views(spark, write_export(tmp_path, views), str(tmp_path))
    wide_df = stored(spark, tmp_path, "merged_views")
    assert wide_df.columns == ["ticker", "variant_no", "no.", "price", "variant_no_"]
    assert_same_rows(
        wide_df.collect(), [("a", 1, "5", "1", "x"), ("b", 1, "6", None, "y")]
    )
    assert [
        row.row_id
        for row in stored(spark, tmp_path, "view_rows_without_ticker").collect()
    ] == [1]


def test_skewed_ticker_merge_matches_regular_merge(spark, awkward_dir):
    view_rows_df = extract_export_view_rows(read_table(spark, awkward_dir, "view_rows"))
    regular_rows, skewed_rows = (
        merge_view_rows(view_rows_df, limit).collect() for limit in (10_000, 0)
    )
    assert sorted(regular_rows) == sorted(skewed_rows)


def test_coercion_infers_column_type_per_field(spark, tmp_path):
    table = [
        ("Ticker", "Half", "Most", "Few", "All"),
        ("a", "1%", "9.2", "1", "1"),
        ("b", "2%", "10.5", "-", " 2"),
        ("c", "-", "-", "-", None),
        ("d", "x", "3", None, "4"),
    ]
    data_dir = write_export(tmp_path, {111: table})
    market_export.coerce_numeric_majority(spark, data_dir, data_dir)
    market_export.coerce_percent_and_strict(spark, data_dir, data_dir)

    def read_columns(name):
        return (
            stored(spark, data_dir, name)
            .orderBy("ticker")
            .drop("ticker", "variant_no")
            .toArrow()
            .to_pydict()
        )

    common_columns = {
        "all": [1.0, 2.0, None, 4.0],
        "few": ["1", "-", "-", None],
        "half": [1.0, 2.0, None, None],
    }
    assert read_columns("market_typed_by_majority") == common_columns | {
        "most": [9.2, 10.5, None, 3.0]
    }
    assert read_columns("market_typed_cautiously") == common_columns | {
        "most": ["9.2", "10.5", "-", "3"]
    }


def test_missing_data_improves_score_and_factors_are_configurable(spark, tmp_path):
    table = [
        ("Ticker", "Sector", "Industry", "ROA", "P/FCF", "Score"),
        ("aaa", "Technology", "Software", "20%", "10", "4"),
        ("bbb", "Technology", "Software", "20%", "30", "3"),
        ("ccc", "Energy", "Oil", "10%", "-", "2"),
        ("ddd", "Financial", "Banks", "50%", "5", "-"),
        ("eee", None, "", "5%", "20", "1"),
    ]
    data_dir = write_export(tmp_path, {111: table})
    market_export.ranked_market(spark, data_dir, data_dir)
    written_df = stored(spark, data_dir, "ranked_market").select(
        "row_position", "ticker", "score", "industry_score", "score_"
    )
    expected = [
        (1, "eee", 6, 0, 1),
        (2, "ccc", 3, 1, 2),
        (3, "aaa", 2.5, 2.5, 4),
        (4, "bbb", 4.5, 3.5, 3),
    ]
    assert sorted(written_df.collect()) == expected

    custom_df = market_export.ranked_market(
        spark, data_dir, factors={"roa": "ascending", "debt/eq": "ascending"}
    )
    assert {row.ticker: row.score for row in custom_df.collect()} == {
        "eee": 1,
        "ccc": 2,
        "aaa": 3.5,
        "bbb": 3.5,
    }
    with pytest.raises(ValueError, match="upwards"):
        market_export.ranked_market(spark, data_dir, factors={"roa": "upwards"})


def test_run_screen_is_idempotent_and_writes_one_document_per_valid_request(
    spark, stored_screen
):
    for _ in range(2):
        returned_df = screens.run_screen(spark, stored_screen, stored_screen)
    assert_same_rows(
        collect_as_dicts(returned_df),
        collect_as_dicts(screens.run_screen(spark, stored_screen)),
    )
    rows = [
        {"ticker": "zzz", "roa": 1009.0, "note": None},
        {"ticker": "aaa", "roa": 1.0, "note": "x"},
        {"ticker": "mmm", "roa": None, "note": 'say "}"'},
    ]
    expected = [
        {"request_id": 1, "filters": "a", "order": "-roa", "count": 3, "rows": rows},
        {"request_id": 2, "filters": "b", "order": "pe", "count": 0, "rows": []},
    ]
    assert_same_rows(
        read_json_documents(spark, stored_screen, "screen_documents"), expected
    )
    invalid_df = stored(spark, stored_screen, "invalid_screen_requests")
    assert invalid_df.select("screen_id", "problem").collect() == [(3, "no_filters")]


@pytest.mark.parametrize("table", ["screen_documents", "screen"])
def test_result_of_any_size_is_written_as_one_document(spark, tmp_path, table):
    row_count = 100_020

    def make_page(offset):
        rows = "".join(
            f"<tr><td>T{number}<td>{number}%" for number in range(offset, offset + 20)
        )
        body = f"<table id=screener-table><tr><td>Ticker<td>ROA{rows}</table>"
        return dict(
            page_id=offset,
            screen_id=2,
            view_code=111,
            page_offset=offset,
            fetched_at=NOON,
            body=body,
        )

    write_table(tmp_path, "screener_pages", map(make_page, range(1, row_count, 20)))
    data_dir = write_requests(tmp_path, *[{"filters": 'a\t"{'}] * 9)
    if table == "screen":
        report_df = tools.answer_tool_requests(spark, data_dir, data_dir, ["screen"])
        assert sorted(row.result_count for row in report_df.collect()) == [0] * 8 + [
            row_count
        ]
    else:
        screens.run_screen(spark, data_dir, data_dir)
    documents = [
        json.loads(line)
        for file in (tmp_path / table).glob("*/part-*")
        for line in file.open()
    ]
    assert sorted(doc["request_id"] for doc in documents) == list(range(1, 10))
    (large_doc,) = (doc for doc in documents if doc["count"])
    assert large_doc["count"] == row_count and [
        row["roa"] for row in large_doc["rows"]
    ] == list(range(row_count, 0, -1))


def test_screen_with_limit_materializes_cells_once_and_shuffles_only_top_rows(
    spark, stored_screen
):
    write_requests(stored_screen, {"filters": "a", "row_limit": 2})
    materialized_plans = []
    with recorded_plans(spark, materialized_plans.append):
        results_df = screens.run_screen(spark, stored_screen)
    assert {row.ticker for row in results_df.collect()} == {"zzz", "aaa"}
    assert "row_number(), 2, Partial" in get_physical_plan(results_df)
    outputs = [plan.rpartition("AdaptiveSparkPlan")[2] for plan in materialized_plans]
    assert (
        sum(bool(re.search(r"\b(cells|parts|rows)#", output)) for output in outputs)
        == 1
    )


def test_small_screen_without_limit_is_merged_and_sorted_in_one_shuffle(
    spark, stored_screen
):
    write_requests(stored_screen, {"filters": "a", "row_limit": 0})
    results_df = screens.run_screen(spark, stored_screen)
    assert get_physical_plan(results_df).count("Arguments: hashpartitioning") == 1
    assert {row.ticker for row in results_df.collect()} == {"aaa", "mmm", "zzz"}


def test_duplicate_counting_type_inference_and_merge_share_one_shuffle(
    spark, awkward_dir
):
    view_rows_df = materialize(
        extract_export_view_rows(read_table(spark, awkward_dir, "view_rows"))
    )
    plans = []
    with recorded_plans(spark, plans.append):
        views = MaterializedViews(view_rows_df, max_gathered_rows=999)
    (grouping_plan,) = plans
    assert (
        grouping_plan.count("Arguments: hashpartitioning") == 1
        and "row_number(), 1000, Partial" in grouping_plan
    )
    assert not any(
        "Exchange" in get_physical_plan(df)
        for df in (views.variants(), views.weighted_rows())
    )
    exchanges = re.findall(
        r"\) Exchange\nInput .*", get_physical_plan(infer_majority_types(views))
    )
    assert exchanges and not any(
        re.search(r"\b(cells|rows|ticker)#", exchange) for exchange in exchanges
    )
    total_weight = (
        views.weighted_rows().filter("view_no = 0").agg(F.sum("weight")).first()[0]
    )
    assert total_weight == views.variants().filter("parts[0] IS NOT NULL").count()


def test_only_screens_with_skewed_ticker_are_reparsed(spark, tmp_path):
    def make_page(screen_id, tickers):
        body = "<table id=screener-table><tr><td>Ticker" + "".join(
            f"<tr><td>{ticker}" for ticker in tickers
        )
        return dict(
            page_id=screen_id,
            screen_id=screen_id,
            view_code=111,
            page_offset=1,
            fetched_at=NOON,
            body=body,
        )

    write_table(
        tmp_path, "screener_pages", [make_page(1, "AB"), make_page(2, "C" + "D" * 40)]
    )
    input_dir = write_requests(tmp_path, *[{"filters": "a", "row_limit": 0}] * 2)
    plans = []
    with recorded_plans(spark, plans.append):
        scored_df = screens.ranked_screen(spark, input_dir)
    assert [
        "EqualTo(screen_id,2)" in plan for plan in plans if "ArrowEvalPython" in plan
    ] == [False, True]
    assert sorted(scored_df.groupBy("screen_id").count().collect()) == [(1, 2), (2, 41)]


def test_large_screen_document_is_sorted_in_blocks(spark):
    count = 3 * BLOCK_ROWS + 1
    results_df = spark.range(count, 0, -1).selectExpr(
        "1L AS screen_id",
        "id AS row_position",
        "string(id) AS ticker",
        "map('a', 'x') cells",
        "map('a', 'text') types",
    )
    request_df = spark.range(1, 2).selectExpr(
        "id AS screen_id", "'f' AS filters", "'o' AS sort_order"
    )
    fragments = sorted(
        screen_documents(request_df, results_df.repartition(4)).collect()
    )
    assert [row.position for row in fragments] == [
        *range(BLOCK_ROWS + 2),
        2 * BLOCK_ROWS + 1,
        count,
        count + 1,
    ]
    document = json.loads("".join(row.fragment for row in fragments))
    assert [int(row["ticker"]) for row in document["rows"]] == list(range(1, count + 1))


def test_large_page_count_does_not_overflow_offsets(spark, stored_screen):
    pager = "<a class=screener-pages>2000000000</a><a class=screener-pages>next</a>"
    page = {
        "page_id": 1,
        "screen_id": 1,
        "view_code": 111,
        "page_offset": 0,
        "fetched_at": NOON,
        "body": pager,
    }
    manifest_df = screens.screener_page_manifest(
        spark, write_table(stored_screen, "screener_pages", [page])
    )
    assert manifest_df.filter("screen_id = 2").count() == 4
    assert (
        manifest_df.select("page_offset").filter(f"page_offset > {2**31}").first()[0]
        % 20
        == 1
    )


def test_pages_to_refetch_are_reported(spark, stored_screen):
    assert (
        screens.screener_table_extract(spark, stored_screen, stored_screen).count() == 8
    )
    assert [
        row.page_offset
        for row in stored(
            spark, stored_screen, "screener_pages_without_table"
        ).collect()
    ] == [21]

    screens.screener_page_manifest(
        spark, stored_screen, stored_screen, "{view}/{filters}/{offset}/{order}"
    )
    missing_df = stored(spark, stored_screen, "screener_pages_to_fetch").filter(
        "view_code = 111"
    )
    assert sorted(row.source_url for row in missing_df.collect()) == [
        "111/a/41/-roa",
        "111/b/1/pe",
    ]


@pytest.mark.parametrize("job", [screens.ranked_screen, screens.scored_screen_fields])
def test_scored_screens_are_written_with_all_fields_typed(spark, stored_screen, job):
    assert (
        job(spark, stored_screen, stored_screen).columns
        == job(spark, stored_screen).columns
    )
    rows = stored(spark, stored_screen, "ranked_screens").collect()
    written = {row.ticker: (row.rank_roa, row.fields) for row in rows}
    assert (
        written["aaa"]
        == (2.0, {"roa": ("factor", 1.0, None), "note": ("text", None, "x")})
        and len(written) == 3
    )


@pytest.fixture
def small_market(tmp_path):
    columns = (
        "company_id",
        "ticker",
        "country",
        "sector",
        "market_cap",
        "roa",
        "current_price",
        "trailing_eps",
    )
    rows = [
        (1, "A", "USA", "Food & Staples", 3e9, 12.0, 20.0, 2.0),
        (2, "B", "usa", "Food & Staples", 10e9, math.nan, 10.0, -1.0),
        (3, "C", "United Kingdom", "Energy", 50e6, -7.0, 21.0, 1.0),
    ]
    return write_table(tmp_path, "companies", [dict(zip(columns, row)) for row in rows])
