"""Tests for job parameters and for the tables and documents that jobs write to an output directory."""

from datetime import date, datetime
from pathlib import Path

import pytest

from marketloom.plans import companies, macro, prices, statements, summaries
from tests.support.by_hand import group_rows
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    read_input_rows,
    stored,
    read_json_documents,
    write_table,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_summary_documents_preserve_value_types(spark, tmp_path, output):
    values = {
        "Whole": "$1,200",
        "Point": "7.0",
        "Text": "8/10",
        "None": "-",
        "Huge": "1" + "0" * 50,
    }
    body = "".join(
        f"<tr><td class=semi-bold>{label}<td>{value}" for label, value in values.items()
    )
    fetches = [(200, body), (200, None), (403, body)]
    rows = [
        {
            "fetch_id": fetch_id,
            "ticker": "ab",
            "fetched_at": datetime(2024, 1, 1),
            "http_status": status,
            "body": text,
        }
        for fetch_id, (status, text) in enumerate(fetches)
    ]
    summaries.company_summary(
        spark, write_table(tmp_path, "summary_pages", rows * 2), output, "site/{ticker}"
    )

    full, empty, blocked = sorted(
        read_json_documents(spark, output, "summary_documents"),
        key=lambda d: d["request_id"],
    )
    assert repr(full["metrics"]) == repr(
        {"huge": 1e50, "none": None, "point": 7.0, "text": "8/10", "whole": 1200}
    )
    assert empty == {
        "request_id": 1,
        "ticker": "AB",
        "source_url": "site/AB",
        "metrics": {},
        "premium_only_sections": ["insider_trades", "guru_trades"],
    }
    assert blocked == {
        "request_id": 2,
        "ticker": "AB",
        "error": "blocked",
        "detail": "site/AB -> 403",
    }


def test_every_fetch_is_either_quarantined_or_served(spark, awkward_dir, output):
    summaries.blocked_page_quarantine(spark, awkward_dir, output)
    fetch_ids = [
        row.fetch_id
        for status in ("blocked", "served")
        for row in stored(spark, output, f"{status}_summary_pages").collect()
    ]
    assert sorted(fetch_ids) == sorted(
        {row["fetch_id"] for row in read_input_rows(awkward_dir, "summary_pages")}
    )


def test_macro_documents_are_keyed_by_display_name(spark, awkward_dir, output):
    results = group_rows(
        macro.macro_snapshot(spark, awkward_dir, output).collect(),
        lambda row: row.request_id,
    )
    expected = [
        {
            "request_id": request["request_id"],
            "series": {
                row.display_name: row.series_id
                for row in results[request["request_id"]]
            },
            "look_back_years": (
                2 if request["look_back_years"] is None else request["look_back_years"]
            ),
            "latest_only": bool(request["latest_only"]),
            "observations": {
                row.display_name: [
                    {"date": day.isoformat(), "value": value}
                    for day, value in row.observations
                ]
                for row in results[request["request_id"]]
            },
        }
        for request in read_input_rows(awkward_dir, "macro_requests")
    ]
    assert (
        sorted(
            read_json_documents(spark, output, "macro_documents"),
            key=lambda d: d["request_id"],
        )
        == expected
    )
    assert {
        row.reason for row in stored(spark, output, "skipped_macro_entries").collect()
    } == {"unreadable", "bad_date"}


def test_panel_columns_use_display_names(spark, awkward_dir, output):
    macro.macro_panel(spark, awkward_dir, output)
    prices.market_panel(spark, awkward_dir, output, instruments={})
    series = ["Broad Money Stock", "Household Mood Index", "Masse monétaire", "No Data"]
    instruments = [
        "Broad 400 Index",
        "C.U. Currency Index",
        "Oil (Coastal Crude)",
        "Volatility Gauge",
    ]
    assert stored(spark, output, "macro_panel").columns == ["obs_date", *series]
    assert stored(spark, output, "market_panel").columns == ["week_start", *instruments]


def test_panels_accept_custom_names_and_date_ranges(spark, awkward_dir):
    macro_df = macro.macro_panel(
        spark, awkward_dir, None, {"A.b": "MONYQ", "c`": "MONYQ"}, 1, date(2024, 3, 10)
    )
    assert sorted(
        (day, first == second) for day, first, second in macro_df.collect()
    ) == [
        (date(2023, 3, 11), True),
        (date(2024, 3, 10), True),
    ]
    market_df = prices.market_panel(
        spark, awkward_dir, None, {"U.S. Flat": "flat"}, "13d", date(2024, 6, 16)
    )
    assert sorted(market_df.collect()) == [
        (date(2024, 6, 3), 5.0),
        (date(2024, 6, 10), 5.0),
    ]


def test_market_panel_accepts_interval(spark, awkward_dir):
    panel_df = prices.market_panel(
        spark, awkward_dir, None, {"Flat": "flat"}, "ytd", date(2024, 6, 30), "3mo"
    )
    assert panel_df.columns == ["period_start", "Flat"]
    assert sorted(panel_df.collect()) == [
        (date(2024, 1, 1), 5.0),
        (date(2024, 4, 1), 5.0),
    ]


def test_macro_snapshot_accepts_request_ids_or_ad_hoc_series(
    spark, awkward_dir, output
):
    all_rows = macro.macro_snapshot(spark, awkward_dir).collect()
    sample = next(row for row in all_rows if row.observations and not row.latest_only)
    filtered_df = macro.macro_snapshot(
        spark, awkward_dir, request_ids=[sample.request_id]
    )
    assert_same_rows(
        filtered_df.collect(),
        [row for row in all_rows if row.request_id == sample.request_id],
    )

    (request,) = (
        row
        for row in read_input_rows(awkward_dir, "macro_requests")
        if row["request_id"] == sample.request_id
    )
    series = {"Mine": sample.series_id, "Unknown": "nothing"}
    macro.macro_snapshot(
        spark,
        awkward_dir,
        output,
        None,
        series,
        sample.look_back_years,
        request["requested_at"].date(),
    )
    observations = [
        {"date": day.isoformat(), "value": value} for day, value in sample.observations
    ]
    parameters = {
        "request_id": 0,
        "series": series,
        "look_back_years": sample.look_back_years,
        "latest_only": False,
    }
    expected = parameters | {"observations": {"Mine": observations, "Unknown": []}}
    assert read_json_documents(spark, output, "macro_documents") == [expected]


def test_macro_market_panel_writes_aligned_table_and_document(
    spark, awkward_dir, output
):
    window = {"look_back_years": 1, "as_of": date(2024, 3, 10), "latest_only": True}
    panel_df = macro.macro_market_panel(
        spark,
        awkward_dir,
        output,
        {"M.2": "MONYQ"},
        {"Flat": "flat"},
        ["1mo"],
        **window,
    )
    wide_df = stored(spark, output, "macro_market_panel_1mo")
    assert wide_df.columns == ["period_start", "Flat", "M.2"] and 5.0 in {
        row["Flat"] for row in wide_df.collect()
    }
    unpivoted_rows = [
        (row.period_start, name, row[name])
        for row in wide_df.collect()
        for name in wide_df.columns[1:]
    ]
    assert_same_rows(
        panel_df.select("period_start", "display_name", "period_value").collect(),
        unpivoted_rows,
    )

    panel_documents = read_json_documents(spark, output, "macro_documents")
    macro.macro_snapshot(spark, awkward_dir, output, series={"M.2": "MONYQ"}, **window)
    assert panel_documents == read_json_documents(spark, output, "macro_documents")


def test_macro_market_panel_uses_default_series_and_rejects_invalid_arguments(
    spark, awkward_dir, output
):
    display_names = {
        row.display_name
        for row in macro.macro_market_panel(spark, awkward_dir, series={}).collect()
    }
    entries = [
        row
        for row in read_input_rows(awkward_dir, "series_catalog")
        if row["source_kind"] in ("macro", "market")
    ]
    assert display_names == {
        row["display_name"] for row in entries if row["is_default"]
    }
    for invalid_kwargs in (
        {"intervals": ["1wk", "2h"]},
        {"series": {"A": "MONYQ"}, "instruments": {"A": "flat"}},
    ):
        with pytest.raises(ValueError):
            macro.macro_market_panel(spark, awkward_dir, output, **invalid_kwargs)
    assert not Path(output).exists()


def test_price_history_accepts_symbols_period_and_interval(spark, awkward_dir, output):
    prices.price_history_weekly(
        spark, awkward_dir, output, ["flat"], "ytd", "3mo", date(2024, 6, 30)
    )
    written_df = stored(spark, output, "price_history_3mo").select(
        "ticker", "period_start", "ohlc4"
    )
    assert sorted(written_df.collect()) == [
        ("FLAT", date(2024, 1, 1), 5.0),
        ("FLAT", date(2024, 4, 1), 5.0),
    ]
    with pytest.raises(ValueError, match="2h"):
        prices.resample_bars(spark, awkward_dir, ["1mo", "2h"])


def test_catalog_entries_without_data_are_reported(spark, awkward_dir, output):
    macro.catalog_lookup(spark, awkward_dir, output)
    unmatched_names = {
        row.display_name
        for row in stored(spark, output, "catalog_entries_without_data").collect()
    }
    assert unmatched_names == {
        "Factory Output Index",
        "No Data",
        "Oil (Coastal Crude)",
        "Elsewhere",
    }


def test_statement_table_includes_all_or_selected_line_items(
    spark, awkward_dir, output
):
    statements.balance_sheet_table(spark, awkward_dir, output)
    assert {"net_ppe", "netppe", "ticker", "ticker_"} < set(
        stored(spark, output, "balance_sheet_table").columns
    )
    returned_df = statements.balance_sheet_table(
        spark, awkward_dir, output, ["total_debt", "goodwill"]
    )
    overwritten_df = stored(spark, output, "balance_sheet_table")
    assert overwritten_df.columns == ["ticker", "period_end", "total_debt", "goodwill"]
    assert_same_rows(overwritten_df.collect(), returned_df.collect())


def test_latest_only_returns_latest_period_or_date(spark, awkward_dir):
    period_rows = sorted(
        statements.income_statement_table(spark, awkward_dir).collect()
    )
    latest_df = statements.income_statement_table(spark, awkward_dir, latest_only=True)
    assert_same_rows(
        latest_df.collect(), {row.ticker: row for row in period_rows}.values()
    )
    panel_rows = macro.macro_panel(spark, awkward_dir).collect()
    assert macro.macro_panel(spark, awkward_dir, latest_only=True).collect() == [
        max(panel_rows)
    ]


def test_empty_page_does_not_supersede_older_page(spark, tmp_path):
    bodies = [
        "<td class=semi-bold>Beta<td>1",
        "<td class=semi-bold>Beta<td>2",
        "<td class=semi-bold>%<td>3",
        None,
    ]
    rows = [
        {
            "fetch_id": fetch_id,
            "ticker": "a",
            "fetched_at": datetime(2024, 1, 1),
            "http_status": 200,
            "body": body,
        }
        for fetch_id, body in enumerate(bodies)
    ]
    wide_df = summaries.summary_metrics_wide(
        spark, write_table(tmp_path, "summary_pages", rows), ["beta"]
    )
    assert wide_df.drop("fetched_at").collect() == [("A", 1, 1, 2.0)]


def test_payloads_that_are_not_json_objects_are_quarantined(spark, tmp_path, output):
    bodies = ['{"beta": 1.5, "city": "Exampleton"}', "[]", None, '{"beta": 2']
    rows = [
        {"payload_id": n, "ticker": "A", "fetched_at": datetime(2024, 1, 1), "body": b}
        for n, b in enumerate(bodies)
    ]
    input_dir = write_table(tmp_path, "info_payloads", rows * 2)
    companies.company_profiles(spark, input_dir, output)
    companies.company_statistics(spark, input_dir, output)
    assert sorted(
        row.payload_id
        for row in stored(spark, output, "unreadable_info_payloads").collect()
    ) == [1, 2, 3]
    assert stored(spark, output, "company_statistics").collect() == [
        ("A", "beta", "number", 1.5, None)
    ]
    assert [
        row.city for row in stored(spark, output, "company_profiles").collect()
    ] == ["Exampleton"]


def test_dossiers_preserve_null_fields(spark, awkward_dir, output):
    dossiers_df = companies.company_dossier(spark, awkward_dir, output)
    documents = read_json_documents(spark, output, "company_dossiers")
    assert [list(document) for document in documents] == [
        dossiers_df.columns
    ] * dossiers_df.count()
