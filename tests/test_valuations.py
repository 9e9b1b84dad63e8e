"""Test valuations and quality scores against hand-calculated examples."""

import math
from datetime import date, datetime

import pytest

from marketloom.plans import valuations
from marketloom.sources.tables import read_table
from tests.support.tables import collect_as_dicts, write_table


def write_companies(folder, columns, rows):
    return write_table(
        folder,
        "companies",
        [dict(zip(columns, row), company_id=n) for n, row in enumerate(rows)],
    )


def test_graham_numbers(spark, tmp_path):
    rows = [(2, 20, 60), (-2, -20, 60), (-2, 20, 60), (0, -20, 60), (math.nan, 20, 60)]
    folder = write_companies(
        tmp_path, ("trailing_eps", "book_value", "current_price"), rows
    )
    actual = sorted(
        valuations.graham_number(spark, folder, keep_all_columns=True).collect()
    )
    assert [row[-2:] for row in actual] == [
        (30, 2),
        (30, 2),
        (None, None),
        (0, math.inf),
    ]
    assert (
        math.copysign(1, actual[3].graham_number) == 1 and actual[3].book_value == -20
    )


def test_lynch_values(spark, tmp_path):
    rows = [(0.25, 4, 50), (-1, -4, 50), (None, 4, 50)]
    folder = write_companies(
        tmp_path, ("earnings_growth", "trailing_eps", "current_price"), rows
    )
    assert [
        row[-2:] for row in sorted(valuations.lynch_value(spark, folder).collect())
    ] == [(5, 10), (0, math.inf)]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (valuations.magic_formula, "ebit"),
        (valuations.graham_number, "book_value"),
        (valuations.lynch_value, "earnings_growth"),
    ],
)
def test_missing_input_column_raises_with_column_name(
    spark, awkward_dir, tmp_path, job, column
):
    read_table(spark, awkward_dir, "companies").drop(column).write.parquet(
        str(tmp_path / "companies.parquet")
    )
    with pytest.raises(ValueError, match=column):
        job(spark, str(tmp_path))


def test_quality_scores_for_blocked_company(spark, tmp_path):
    statement_amounts = {
        "income": {
            "Total Revenue": (1000, 1200),
            "Gross Profit": (400, 420),
            "EBIT": (100, 150),
            "EBITDA": (200, 250),
            "Net Income": (50, 90),
        },
        "balance_sheet": {
            "Total Assets": (1000, 1000),
            "Total Liabilities": (500, 400),
            "Stockholders Equity": (500, 600),
            "Current Assets": (400, 300),
            "Working Capital": (200, 200),
            "Total Debt": (300, 250),
            "Net PPE": (400, 400),
        },
        "cash_flow": {"Operating Cash Flow": (60, 80)},
    }
    earlier_ts = datetime(2024, 1, 1)
    later_ts = datetime(2024, 2, 1)
    lines = [
        {
            "ticker": ticker,
            "statement_kind": kind,
            "period_end": date(year, 12, 31),
            "line_item": item,
            "amount": amount,
        }
        for ticker, years in {
            "a": (2022, 2023),
            "GAP": (2020, 2023),
            "SERVED": (2022, 2023),
        }.items()
        for kind, items in statement_amounts.items()
        for item, amounts in items.items()
        for year, amount in zip(years, amounts)
    ]
    write_table(
        tmp_path,
        "statement_lines",
        [
            line | {"line_id": n, "fetched_at": earlier_ts}
            for n, line in enumerate(lines)
        ],
    )
    write_table(
        tmp_path,
        "info_payloads",
        [
            {
                "payload_id": 1,
                "ticker": "A",
                "fetched_at": earlier_ts,
                "body": '{"marketCap": 800}',
            }
        ],
    )
    fetches = [
        ("A", earlier_ts, 200),
        ("A", later_ts, 403),
        ("GAP", later_ts, 403),
        ("SERVED", earlier_ts, 403),
        ("SERVED", later_ts, 200),
    ]
    columns = ("ticker", "fetched_at", "http_status")
    folder = write_table(
        tmp_path,
        "summary_pages",
        [dict(zip(columns, row), fetch_id=n) for n, row in enumerate(fetches)],
    )

    scores = {
        row.pop("ticker"): row
        for row in collect_as_dicts(
            valuations.quality_scores_from_statements(spark, folder)
        )
    }
    weighted_index_sum = (
        0.92
        + 0.528 * 0.4 / 0.35
        + 0.404 * 1.5
        + 0.892 * 1.2
        + 0.115
        - 0.172
        - 0.327 * 0.8
    )
    assert scores.pop("A") == {
        "period_end": date(2023, 12, 31),
        "f_score": 6,
        "f_signal_count": 8,
        "z_score": pytest.approx(1.2 * 0.2 + 1.4 * 0.6 + 3.3 * 0.15 + 0.6 * 2 + 1.2),
        "z_basis": "equity",
        "m_score": pytest.approx(-4.84 + weighted_index_sum + 4.679 * 0.01),
        "m_index_count": 5,
        "stand_ins": "current_ratio,debt_to_assets,depreciation_rate,leverage,retained_to_assets",
        "z_zone": None,
        "is_suspect": False,
        "block_reason": "status",
    }
    assert [
        (ticker, row["f_signal_count"], row["m_score"])
        for ticker, row in scores.items()
    ] == [("GAP", 3, None)]
    assert (
        valuations.quality_scores_from_statements(
            spark, folder, blocked_only=False
        ).count()
        == 3
    )

    retained_earnings = {
        "statement_kind": "balance_sheet",
        "period_end": date(2023, 12, 31),
        "line_item": "Retained Earnings",
    }
    write_table(
        folder,
        "statement_details",
        [
            dict(
                retained_earnings,
                line_id=1,
                ticker="A",
                amount=300,
                fetched_at=later_ts,
            )
        ],
    )
    retained_scores = (
        valuations.quality_scores_from_statements(spark, folder)
        .filter("ticker = 'A'")
        .first()
    )
    assert retained_scores.z_score == pytest.approx(
        1.2 * 0.2 + 1.4 * 0.3 + 3.3 * 0.15 + 0.6 * 2 + 1.2
    )
    assert (retained_scores.z_basis, retained_scores.z_zone) == (
        "retained_earnings",
        "safe",
    )

    def compute_scores_with_details(details):
        rows = [
            {
                "statement_kind": kind,
                "period_end": date(year, 12, 31),
                "line_item": item,
                "amount": amount,
            }
            for (kind, item), amounts in details.items()
            for year, amount in zip((2022, 2023), amounts)
        ]
        detail_rows = [
            row | {"line_id": n, "ticker": "A", "fetched_at": later_ts}
            for n, row in enumerate(rows)
        ]
        write_table(folder, "statement_details", detail_rows)
        return (
            valuations.quality_scores_from_statements(spark, folder)
            .filter("ticker = 'A'")
            .first()
        )

    # Long-term debt rises while total debt falls, and the current ratio falls while its proxy rises.
    details = {
        ("income", "Depreciation"): (100, 400),
        ("balance_sheet", "Long Term Debt"): (100, 200),
        ("balance_sheet", "Current Liabilities"): (200, 250),
        ("balance_sheet", "Retained Earnings"): (None, 300),
    }
    detailed_scores = compute_scores_with_details(details)
    unchanged_terms = 0.92 + 0.528 * 0.4 / 0.35 + 0.404 * 1.5 + 0.892 * 1.2 - 0.172
    assert (
        detailed_scores.f_score,
        detailed_scores.f_signal_count,
        detailed_scores.stand_ins,
    ) == (4, 8, "")
    assert detailed_scores.m_score == pytest.approx(
        -4.84 + unchanged_terms + 0.115 * 0.2 / 0.5 - 0.327 * 0.45 / 0.3 + 4.679 * 0.01
    )

    partial_debt_scores = compute_scores_with_details(
        details | {("balance_sheet", "Long Term Debt"): (None, 200)}
    )
    assert (partial_debt_scores.f_score, partial_debt_scores.stand_ins) == (
        5,
        "debt_to_assets,leverage",
    )
