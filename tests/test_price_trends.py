"""Tests that price trends shuffle only the required columns and measure the 52-week window in calendar days."""

import re
from datetime import date, datetime, timedelta

from marketloom.plans.prices import price_trends
from tests.support.runs import get_physical_plan
from tests.support.tables import write_table


def day(offset):
    return date(2023, 6, 1) + timedelta(offset)


def test_window_shuffle_includes_only_ticker_date_and_close(spark, awkward_dir):
    *_, last_shuffle = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        get_physical_plan(price_trends(spark, awkward_dir)),
    )
    assert re.findall(r"(\w+)#", last_shuffle) == ["ticker", "bar_date", "close_price"]


def test_52_week_window_boundaries_with_nulls_duplicates_and_retracted_closes(
    spark, tmp_path
):
    closes = [
        ("a", day(0), 8.0),
        ("A", day(363), 1.0),
        ("A", day(364), 2.0),
        ("A", day(365), 4.0),
    ]
    closes += [
        ("A", day(1), 99.0),
        ("A", day(1), None),
        ("A", day(2), float("nan")),
        ("A", day(3), 0.0),
    ]
    closes += [("A", None, 99.0), (None, day(0), 5.0)]
    bars = [
        {
            "bar_id": i,
            "ticker": ticker,
            "bar_date": bar_date,
            "close_price": close,
            "fetched_at": datetime(2024, 7, 1),
        }
        for i, (ticker, bar_date, close) in enumerate(closes)
    ]
    trends_df = price_trends(spark, write_table(tmp_path, "price_bars", bars + bars))
    assert trends_df.drop("mean_50", "mean_200").orderBy(
        "ticker", "bar_date"
    ).collect() == [
        (None, day(0), 5.0, 5.0, 5.0, None, None),
        ("A", day(0), 8.0, 8.0, 8.0, None, None),
        ("A", day(363), 1.0, 8.0, 1.0, None, None),
        ("A", day(364), 2.0, 8.0, 1.0, day(0), -0.75),
        ("A", day(365), 4.0, 4.0, 1.0, day(0), -0.5),
    ]
    assert (
        price_trends(spark, write_table(tmp_path / "empty", "price_bars", [])).collect()
        == []
    )
