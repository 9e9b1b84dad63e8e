"""Example-based tests for column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from marketloom.functions import arrays, dates, json_text, numbers, text
from marketloom.sources.macro_payloads import parse_payloads, extract_observations


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over one or more columns against ``(input, expected)`` cases."""

    def assert_cases(expression, schema, cases):
        input_df = spark.createDataFrame(
            [args if isinstance(args, tuple) else (args,) for args, _ in cases], schema
        )
        results = input_df.select(expression(*map(col, input_df.columns))).collect()
        assert [(args, row[0]) for (args, _), row in zip(cases, results)] == list(cases)

    return assert_cases


def test_snake_case_splits_words_but_not_acronyms(check):
    cases = {
        "Total Revenue": "total_revenue",
        "trailingEps": "trailing_eps",
        "trailingPE": "trailingpe",
        "Net PPE": "net_ppe",
        "52WeekChange": "52_week_change",
        "Oil (Crude)": "oil___crude_",
        "A & Bc": "a____bc",
        "": "",
    }
    check(text.snake_case, "label string", cases.items())


def test_slug_collapses_symbols(check):
    cases = {
        "Price-to-Fair-Value": "price_to_fair_value",
        "ROE %": "roe",
        "PE Ratio (TTM)": "pe_ratio_ttm",
        "%%": "",
    }
    check(text.slug, "label string", cases.items())


def test_fill_template_preserves_percent_signs_and_rejects_unknown_placeholders(check):
    check(
        lambda value: text.fill_template("a%20{x}/{x}", x=value),
        "x int",
        [(7, "a%207/7")],
    )
    with pytest.raises(ValueError, match="symbol"):
        text.fill_template("{symbol}", ticker=lit("A"))


def test_parse_cell_is_strict_and_does_not_scale_percentages(check):
    cases = {
        "+3": 3.0,
        ".5": 0.5,
        "7.": 7.0,
        "1e2": 100.0,
        " 12%% ": 12.0,
        "\x1f\t4\u3000": 4.0,
    }
    cases |= dict.fromkeys(
        [
            "-",
            "",
            ".",
            "1.2B",
            "5F",
            "NaN",
            "Infinity",
            "1_000",
            "1,204.50",
            "5 %",
            "5\n%",
            "٣",
            None,
        ]
    )
    check(numbers.parse_cell, "cell string", cases.items())
    is_number_cases = {cell: number is not None for cell, number in cases.items()}
    check(
        numbers.is_number_cell,
        "cell string",
        (is_number_cases | {"\u3000\n1%\x1f": True, None: None}).items(),
    )


def test_division_by_zero_uses_numerator_sign(check):
    cases = [
        ((5.0, 0.0), math.inf),
        ((5.0, -0.0), math.inf),
        ((-5.0, 0.0), -math.inf),
        ((0.0, 0.0), None),
        ((math.inf, math.inf), None),
        ((None, 0.0), None),
        ((10.0, 100.0), 0.1),
    ]
    check(numbers.divide, "a double, b double", cases)


def test_correlation_and_slope_are_null_for_constants_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr(
        "id % 97 AS key", "0.1d * (id % 97) AS constant", "sin(id) AS moving"
    )
    stats_df = df.groupBy("key").agg(
        numbers.correlation("moving", "constant"),
        numbers.regression_slope("moving", "constant"),
    )
    assert {row[1:] for row in stats_df.collect()} == {(None, None)}


def test_is_object_accepts_only_single_valid_json_object(check):
    cases = dict.fromkeys(
        ["{}", ' {"a": [1, {"b": null}], "a": 2}\n', '{"unused": {"x": 1}}'], True
    )
    cases |= dict.fromkeys(
        [
            None,
            "",
            "null",
            "[]",
            "[{}]",
            '"{}"',
            '{"a": 1',
            "{}x",
            "{}{}",
            "{},{}",
            "{}]}",
        ],
        False,
    )
    cases |= dict.fromkeys(["{'a': 1}", '{"a": NaN}', '{"a": 1,}'], False)
    cases |= dict.fromkeys(
        ['{"a":1},{"b":2}],"z":[1', '1],"items":[{},{"a":1}', '{},{}],"z":[{}'], False
    )
    check(json_text.is_object, "body string", cases.items())


def test_json_members_preserve_order_duplicate_keys_and_types(check):
    long_text = 'a\\"' * 100_000
    body = (
        '{"b": "12", "b": 12, "a": {"z": [1, "x"], "y": null}, "t": "'
        + long_text
        + '", "n": null}'
    )
    expected = [
        ("b", "string", "12"),
        ("b", "number", "12"),
        ("a", "object", '{"z":[1,"x"],"y":null}'),
        ("t", "string", 'a"' * 100_000),
        ("n", "null", None),
    ]
    check(json_text.members, "body string", [(body, expected)])


def test_json_numbers_preserve_source_text(check):
    body = '{"huge": 1e400, "|": "1|", "in": [12345678.5, {"|": -1E400}, "|2", "3|", "\\"4|\\""], "no": false}'
    expected = [
        ("huge", "number", "1e400"),
        ("|", "string", "1|"),
        ("in", "array", '[12345678.5,{"|":-1E400},"|2","3|","\\"4|\\""]'),
        ("no", "boolean", "false"),
    ]
    check(json_text.members, "body string", [(body, expected)])
    check(
        lambda body_col: json_text.get_number(json_text.members(body_col)[0]),
        "body string",
        [(body, math.inf)],
    )


def test_quoted_and_unquoted_observations_parse_to_same_value(spark):
    values = [
        "1e400",
        '"1e400"',
        "-1e400",
        "12345678.5",
        '"12345678.5"',
        '"\\"Infinity\\""',
    ]
    bodies = [
        '{"observations": [{"date": "2024-01-01", "value": %s}]}' % value
        for value in values
    ]
    payloads_df = spark.createDataFrame(
        enumerate(bodies), "response_id long, body string"
    )
    parsed_df = parse_payloads(
        payloads_df.selectExpr("*", "'A' AS series_id", "0 AS fetched_at")
    )
    actual = [
        row.obs_value
        for row in extract_observations(parsed_df).orderBy("response_id").collect()
    ]
    assert actual == [math.inf, math.inf, -math.inf, 12345678.5, 12345678.5, None]


def test_spellings_lists_all_ticker_case_variants():
    assert sorted(text.spellings("^SS1")) == sorted(
        [f"^{a}{b}1" for a in "Ssſ" for b in "Ssſ"] + ["^ß1"]
    )


@pytest.mark.parametrize("values", [[], [2], [1, 2, 2, 2, 5], list(range(8))])
def test_bisect_right_counts_values_at_or_below_target(check, values):
    cases = [
        (target, sum(value <= target for value in values)) for target in range(-1, 10)
    ]
    check(
        lambda x: arrays.bisect_right(
            arrays.constant_array(values, "int"), len(values), x
        ),
        "x int",
        cases,
    )


def test_lookback_window_ignores_leap_days_unlike_trailing_periods(check):
    as_of = date(2024, 3, 1)
    days = [
        date(2022, 2, 28),
        date(2022, 3, 1),
        date(2022, 3, 2),
        date(2024, 3, 1),
        date(2024, 3, 2),
    ]
    check(
        lambda day: dates.in_lookback_window(day, as_of, 2),
        "day date",
        list(zip(days, [False, False, True, True, False])),
    )
    for period, expected in {
        "2y": [False, True, True, True, False],
        "24mo": [False, True, True, True, False],
        "ytd": [False, False, False, True, False],
        "max": [True, True, True, True, False],
    }.items():
        bounds = dates.trailing_period_bounds(as_of, period)
        check(
            lambda day: dates.in_range(day, *bounds),
            "day date",
            list(zip(days, expected)),
        )
    with pytest.raises(ValueError, match="fortnight"):
        dates.trailing_period_bounds(as_of, "fortnight")


def test_hour_start_ignores_session_timezone_dst_gap(check):
    check(
        dates.hour_start,
        "moment timestamp_ntz",
        [(datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2))],
    )
