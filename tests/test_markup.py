"""Tests for parsing cells and links from HTML. All pages are synthetic, and some are intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.functions.markup import read_links, read_pairs, read_table
from tests.support import plain_html

ROWS_HTML = "<tr><th>Name</th></tr><tr><td>A</td></tr><tr><td>B</td></tr>"


def table(body):
    return read_table(body, "screener-table", "ticker")


@pytest.mark.parametrize(
    "body",
    [
        f"<TABLE ID=screener-table>{ROWS_HTML}</TABLE>",
        f"<div title='a > b' id='screener-table'><div></div><table><tr><td>Menu</td></tr></table><table>{ROWS_HTML}</table>",
        f"<script>'<p id=screener-table></p>'</script><table id=screener-table>{ROWS_HTML}",
        f"<!-- <p id=screener-table></p> --><table id=screener-table>{ROWS_HTML}",
        f"<p data-id=screener-table title=' id=screener-table'></p><table id=screener-table>{ROWS_HTML}",
        "<table id=screener-table><thead><tr><th>Name<tbody><tr><td>A</div><tr><td>B",
        '<table id=screener-table><tr><th>Name<tr><td>&#65;<tr><td> <b>B</b>&nbsp;<td title="cut > off',
    ],
)
def test_finds_result_table_despite_false_matches_and_unclosed_tags(body):
    assert table(body) == [["Name"], ["A"], ["B"]]


def test_single_row_table_requires_ticker_header():
    assert table("<table id=screener-table><tr><th>TICKER<tr><td>NA") == [
        ["TICKER"],
        ["NA"],
    ]
    assert table("<table id=screener-table><tr><th>Name<tr><td>NA") == []


def test_searches_only_first_container():
    assert (
        table(
            f"<div id=screener-table></div><table id=screener-table>{ROWS_HTML}</table>"
        )
        == []
    )


def test_links_require_exact_class_match():
    body = "<a class='nav pager'> <b>1</b>2 </a><a class=pager-help>9</a><a class=pager>&hellip;"
    assert read_links(body, "pager") == ["12", "…"]


def test_labels_pair_with_siblings_only():
    body = (
        "<table><tr><td class=k><a>Moat</a><b>Score</b></td><th>?</th><td class=k>6 < 7</td><td></td></tr>"
        "<tr><td class=k>Alone</td></tr><tr><td class=k> </td><td>unlabelled</td></tr>"
        "<tr><td class=k>Range</td><td><table><tr><td class=k>low</td><td>a  b</td></tr></table></td></tr></table>"
    )
    assert read_pairs(body, "k") == [
        ("Moat Score", "6 < 7"),
        ("6 < 7", ""),
        ("Range", "low a  b"),
        ("low", "a  b"),
    ]


@pytest.mark.parametrize(
    "junk",
    ["<a ", "<!--", "<script>", '<a b="', "<div>", "&#" + "9" * 50, "<b></i>", "<td>"],
)
def test_long_malformed_pages_parse_in_linear_time(junk):
    start = time.process_time()
    read_pairs("<table><tr><td class=k>x</td><td>" + junk * 50_000, "k")
    assert time.process_time() - start < 5


def test_oversized_numeric_character_reference_is_kept_as_text():
    assert read_pairs("<td class=k>x<td>&#" + "9" * 5000, "k") == [
        ("x", "&#" + "9" * 5000)
    ]


def _table_strategy(content):
    cell = st.builds(
        "<{0}{1}>{2}{3}".format,
        st.sampled_from(["td", "td", "TD", "th"]),
        st.sampled_from(
            [
                "",
                " class=semi-bold",
                " CLASS='a semi-bold'",
                ' class="semi-bolder" title="1 > 0"',
            ]
        ),
        content,
        st.sampled_from(["</td>", "</td>", ""]),
    )
    row = st.builds(
        "<tr>{}{}".format,
        st.lists(cell, max_size=3).map("".join),
        st.sampled_from(["</tr>\n", ""]),
    )
    return st.builds(
        "<table{}>{}</table>".format,
        st.sampled_from(["", " id=screener-table"]),
        st.lists(row, max_size=4).map("".join),
    )


_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [
            "Ticker",
            " a ",
            "1",
            "&amp;",
            "&nbsp;",
            "<br>",
            "<b>x</b>",
            "<i>",
            "<!-- <td> -->",
            "<style>td</style>",
        ]
    ),
    max_size=3,
).map("".join)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    _table_strategy(_TEXT_STRATEGY | _TEXT_STRATEGY | _table_strategy(_TEXT_STRATEGY))
)
def test_generated_pages_match_reference_parser(body):
    assert read_pairs(body, "semi-bold") == plain_html.parse_label_pairs(body)
    assert table(body) == plain_html.parse_result_table(body)
