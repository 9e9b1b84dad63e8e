"""Generate a small, seeded dataset for all fourteen tables, dense in edge cases, ties, duplicates and hot keys.

All data is synthetic, including the deliberately malformed pages, payloads and URLs.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from marketloom.sources.price_bars import PRICE_COLUMNS
from marketloom.sources.tables import SCHEMAS
from tests.support.tables import write_table

TICKERS = [
    "NA",
    "NULL",
    "0E71",
    "brk.b",
    "BRK.B",
    " PAD",
    "",
    "Émx",
    "😀",
    "￮",
    *(f"T{n}" for n in range(14)),
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.0, -1.0]
SECTORS = [
    "Technology",
    "Technology",
    "Energy",
    "Financial",
    "Utilities",
    "Utilities ",
    "financial",
    "",
    None,
]
INDUSTRIES = ["Chips", "Chips", "Chips", "Oil & Gas", "USA", "", None]
FILTER_CODES = [
    "cap_mega",
    "cap_microover",
    "fa_debteq_u0.7",
    "fa_debteq_u1",
    "fa_eps5years_pos",
    "fa_roa_pos",
    "geo_usa",
]
SORT_ORDERS = [
    "-roa",
    "roa",
    "p/fcf",
    "-p/fcf",
    "ticker",
    "-ticker",
    "-industry",
    "sector",
    "-company_id",
    "pe",
    "--roa",
    "-",
]
VIEW_HEADERS = {
    111: ["No.", "Ticker", "Sector", "Industry", "Market Cap", "Price"],
    121: ["No.", "Ticker", "P/FCF", "Market Cap", "Score"],
    161: ["Ticker", "ROA", "Debt/Eq", "Price", "Variant No"],
    131: ["TICKER", "Insider Trans", "Price_dup", "market cap", "insider trans"],
    141: ["Ticker", "Stray"],
}
EDGE_CASE_CELLS = [
    "-",
    "",
    " 5% ",
    " 7 ",
    "5 %",
    "5%%",
    "1%2",
    "+3",
    ".5",
    "7.",
    "1e2",
    "5F",
    "NaN",
    "1_000",
    "1.2B",
]
METRIC_VALUES = [
    *(
        "$1,234.50",
        "7.0",
        "12%",
        "-$5",
        "$ 5",
        "$ 5",
        "1,2,3",
        ",.5",
        "-,5",
        "0",
        "123456789012345678901",
    ),
    *(
        "$-5",
        "+3",
        ".5",
        "5.",
        "1.2B",
        "8/10",
        "- 5",
        "-$ 5",
        ",",
        "-",
        "",
        "&nbsp;",
        "٣",
        "<b>4</b><i>of 9</i>",
    ),
    *(
        'say "a"\\b',
        "a<!-- c -->b",
        "1<script>2</script>",
        "<table><tr><td class=semi-bold>In</td><td>3</td></tr></table>",
    ),
]
METRIC_LABELS = [
    *(
        "Moat Score",
        "MOAT<br>score",
        "PE Ratio (TTM)",
        "PB Ratio",
        "ROE %",
        "ROE",
        "ROA %",
        "Price-to-Fair-Value",
    ),
    *(
        "Price-to-Graham-Number",
        "Price-to-Lynch-Fair-Value",
        "%%",
        "",
        " ",
        "R&eacute;sultat  (€)",
    ),
]
STATEMENT_ITEMS = {
    "income": [
        "EBIT",
        "ebit",
        "Net Income",
        "NetIncome",
        "Total Revenue",
        "Activité Hors",
        "Oil (Crude)",
        "52WeekChange",
    ],
    "balance_sheet": [
        *(
            "Total Assets",
            "Working Capital",
            "Net Tangible Assets",
            "TotalDebt",
            "Stockholders Equity",
        ),
        *("Net PPE", "NetPPE", "Ticker", " Lead  Gap_ Ab"),
    ],
    "cash_flow": ["Free Cash Flow", "Net Income", "Operating Cash Flow", "😀Ab"],
    "Income": ["EBIT"],
}
DETAIL_ITEMS = {
    "income": [
        "Depreciation",
        "SellingGeneralAndAdministration",
        "Gross Profit",
        "Net Income",
    ],
    "balance_sheet": [
        *(
            "Retained Earnings",
            "Accounts Receivable",
            "Current Assets",
            "current liabilities",
            "Long Term Debt",
        ),
        *("Ordinary Shares Number", "Total Assets"),
    ],
    "cash_flow": ["Depreciation"],
}
SERIES_CATALOG = [
    ("Broad Money Stock", "macro", "MONYQ", True),
    ("Household Mood Index", "macro", "MOODQ", True),
    ("Factory Output Index", "market", "FACTQ", False),
    ("Masse monétaire", "macro", "MONYQ", True),
    ("No Data", "macro", "NONEQ", True),
    ("Broad 400 Index", "market", "^brdq", True),
    ("Bullion", "market", "^BRDQ", False),
    ("Volatility Gauge", "market", "FLAT", True),
    ("C.U. Currency Index", "market", "T1", True),
    ("Oil (Coastal Crude)", "market", "NONEQ", True),
    ("Elsewhere", "other", "MONYQ", True),
]
SERIES_IDS = ["MONYQ", "MONYQ", "MONYQ", "MOODQ", "FACTQ", "monyq", ""]


class _EdgeCaseDataGenerator(random.Random):
    def sometimes(self, probability, alternatives, default):
        return self.choice(alternatives) if self.random() < probability else default

    def ticker(self):
        ticker = self.sometimes(0.67, TICKERS, "HOT")
        return self.sometimes(0.2, [ticker.lower()], ticker)

    def moment(self):
        """Return a timestamp from a small pool to force ties, including Monday midnights and times in the DST gap."""
        day = self.choice(
            [
                date(2023, 6, 5),
                date(2024, 3, 10),
                *(date(2024, month, 2) for month in (5, 9, 12)),
            ]
        )
        return datetime(
            day.year,
            day.month,
            day.day,
            *self.choice([(0, 0), (2, 30), (2, 45), (9, 0), (23, 59)]),
        )

    def number(self, low, high, digits=1):
        return self.sometimes(
            0.15, EDGE_CASE_NUMBERS, round(self.uniform(low, high), digits)
        )

    def landed(self, id_column, rows):
        """Assign IDs in random order and append duplicates to simulate redelivery, repeating one record many times."""
        self.shuffle(rows)
        rows = [{id_column: record_id, **row} for record_id, row in enumerate(rows, 1)]
        return (
            rows
            + self.sample(rows, len(rows) // 8)
            + [self.choice(rows)] * (len(rows) // 5)
        )

    def fundamentals(self):
        metrics = {
            name: self.number(-2, 6, 0)
            for name, data_type in SCHEMAS["companies"].items()
            if data_type == "double"
        }
        return metrics | {
            "sector": self.choice(SECTORS),
            "sector_key": self.choice(
                ["tech", "tech", "tech", "energy", "Tech", "", None]
            ),
            "industry": self.choice(INDUSTRIES),
            "country": self.choice(
                ["USA", "USA", "USA", "usa", "Japan", "United Kingdom", None]
            ),
            "market_cap": self.sometimes(
                0.7, [50e6, 200e9, 300e9], self.number(1e6, 5e9)
            ),
            "debt_eq": self.number(0, 1.2),
            "p_fcf": self.sometimes(
                0.15, EDGE_CASE_NUMBERS, round(self.paretovariate(1.2), 1)
            ),
        }

    def companies(self):
        shared_fundamentals = self.fundamentals() | {
            "industry": "Chips",
            "market_cap": 300e9,
            "roa": 2.0,
            "debt_eq": 0.5,
        }
        return [
            {
                "company_id": company_id,
                "ticker": self.sometimes(0.1, [None], self.ticker()),
                "company_name": self.choice(["Acme", "Zed", None]),
                **self.sometimes(0.2, [shared_fundamentals], self.fundamentals()),
            }
            for company_id in self.sample(range(-50, 900), 300)
        ]

    def company_history(self):
        snapshot_dates = [
            date(2023, 3, 31),
            date(2023, 9, 30),
            date(2024, 3, 31),
            date(2024, 6, 30),
        ]
        rows = [
            {
                "ticker": self.ticker(),
                "snapshot_date": self.choice(snapshot_dates),
                "fetched_at": self.moment(),
            }
            for _ in range(260)
        ]
        return self.landed("snapshot_id", [row | self.fundamentals() for row in rows])

    def screen_requests(self):
        rows = []
        for screen_id in range(1, 70):
            codes = self.sample(FILTER_CODES, self.randint(1, 3))
            codes += self.sometimes(
                0.4,
                [
                    [""],
                    [" geo_usa "],
                    ["fa_moon"],
                    ["GEO_USA"],
                    ["sh_insidertrans_pos"],
                ],
                [],
            )
            filters = ",".join(codes)
            order = self.choice(SORT_ORDERS)
            queries = [
                f"?f={filters}&o={order}",
                f"?f=&%66={filters.replace(',', '%2C').replace(' ', '+')}&f=geo_usa&o&o={order.replace('/', '%2f')}",
                f"?note=5%&x=a|b?f=no&F=no&f={filters}#o=ticker",
                "?f=f%C3%BCr%2=%zz%+1",
                f"#top?f={filters}",
                "?o=roa",
            ]
            rows.append(
                {
                    "screen_id": screen_id,
                    "requested_at": self.moment(),
                    "url": self.sometimes(
                        0.6,
                        [None, ""],
                        "https://screener.example/list" + self.choice(queries),
                    ),
                    "filters": self.sometimes(0.1, [None, "", " , "], filters),
                    "sort_order": self.sometimes(0.15, [None, ""], order),
                    "row_limit": self.choice([None, 0, 0, 1, 3, 10, 50, 80, -1]),
                }
            )
        return rows

    def custom_code(self):
        prefix = self.choice(
            [
                "fa_roa",
                "fa_pe",
                "fa_pb",
                "fa_pfcf",
                "fa_epsyoy",
                "sh_price",
                "sh_insidertrans",
            ]
        )
        low = self.choice(["-2", "-0", "0.5", "1", "1.25"])
        high = self.choice(["1", "3", "4.0", "12", "450"])
        numeric_code = f"{prefix}_{self.choice([f'o{low}', f'u{high}', f'{low}to{high}', 'pos', 'neg'])}"
        named_codes = "cap_mega cap_micro CAP_SMALLUNDER geo_usa geo_unitedkingdom sec_utilities ind_oilgas".split()
        return self.sometimes(
            0.05,
            ["fa_pe_u", "sec_", "fa_pb_u.5", "geo_mars"],
            self.sometimes(0.3, named_codes, numeric_code),
        )

    def custom_screens(self):
        return [
            {
                "screen_id": screen_id,
                "requested_at": self.moment(),
                "filters": ",".join(
                    self.custom_code() for _ in range(self.randint(1, 3))
                ),
                "sort_order": self.choice([None, *SORT_ORDERS]),
                "row_limit": self.choice([None, 0, 1, 10, 51, 80, 2000, -1]),
            }
            for screen_id in range(150)
        ]

    def view_row(self, headers, hot_key_probability):
        cells_by_header = {
            "ticker": self.sometimes(
                hot_key_probability, ["HOT"], self.choice(TICKERS)
            ),
            "sector": self.choice(SECTORS),
            "industry": self.choice(INDUSTRIES),
            "no.": str(self.randint(1, 99)),
            "roa": self.sometimes(0.3, EDGE_CASE_CELLS, f"{self.randint(-2, 4)}.50%"),
            "p/fcf": self.sometimes(
                0.7, EDGE_CASE_CELLS, self.choice(["9.2", "10.5", "1,010.5"])
            ),
            "market cap": self.choice(["1.2B", "300M", "5", "1,2,3"]),
        }
        return [
            cells_by_header.get(
                header.lower(), self.sometimes(0.2, ["-"], str(self.randint(1, 9)))
            )
            for header in headers
        ]

    def view_rows(self):
        rows = []
        for view_code, headers in VIEW_HEADERS.items():
            for _ in range(90 if view_code == 121 else 30):
                cells = list(
                    zip(
                        headers,
                        self.view_row(headers, 0.6 if view_code == 121 else 0.08),
                    )
                )
                cells = (
                    self.sometimes(
                        0.1,
                        [
                            [("Ticker", None)],
                            [(None, "x"), ("", "y")],
                            [("Price", None)],
                        ],
                        [],
                    )
                    + cells
                )
                cell_structs = [
                    {"header": header, "cell": cell} for header, cell in cells
                ]
                rows.append(
                    {
                        "view_code": view_code,
                        "cells": self.sometimes(
                            0.15,
                            [None, [], cell_structs[2:], [None, *cell_structs]],
                            cell_structs,
                        ),
                    }
                )
        return self.landed("row_id", rows)

    def screener_body(self, view_code):
        headers = self.sometimes(
            0.1, [VIEW_HEADERS[view_code][:-1]], VIEW_HEADERS[view_code]
        )
        cell_end_tag, row_end_tag = self.sometimes(0.3, [("", "")], ("</td>", "</tr>"))
        rows = (
            "<tr>" + "".join(f"<th> {header}</th>" for header in headers) + row_end_tag
        )
        for _ in range(self.choice([0, 1, 4, 6, 8])):
            cells = self.view_row(headers, 0.1)
            cell_template = self.choice(
                [
                    "{}",
                    '<a title="x > 1">{}</a>',
                    "\n {}&nbsp;",
                    "{}<!-- <td>no</td> -->",
                ]
            )
            cells = self.sometimes(0.15, [cells[:2], [*cells, "extra"], []], cells)
            rows += (
                "<TR>"
                + "".join(
                    f"<td>{cell_template.format(cell or '')}{cell_end_tag}"
                    for cell in cells
                )
                + row_end_tag
            )
        table_template = self.choice(
            [
                '<div id="screener-table"><table>{}</table></div>',
                "<TABLE class=grid ID=screener-table><tbody>{}</tbody></TABLE>",
                "<div id='screener-table'><table><tr><td>Menu<td><table>{}</table></td></tr></table></div>",
            ]
        )
        table_template = self.sometimes(
            0.08, ['<div id="screener-table"></div><table>{}</table>'], table_template
        )
        page_count = self.sometimes(
            0.3, ["0", "…", " <b>3</b> ", "99999999999", "٣", "+2"], "2"
        )
        page_links = "".join(
            f'<a class="nav screener-pages">{text}</a>'
            for text in self.sometimes(0.2, ["1"], [page_count, "next"])
        )
        decoy = "<script>'<div id=screener-table><a class=screener-pages>7</a>'</script><p id=screener-table-menu></p>"
        body = f"<html><body>{decoy}{table_template.format(rows)}{page_links}<a class=screener-pages-help>9</a></body></html>"
        return self.sometimes(
            0.12, [None, "", body[: body.rfind(">", 0, len(body) * 2 // 3) + 1]], body
        )

    def screener_pages(self):
        rows = [
            {
                "screen_id": screen_id,
                "view_code": view_code,
                "page_offset": offset,
                "fetched_at": self.moment(),
            }
            for screen_id in [*range(1, 17), 500]
            for view_code in VIEW_HEADERS
            for offset in (0, 1, 21, self.choice([-19, 7, 41, 61]))
            for _ in range(self.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2]))
        ]
        return self.landed(
            "page_id",
            [row | {"body": self.screener_body(row["view_code"])} for row in rows],
        )

    def summary_body(self):
        row_templates = [
            '<tr><td class="semi-bold">{}</td><td>{}</td></tr>',
            "<tr><TD CLASS='x semi-bold'> {}</TD><th>?</th><td>{}</td><td>more</td></tr>",
            "<tr><td class=semi-bold>{}<td>{}",
        ]
        edge_case_templates = [
            '<tr><td class="semi-bold">{}</td></tr><tr><td>{}</td></tr>',
            '<tr><td class="semi-bolder" title="semi-bold">{}</td><td>{}</td></tr>',
            '<tr><td class="semi-bold">{}</td><td class="semi-bold">{}</td><td>1</td></tr>',
        ]
        rows = "".join(
            self.sometimes(
                0.15, edge_case_templates, self.choice(row_templates)
            ).format(
                self.choice(METRIC_LABELS),
                self.sometimes(0.4, METRIC_VALUES, self.choice(["1", "1", "1", "1.0"])),
            )
            for _ in range(self.choice([0, 1, 14, 20, 25]))
        )
        body = f"<style>td.semi-bold {{}}</style><!-- <td class=semi-bold>A</td><td>1</td> --><table>{rows}</table>"
        return self.sometimes(
            0.15,
            [
                None,
                body + "Just a moment...",
                "<p id=cf-browser-verification>",
                "just a moment",
            ],
            body,
        )

    def summary_pages(self):
        rows = [
            {
                "ticker": self.ticker(),
                "fetched_at": self.moment(),
                "http_status": self.sometimes(0.12, [403, 503, None], 200),
                "body": self.summary_body(),
            }
            for _ in range(140)
        ]
        return self.landed("fetch_id", rows)

    def info_body(self):
        edge_case_values = [
            None,
            "12.5",
            "true",
            "[1]",
            "",
            True,
            7,
            2.5,
            [1, {"z": 1, "a": 'é"\\'}],
            {"b": [], "a": None},
        ]
        officers = [
            {"name": "A. Example", "title": "Chair", "age": 50, "totalPay": 10},
            {"name": 5, "title": None, "age": "50", "totalPay": 1.0},
            *({}, None, 3, '{"name": "text"}', [{"name": "nested"}]),
        ]
        sector, products = self.choice(
            [
                ("tech", "chips and code"),
                ("energy", "oil and gas"),
                ("", "oil and code"),
            ]
        )
        fields = [
            ("uuid", self.sometimes(0.7, ["", None, 5], f"r{self.randint(1, 14)}")),
            ("sectorKey", sector),
            (
                "longBusinessSummary",
                self.sometimes(0.2, ["", "…"], f"Sells {products}."),
            ),
            ("companyOfficers", self.choices(officers, k=self.randint(0, 4))),
            ("fullTimeEmployees", 12),
            *(
                (key, " Acme\n")
                for key in (
                    "longName",
                    "zip",
                    "country",
                    "ShortName",
                    "short_name",
                    "",
                    "yield (5Y)",
                )
            ),
            *(
                (key, self.randint(-1, 9))
                for key in (
                    "enterpriseValue",
                    "bookValue",
                    "book_value",
                    "Trailing Eps",
                )
            ),
            *(
                (key, self.randint(-4, 9) / 4)
                for key in (
                    "trailingEps",
                    "earningsGrowth",
                    "currentPrice",
                    "trailingPE",
                )
            ),
            ("marketCap", self.choice([10**7, 10**9, 10**22])),
        ]
        fields = self.sample(fields, len(fields) - 1) + self.sample(fields, 2)
        serialized_fields = (
            f"{json.dumps(key)} : {json.dumps(self.sometimes(0.1, edge_case_values, value))}"
            for key, value in fields
        )
        body = " {" + ", ".join(serialized_fields) + "}\n"
        return self.sometimes(
            0.2,
            [
                None,
                "",
                "{}",
                "[]",
                "null",
                f"[{body}]",
                body[:50],
                body + "x",
                body + body,
                '{},{}],"z":[1',
            ],
            body,
        )

    def info_payloads(self):
        rows = [
            {
                "ticker": self.ticker(),
                "fetched_at": self.moment(),
                "body": self.info_body(),
            }
            for _ in range(120)
        ]
        return self.landed("payload_id", rows)

    def statement_details(self):
        return self.statement_lines(DETAIL_ITEMS)

    def statement_lines(self, items_by_kind=STATEMENT_ITEMS):
        periods = [
            date(2020, 12, 31),
            date(2021, 12, 31),
            date(2022, 12, 31),
            *[date(2023, 12, 31)] * 3,
        ]
        rows = [
            {
                "ticker": self.ticker(),
                "statement_kind": kind,
                "period_end": self.sometimes(
                    0.02, [None, None, date(2024, 6, 30)], self.choice(periods)
                ),
                "line_item": self.sometimes(0.04, [None, ""], item),
                "amount": self.number(-1, 4, 0),
                "fetched_at": self.moment(),
            }
            for kind, items in items_by_kind.items()
            for item in items * 130
        ]
        return self.landed("line_id", rows)

    def price_bars(self):
        days = [date(2022, 12, 28) + timedelta(n) for n in range(6)]
        days += [date(2025, 1, 3) - timedelta(n) for n in range(330)]
        bar_counts = {
            "^BRDQ": 500,
            "^brdq": 300,
            "FLAT": 250,
            "T1": 300,
            "hot": 300,
            "T2": 200,
            "NA": 30,
            "": 1,
        }
        rows = []
        for ticker, count in bar_counts.items():
            for day in self.choices(days[3:-9] if "^" in ticker else days, k=count):
                prices = {
                    name: 5.0 if ticker == "FLAT" else self.number(8, 12)
                    for name in PRICE_COLUMNS
                }
                bar = {
                    "ticker": ticker,
                    "bar_date": self.sometimes(0.02, [None], day),
                    "fetched_at": self.moment(),
                }
                rows.append(
                    bar | prices | {"volume": self.choice([None, 0, 10, 2**40])}
                )
        return self.landed("bar_id", rows)

    def macro_body(self):
        dates = [
            "2022-12-31",
            "2023-01-01",
            "2023-03-11",
            "2024-03-10",
            "2024-05-06",
            "2024-09-01",
            "2024-12-31",
            "2025-01-01",
        ]
        edge_case_dates = [
            None,
            "2023-02-30",
            "2024-1-5",
            "2024-01-05T00:00",
            " 2024-01-05",
            "2024",
            20240105,
            "0000-01-01",
        ]
        edge_case_values = [
            ".",
            ".",
            ".",
            "",
            None,
            "NaN",
            "1,204.5",
            " 5.0 ",
            " 5",
            5,
            2.5,
            "-1e2",
            "0",
            "5D",
            True,
            {"a": 1},
        ]
        observations = [
            {
                "date": self.sometimes(0.15, edge_case_dates, self.choice(dates)),
                "value": self.sometimes(
                    0.5, edge_case_values, self.choice(["5", "5", "6"])
                ),
            }
            for _ in range(self.randint(0, 9))
        ]
        body = json.dumps(
            {
                "count": 1,
                "observations": self.sometimes(0.15, [[3], [None], ["x"], [[]]], [])
                + observations,
            }
        )
        malformed_bodies = [
            None,
            "",
            "<html>",
            "{}",
            '{"observations": {}}',
            f"[{body}]",
            body[:-1],
            body + "]",
            body.replace('"', "'"),
        ]
        return self.sometimes(0.15, malformed_bodies, body)

    def macro_payloads(self):
        rows = [
            {
                "series_id": self.choice(SERIES_IDS),
                "fetched_at": self.moment(),
                "body": self.macro_body(),
            }
            for _ in range(140)
        ]
        return self.landed("response_id", rows)

    def macro_requests(self):
        def make_series_entry():
            entry = {
                "display_name": self.choice(["A", "a", "B", "", None]),
                "series_id": self.choice([*SERIES_IDS, "?", None]),
            }
            return self.sometimes(0.1, [None], entry)

        return [
            {
                "request_id": request_id,
                "requested_at": self.moment(),
                "series_list": self.sometimes(
                    0.3,
                    [None, [], [None]],
                    [make_series_entry() for _ in range(self.randint(1, 5))],
                ),
                "look_back_years": self.choice([None, -1, 0, 1, 1, 2, 2**31 - 1]),
                "latest_only": self.choice([None, False, True]),
            }
            for request_id in range(50)
        ]

    def series_catalog(self):
        return [dict(zip(SCHEMAS["series_catalog"], entry)) for entry in SERIES_CATALOG]


def write_edge_case_tables(folder, seed):
    for table_name in SCHEMAS:
        write_table(
            folder,
            table_name,
            getattr(_EdgeCaseDataGenerator(f"{table_name} {seed}"), table_name)(),
        )
    return str(folder)
