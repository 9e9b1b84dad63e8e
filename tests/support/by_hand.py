"""Pure-Python, row-by-row reference logic for computing the expected output of jobs that read HTML or ordered JSON."""

import itertools
import json
import math
import re
from collections import defaultdict

import duckdb

from marketloom.definitions import definition

VIEW_CODES = (111, 121, 161, 131)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def number(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else None
    )


def parse_cell_number(cell):
    return None if cell is None else number(cell.strip().rstrip("%"))


def average_ranks(values, groups=None, descending=False):
    groups = groups or [""] * len(values)
    pairs_by_group = group_rows(
        (pair for pair in zip(values, groups) if None not in pair), lambda pair: pair[1]
    )
    positions = defaultdict(list)
    for pairs in pairs_by_group.values():
        for position, pair in enumerate(sorted(pairs, reverse=descending), 1):
            positions[pair].append(position)
    mean_ranks = {
        pair: sum(tied_positions) / len(tied_positions)
        for pair, tied_positions in positions.items()
    }
    return [mean_ranks.get(pair) for pair in zip(values, groups)]


def to_snake_case(label):
    key = ""
    for index, character in enumerate(label):
        if index and re.match("[A-Z][a-z]", label[index:]) and label[index - 1] != "_":
            key += "" if re.search(r"\w \Z", label[:index]) else "_"
        key += character.lower() if character.isascii() and character.isalnum() else "_"
    return key


def nan_to_none(value):
    return None if value is None or math.isnan(value) else value


def safe_divide(numerator, divisor):
    if numerator is None or divisor is None:
        return None
    return (
        nan_to_none(numerator / divisor)
        if divisor
        else math.copysign(math.inf, numerator) if numerator else None
    )


def parse_typed_value(raw):
    if raw in ("", "-"):
        return "missing", None, None
    if re.fullmatch(r"-?\$?\s*[0-9,]+(\.[0-9]+)?%?", raw):
        value = number(re.sub("[$,%]", "", raw).strip())
        if value is not None:
            return "float" if "." in raw else "int", value, None
    return "text", None, raw


def _to_compact_json(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=",:", ensure_ascii=False)
    )


def _filter_by_type(value, *types):
    return value if type(value) in types else None


def _json_number(value):
    return float(value) if type(value) in (int, float) else None


def get_filter_predicate(code):
    """Return the company predicate for a filter code, or None if the code is unknown."""
    cap_floors = {
        "nano": 0,
        "micro": 50e6,
        "small": 300e6,
        "mid": 2e9,
        "large": 10e9,
        "mega": 200e9,
    }
    cap_ceilings = dict(zip(cap_floors, list(cap_floors.values())[1:]))
    columns = {
        "fa_roa": "roa",
        "fa_roe": "roe",
        "fa_pfcf": "p_fcf",
        "fa_debteq": "debt_eq",
        "cap": "market_cap",
    }
    columns |= {
        "fa_eps5years": "eps_past_5y",
        "sh_insidertrans": "insider_trans",
        "sh_price": "current_price",
    }
    columns |= {
        "fa_epsyoy": "earnings_growth",
        "fa_pe": "trailing_eps",
        "fa_pb": "book_value",
    }
    family, _, condition = code.rpartition("_")

    def get_metric(company):
        value, price = (
            math.nan if company[c] is None else company[c]
            for c in (columns[family], "current_price")
        )
        if family in ("fa_pe", "fa_pb"):
            return (
                price / value
                if math.isfinite(price) and 0 < value < math.inf
                else math.nan
            )
        return value * 100 if family == "fa_epsyoy" else value

    if code == "geo_usa":
        return lambda company: company["country"] == "USA"
    label_column = {"geo": "country", "sec": "sector", "ind": "industry"}.get(family)
    if label_column and re.fullmatch("[a-z0-9]+", condition):
        return (
            lambda company: re.sub(
                "[^a-z0-9]", "", (company[label_column] or "").lower()
            )
            == condition
        )
    if family == "cap":
        checks = {"mega": lambda x: x >= 200e9}
        for size, ceiling in cap_ceilings.items():
            checks[size] = (
                lambda x, size=size, ceiling=ceiling: cap_floors[size] <= x < ceiling
            )
            if size != "nano":
                checks[f"{size}over"] = lambda x, size=size: x > cap_floors[size]
                checks[f"{size}under"] = lambda x, ceiling=ceiling: x < ceiling
    else:
        bounds = [
            float(bound) for bound in re.findall(r"-?[0-9]+(?:\.[0-9]+)?", condition)
        ]
        condition = re.sub(r"-?[0-9]+(\.[0-9]+)?", "N", condition)
        checks = {
            "pos": lambda x: x > 0,
            "neg": lambda x: x < 0,
            "NtoN": lambda x: bounds[0] <= x <= bounds[1],
        }
        checks |= {"oN": lambda x: x > bounds[0], "uN": lambda x: x < bounds[0]}
    return (
        (lambda company: checks[condition](get_metric(company)))
        if family in columns and condition in checks
        else None
    )


def sort_rows(rows, order):
    """Stably sort rows by the ``order`` field (descending if prefixed with ``-``), with nulls and NaNs last."""
    field = order.removeprefix("-")
    present = [
        row for row in rows if row.get(field) is not None and row[field] == row[field]
    ]
    missing = [
        row for row in rows if row.get(field) is None or row[field] != row[field]
    ]
    return sorted(present, key=lambda row: row[field], reverse=order != field) + missing


def classify_json_value(value):
    kinds = {
        int: "number",
        float: "number",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    kind = kinds.get(type(value), "nested")
    return (
        kind,
        _json_number(value),
        None if kind == "number" else _to_compact_json(value),
    )
