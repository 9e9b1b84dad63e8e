"""Sorting and limiting screens, and scoring them by factor ranks."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from marketloom.functions.numbers import parse_cell
from marketloom.functions.text import empty_to_null
from marketloom.operators import filters
from marketloom.operators.field_types import (
    cautious_rule,
    infer_majority_types,
    with_inferred_types,
)
from marketloom.operators.joins import Facts
from marketloom.operators.ordering import (
    RankSpec,
    with_row_number,
    with_ranks_and_row_number,
)
from marketloom.operators.records import top_n_per_key, without_nan
from marketloom.operators.selection import ascending_sort_keys, top_k_with_ties
from marketloom.operators.views import (
    MERGED_KEY,
    MaterializedViews,
    merged_cells,
    layout_cell_sql,
)
from marketloom.runtime import MAX_GROUP_ROWS, get_limit

# Sectors whose balance sheets make return on assets meaningless as a comparison.
EXCLUDED_SECTORS = ("Financial", "Utilities")

# Scoring fields, each with the sort direction that ranks it from best to worst.
SCORING_FACTORS = {"roa": "descending", "p/fcf": "ascending"}

# Up to this limit, each task selects its own top rows, which avoids a full sort.
_MAX_TOP_ROWS = 10_000
# Up to this limit, Spark applies the same optimization to each window partition.
_MAX_TOP_ROWS_PER_SCREEN = 1000
_SORT_STRATEGIES = ("top", "whole", "selected", "sliced")


def take_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int | None
) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``order_by`` order, numbered in ``row_position``.

    A limit of 0 or None returns all rows. For any limit, only the returned rows and their ties are sorted.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"a limit cannot be negative: {limit}")
    if limit and limit <= _MAX_TOP_ROWS:
        df = df.orderBy(*order_by).limit(limit)
    elif limit:
        df = top_k_with_ties(df, struct(*order_by), lit(limit))
    numbered = with_row_number(df, order_by)
    return numbered.filter(col("row_position") <= limit) if limit else numbered


def screen_companies(
    companies: DataFrame,
    filter_codes: str | Sequence[str],
    sort_order: str,
    limit: int | None,
) -> DataFrame:
    """Screen the typed fundamentals: filter, sort by a column (prefix ``-`` for descending), then apply the limit."""
    field = sort_order.removeprefix("-").replace("/", "_")
    if field not in companies.columns:
        raise ValueError(f"unknown sort order {sort_order!r}")
    matches = without_nan(
        companies.filter(filters.all_conditions(filter_codes))
    ).withColumn("ticker", lower("ticker"))
    sort_keys = ascending_sort_keys(
        col(field), dict(companies.dtypes)[field], sort_order.startswith("-")
    )
    return take_top_rows(
        matches, [*sort_keys, *ascending_sort_keys(col("ticker")), "company_id"], limit
    )


def run_screens(requests: DataFrame, view_rows: DataFrame) -> DataFrame:
    """Return each resolved request's selected merged rows as ``row_position``, ``ticker``, ``cells`` and ``types``.

    Type inference and sorting cover all of a screen's rows before the limit is applied, so the limit affects neither
    field types nor which rows come first. Only the sort field's cell is extracted before the limit.
    """
    results = _select_screen_variants(requests, view_rows).withColumn(
        "cells", merged_cells()
    )
    types_sql = "map_from_arrays(layout.field, layout.typed_as) AS types"
    return results.selectExpr(
        "screen_id", "requested_at", "row_position", "ticker", "cells", types_sql
    )


def run_screens_as_cells(requests: DataFrame, view_rows: DataFrame) -> DataFrame:
    """Return the ``run_screens`` results in long format, without building a map.

    There is one row per ``field_name``, with its value in ``num_value`` or ``text_value``.
    """
    keys = ("screen_id", "row_position", "ticker")
    cell_sql = f"{layout_cell_sql('entry')} AS cell"
    entries = _select_screen_variants(requests, view_rows).selectExpr(
        *keys, "parts", "explode(layout) AS entry"
    )
    cells = entries.selectExpr(
        *keys,
        "entry.field AS field_name",
        "entry.typed_as = 'text' AS is_text",
        cell_sql,
    )
    parsed = cells.withColumn("num_value", parse_cell(expr("if(is_text, NULL, cell)")))
    return parsed.selectExpr(
        *keys, "field_name", "num_value", "if(is_text, cell, NULL) AS text_value"
    )


def _select_screen_variants(requests: DataFrame, view_rows: DataFrame) -> DataFrame:
    """Return the variants within each screen's row limit, joined with the screen's ``layout``."""
    views = MaterializedViews(view_rows)
    sort_order = col("sort_order")
    typed_requests = infer_majority_types(views).join(requests, "screen_id")
    typed_requests = typed_requests.withColumns(
        {
            "sort_field": filters.sort_field(sort_order),
            "descends": filters.descends(sort_order),
        }
    )
    strategy_sql = f"""CASE WHEN row_limit BETWEEN 1 AND {_MAX_TOP_ROWS_PER_SCREEN} THEN 'top'
                   WHEN most_rows <= {get_limit(requests, MAX_GROUP_ROWS)} THEN 'whole'
                   WHEN row_limit BETWEEN 1 AND most_rows - 1 THEN 'selected'
                   ELSE 'sliced' END"""
    screens = Facts.store(
        typed_requests.selectExpr(
            *("screen_id", "requested_at", "layout", "descends", "sort_field"),
            "coalesce(nullif(row_limit, 0), most_rows) AS row_limit",
            f"{strategy_sql} AS way",
            "get(filter(layout, entry -> entry.field = sort_field), 0) AS sort_entry",
        ),
        *(
            expr(f"max(if(way = '{name}', row_limit, NULL))")
            for name in _SORT_STRATEGIES
        ),
    )
    variants = _with_sort_keys(views, screens)
    strategies = [
        (name, limit)
        for name, limit in zip(_SORT_STRATEGIES, screens.measures)
        if limit
    ] or [("top", 1)]
    selected = reduce(
        DataFrame.union,
        (_sort_and_limit_variants(variants, *args) for args in strategies),
    )
    return screens.part("screen_id", "requested_at", "layout").join(
        selected, ["screen_id"]
    )


def _with_sort_keys(views: MaterializedViews, screens: Facts) -> DataFrame:
    variants = views.variants(
        screens.part(
            "screen_id", "way", "row_limit", "descends", "sort_field", "sort_entry"
        )
    )
    cell = layout_cell_sql("sort_entry")
    number = parse_cell(expr(f"if(sort_entry.typed_as = 'number', {cell}, NULL)"))
    text = expr(
        f"CASE WHEN sort_field = 'ticker' THEN ticker WHEN sort_entry.typed_as = 'text' THEN {cell} END"
    )
    sort_keys = filters.sort_keys(number, text, col("descends"))
    return variants.withColumns(sort_keys).selectExpr(
        *MERGED_KEY, "parts", "way", "row_limit", *sort_keys
    )


def _sort_and_limit_variants(
    variants: DataFrame, strategy: str, max_limit: int
) -> DataFrame:
    """Sort and limit the screens assigned to ``strategy``.

    ``top`` applies the limit in each task before the shuffle. ``whole`` sorts a screen that fits in a single task.
    ``sliced`` sorts across multiple tasks. ``selected`` does too, after dropping rows past the key at the row limit.
    """
    df = variants.filter(f"way = '{strategy}'")
    order_by = [*filters.by_sort_keys(), *MERGED_KEY[1:]]
    if strategy == "selected":
        sort_key = struct(*filters.ascending_sort_keys(), *MERGED_KEY[1:])
        df = top_k_with_ties(df, sort_key, col("row_limit"), "screen_id")
    if strategy in ("selected", "sliced"):
        numbered = with_row_number(df, order_by, ["screen_id"])
    else:
        numbered = top_n_per_key(df, ["screen_id"], order_by, max_limit, "row_position")
    limited = numbered.filter("row_position <= row_limit")
    return limited.selectExpr(
        "screen_id", "bigint(row_position) AS row_position", "ticker", "parts"
    )


def drop_excluded_sectors(merged: DataFrame) -> DataFrame:
    """Drop merged rows in the excluded sectors. Rows with an unknown sector are kept."""
    return merged.filter(
        ~coalesce(col("cells")["sector"].isin(*EXCLUDED_SECTORS), lit(False))
    )


def scoring_fields(factors: Mapping[str, str]) -> list[str]:
    """Return the fields that ``score_screens`` reads."""
    return ["sector", "industry", *factors]


def with_typed_fields(
    scored: DataFrame, merged: DataFrame, factors: Mapping[str, str]
) -> DataFrame:
    """Add ``cells`` and ``types`` to the output of ``score_screens``.

    Factors are always numeric. Other types are inferred with ``cautious_rule``, after dropping the excluded sectors.
    """

    def type_rule() -> Column:
        return when(col("field_name").isin(*factors), "factor").otherwise(
            cautious_rule()
        )

    return scored.join(
        with_inferred_types(drop_excluded_sectors(merged), type_rule), list(MERGED_KEY)
    )


def score_screens(
    merged: DataFrame, factors: Mapping[str, str] = SCORING_FACTORS
) -> DataFrame:
    """Rank each screen's rows by every factor, overall and within industry, and order them by their rank sums.

    Lower is better. A null rank counts as 0, so a factor missing from a screen is skipped, and missing data
    *improves* a row's score; filter out such rows first if that is not wanted.
    """
    for field, direction in factors.items():
        if direction not in ("ascending", "descending"):
            raise ValueError(
                f"the factor {field!r} must be 'ascending' or 'descending', not {direction!r}"
            )
    columns = {re.sub(r"\W", "_", field): field for field in factors}
    cells = col("cells")
    df = drop_excluded_sectors(merged).select(
        *MERGED_KEY,
        *(empty_to_null(cells[label]).alias(label) for label in ("sector", "industry")),
        *(parse_cell(cells[field]).alias(column) for column, field in columns.items()),
    )

    def build_rank_specs(prefix: str, group: str | None) -> dict[str, RankSpec]:
        return {
            prefix + name: RankSpec(name, factors[field] == "descending", group)
            for name, field in columns.items()
        }

    score_specs = {
        "score": build_rank_specs("rank_", None),
        "industry_score": build_rank_specs("industry_rank_", "industry"),
    }
    rank_sums = {
        name: sum(map(zeroifnull, specs), lit(0.0))
        for name, specs in score_specs.items()
    }
    rank_specs = score_specs["score"] | score_specs["industry_score"]
    order_by = ["industry_score", "score", "ticker", "variant_no"]
    numbered = with_ranks_and_row_number(
        df, MERGED_KEY, rank_specs, rank_sums, order_by, ["screen_id"]
    )
    return numbered.select(
        "screen_id", "row_position", *numbered.drop("screen_id", "row_position").columns
    )
