"""Merge the screener's four views by ticker, and project typed fundamentals into those views.

View headers come from the source site and have no fixed schema, so a merged row stores its fields in the map column
``cells``. All rows of a screen have the same map keys in the same order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count_if,
    expr,
    inline,
    lit,
    lower,
    replace,
    size,
    struct,
    transform,
)

from marketloom.operators.joins import Facts, skew_aware_join
from marketloom.operators.ordering import with_row_number
from marketloom.operators.pruning import KeySet
from marketloom.operators.records import top_n_per_key, without_nan
from marketloom.operators.reshape import explode_range
from marketloom.runtime import materialize, materialize_with_metrics

# Overview, valuation, financial and ownership views, in order of precedence for shared fields.
VIEW_FIELDS = {
    111: ("company_name", "sector", "industry", "country"),
    121: ("p_fcf", "eps_past_5y"),
    161: ("roa", "roe", "debt_eq"),
    131: ("insider_trans",),
}
COMMON_FIELDS = ("market_cap", "current_price")
VIEW_CODES = tuple(VIEW_FIELDS)

MERGED_KEY = ("screen_id", "ticker", "variant_no")
_LISTING_KEY = ["screen_id", "ticker"]

# A ticker with more rows than this in one screen is treated as a skewed key and merged across tasks.
MAX_COLLECTED_ROWS = 32

_PART_COLUMNS_SQL = "view_no, row_no, fields, cells"
_VIEW_INDEXES = range(len(VIEW_CODES))
_VIEW_SIZES_SQL = f"array({', '.join(f'count_if(view_no = {view_no})' for view_no in _VIEW_INDEXES)}) AS sizes"

# A ticker's variants are indexed by a mixed-radix number with one digit per view, the last being least significant.
# These expressions give each digit's radix, each digit's stride, and the total number of variants.
_RADICES_SQL = [f"greatest(sizes[{view_no}], 1)" for view_no in _VIEW_INDEXES]
_STRIDES_SQL = [
    f"({' * '.join(['1L', *_RADICES_SQL[view_no + 1 :]])})" for view_no in _VIEW_INDEXES
]
_VARIANT_COUNT_SQL = f"({' * '.join(_RADICES_SQL)})"
_CURRENT_RADIX_SQL = "greatest(sizes[view_no], 1)"


def field_name(header: Column) -> Column:
    """Lowercase a header and replace its spaces with underscores, e.g. ``market_cap`` or ``p/fcf``."""
    return replace(lower(header), lit(" "), lit("_"))


def rows_without_ticker(rows: DataFrame) -> DataFrame:
    """Return the rows of the four views that cannot be merged because their ticker is null or empty."""
    return (
        _with_ticker(rows).filter("ticker IS NULL OR ticker = ''").select(*rows.columns)
    )


def merge_view_rows(
    rows: DataFrame,
    max_gathered_rows: int = MAX_COLLECTED_ROWS,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Full outer join each screen's views on ticker, returning ``screen_id``, ``ticker``, ``variant_no`` and ``cells``.

    ``rows`` has ``screen_id``, ``view_code``, the sort key ``row_no``, and parallel arrays ``fields`` and ``cells``.
    A ticker duplicated within a view yields one variant per combination of its rows. Each field is taken from the
    first view that has it anywhere in the screen, with no fallback to later views for missing values. If ``fields``
    is given, all other fields are pruned before anything is materialized or shuffled.
    """
    views = MaterializedViews(rows, fields, max_gathered_rows)
    return _with_cells(views.variants(), views.weighted_rows())


def merge_first_rows(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute only the first ``merge_view_rows`` variant of each ticker, with the ticker uppercased."""
    first_rows_df = top_n_per_key(
        _key_by_ticker(rows, fields, "upper"),
        [*_LISTING_KEY, "view_no"],
        ["row_no"],
        1,
        "repeat_no",
    )
    listings_df = materialize(_collect_by_ticker(first_rows_df))
    return _with_cells(
        _expand_collected_variants(listings_df),
        listings_df.select("screen_id", inline("rows")),
    )


class MaterializedViews:
    """The input of ``merge_view_rows``, shuffled once and materialized with each ticker's rows collected in an array.

    Per-view row counts, cell weights and merged rows can then all be derived from one materialized row, with no
    further shuffle.

    Each task shuffles at most ``max_gathered_rows + 1`` rows per ticker, which is enough to detect skew. Only screens
    with a skewed ticker are scanned a second time, and that ticker's rows are materialized individually.
    """

    def __init__(
        self,
        rows: DataFrame,
        fields: Sequence[str] | None = None,
        max_gathered_rows: int = MAX_COLLECTED_ROWS,
    ):
        keyed_df = _key_by_ticker(rows, fields, "lower")
        is_skewed = size("rows") > max_gathered_rows
        capped_df = top_n_per_key(
            keyed_df,
            _LISTING_KEY,
            ["view_no", "row_no"],
            max_gathered_rows + 1,
            "repeat_no",
        )
        listings_df, (skewed_count,) = materialize_with_metrics(
            _collect_by_ticker(capped_df), count_if(is_skewed)
        )
        self._listings = listings_df.filter(~is_skewed) if skewed_count else listings_df
        self._crowded = (
            _get_listing_rows(
                listings_df.filter(is_skewed).select(*_LISTING_KEY), keyed_df
            )
            if skewed_count
            else None
        )

    def variants(self, screens: Facts | None = None) -> DataFrame:
        """Return the merged rows, each with its source row from every view in ``parts``.

        If ``screens`` is given, keep only those screens and join their facts.
        """

        def join_screens(df: DataFrame, how: str = "inner") -> DataFrame:
            return screens.join(df, ["screen_id"], how) if screens else df

        non_skewed_df = _expand_collected_variants(join_screens(self._listings))
        if self._crowded is None:
            return non_skewed_df
        return non_skewed_df.unionByName(
            join_screens(
                _expand_skewed_variants(join_screens(self._crowded, "left_semi"))
            )
        )

    def weighted_rows(self) -> DataFrame:
        """Return each view's rows with a ``weight``: the number of merged rows that the row appears in."""
        rows_df = self._listings.select(*_LISTING_KEY, "sizes", inline("rows"))
        rows_df = (
            rows_df if self._crowded is None else rows_df.unionByName(self._crowded)
        )
        return rows_df.selectExpr(
            "screen_id",
            "view_no",
            "fields",
            "cells",
            f"{_VARIANT_COUNT_SQL} DIV {_CURRENT_RADIX_SQL} AS weight",
        )

    def tallied_cells(self, classify_cell: Callable[[Column], Column]) -> DataFrame:
        """Return each cell's ``kind``, ``field``, ``place`` and ``weight``, keeping the first of duplicate headers.

        A screen's tickers are spread across all partitions, so map-side aggregation of individual cells would gain
        little. Whole rows are therefore pre-aggregated by their array of kinds, which has low cardinality even for a
        very large screen. The result is partitioned by screen.
        """
        classified_df = self.weighted_rows().withColumn(
            "kinds", transform("cells", classify_cell)
        )
        patterns_df = classified_df.groupBy(
            "screen_id", "view_no", "fields", "kinds"
        ).agg(expr("sum(weight) AS weight"))
        deduplicated_df = _get_field_positions(patterns_df).filter(
            "array_position(fields, field) = column_no + 1"
        )
        return deduplicated_df.selectExpr(
            "screen_id",
            "view_no",
            "field",
            "place",
            "get(kinds, column_no) AS kind",
            "weight",
        )


def field_layout_agg(*extra_cols: str) -> Column:
    """Build an aggregate that collects a screen's fields, except ``ticker``, in left-to-right order.

    Input rows must have a ``field``, its first ``place``, and any ``extra_cols``.
    """
    entry_sql = f"struct(place, int(shiftright(place, 32)) AS view_no, {', '.join(['field', *extra_cols])})"
    return expr(f"sort_array(collect_list(if(field != 'ticker', {entry_sql}, NULL)))")


def layout_cell_sql(entry_sql: str) -> str:
    """Build SQL that looks up the cell for a screen layout entry in a variant's ``parts``."""
    part_sql = f"parts[{entry_sql}.view_no]"
    return _cell_lookup_sql(
        f"{entry_sql}.field", f"{part_sql}.fields", f"{part_sql}.cells"
    )


def merged_cells() -> Column:
    """Build the field-to-cell map of a variant. Requires the screen's ``layout`` column."""
    return expr(
        f"map_from_arrays(layout.field, transform(layout, entry -> {layout_cell_sql('entry')}))"
    )


def _cell_lookup_sql(
    field_sql: str, fields: str = "fields", cells: str = "cells"
) -> str:
    """Build SQL that returns the cell under the first matching header, or null if there is none."""
    return f"get({cells}, int(array_position({fields}, {field_sql})) - 1)"


def _with_ticker(rows: DataFrame, case_function: str = "lower") -> DataFrame:
    ticker_sql = _cell_lookup_sql("'ticker'")
    return rows.filter(f"view_code IN {VIEW_CODES}").selectExpr(
        "*",
        f"array_position(array{VIEW_CODES}, view_code) - 1 AS view_no",
        f"{case_function}({ticker_sql}) AS ticker",
    )


def _key_by_ticker(
    rows: DataFrame, fields: Sequence[str] | None, case_function: str
) -> DataFrame:
    keyed_df = _with_ticker(rows, case_function)
    if fields is not None:
        keyed_df = keyed_df.withColumn(
            "wanted", array_intersect("fields", lit(["ticker", *fields]))
        )
        cells_sql = f"transform(wanted, field -> {_cell_lookup_sql('field')}) AS cells"
        keyed_df = keyed_df.selectExpr(
            *_LISTING_KEY, "view_no", "row_no", "wanted AS fields", cells_sql
        )
    # The inline() generator blocks predicate pushdown of the ticker filter, which would evaluate the cells again.
    return keyed_df.selectExpr(
        "screen_id", f"inline(array(struct(ticker, {_PART_COLUMNS_SQL})))"
    ).filter("ticker != ''")


def _collect_by_ticker(keyed_df: DataFrame) -> DataFrame:
    """Aggregate to one row per screen and ticker, with ``rows`` sorted by view and per-view row counts in ``sizes``."""
    return keyed_df.groupBy(*_LISTING_KEY).agg(
        expr(f"sort_array(collect_list(struct({_PART_COLUMNS_SQL}))) AS rows"),
        expr(_VIEW_SIZES_SQL),
    )


def _get_listing_rows(listings_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Return all unaggregated rows of the given screen and ticker pairs, each with its ticker's ``sizes``."""
    matched_df = materialize(
        skew_aware_join(
            KeySet.of(listings_df, "screen_id").narrow(keyed_df),
            listings_df,
            _LISTING_KEY,
            "left_semi",
        )
    )
    return skew_aware_join(
        matched_df,
        matched_df.groupBy(*_LISTING_KEY).agg(expr(_VIEW_SIZES_SQL)),
        _LISTING_KEY,
    )


def _get_field_positions(patterns_df: DataFrame) -> DataFrame:
    """Explode to one row per header, partitioned by screen. ``place`` orders headers by view, then column position."""
    headers_df = patterns_df.repartition("screen_id").selectExpr(
        "*", "posexplode(fields) AS (column_no, field)"
    )
    return headers_df.filter("field != ''").selectExpr(
        "*", "shiftleft(view_no, 32) + column_no AS place"
    )


def _with_cells(variants_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
    headers_df = keyed_df.select("screen_id", "view_no", "fields").distinct()
    first_positions_df = (
        _get_field_positions(headers_df)
        .groupBy("screen_id", "field")
        .agg(F.min("place").alias("place"))
    )
    with_layout_df = skew_aware_join(
        variants_df,
        first_positions_df.groupBy("screen_id").agg(field_layout_agg().alias("layout")),
        ["screen_id"],
    )
    return with_layout_df.select(*MERGED_KEY, merged_cells().alias("cells"))


def _expand_collected_variants(listings_df: DataFrame) -> DataFrame:
    """Expand non-skewed tickers into variants by enumerating their row combinations. Other columns are preserved."""

    def build_part_sql(view_no: int) -> str:
        offset_sql = "".join(
            f"sizes[{prior_view_no}] + " for prior_view_no in range(view_no)
        )
        return f"if(sizes[{view_no}] > 0, rows[{offset_sql}variant DIV {_STRIDES_SQL[view_no]} % {_RADICES_SQL[view_no]}], NULL)"

    exploded_df = listings_df.selectExpr(
        "*", f"explode(sequence(0L, {_VARIANT_COUNT_SQL} - 1)) AS variant"
    )
    variants_df = exploded_df.selectExpr(
        "*",
        "variant + 1 AS variant_no",
        f"array({', '.join(map(build_part_sql, _VIEW_INDEXES))}) AS parts",
    )
    return variants_df.drop("rows", "sizes", "variant")


def _expand_skewed_variants(keyed_df: DataFrame) -> DataFrame:
    """Expand skewed tickers into variants by replicating each row once per variant that includes it."""
    numbered_df = with_row_number(
        keyed_df, ["row_no"], [*_LISTING_KEY, "view_no"], "repeat_no"
    )
    copies_per_row = expr(f"{_VARIANT_COUNT_SQL} DIV {_CURRENT_RADIX_SQL}")
    replicated_df = explode_range(
        numbered_df, copies_per_row, "copy", ["screen_id", "view_no", "row_no"]
    )
    stride_sql = f"array({', '.join(_STRIDES_SQL)})[view_no]"
    variant_no = expr(
        f"(copy DIV {stride_sql} * {_CURRENT_RADIX_SQL} + repeat_no - 1) * {stride_sql} + copy % {stride_sql} + 1"
    )
    part_aggs = (
        expr(f"first(if(view_no = {view_no}, struct({_PART_COLUMNS_SQL}), NULL), true)")
        for view_no in _VIEW_INDEXES
    )
    return replicated_df.groupBy(*_LISTING_KEY, variant_no.alias("variant_no")).agg(
        array(*part_aggs).alias("parts")
    )


def view_fields(view_code: int) -> tuple[str, ...]:
    """Return the names of the typed fundamentals columns in a view."""
    if view_code not in VIEW_FIELDS:
        raise ValueError(
            f"unknown view code {view_code!r}; choose from {', '.join(map(str, VIEW_CODES))}"
        )
    return VIEW_FIELDS[view_code] + COMMON_FIELDS


def project_view(companies_df: DataFrame, view_code: int) -> DataFrame:
    """Project the typed fundamentals into one view, with a column per field."""
    return without_nan(companies_df).select(
        "company_id", lower("ticker").alias("ticker"), *view_fields(view_code)
    )


def project_view_cells(companies_df: DataFrame, view_codes: Sequence[int]) -> DataFrame:
    """Unpivot the typed fundamentals into several views in a single scan, with a row per company, view and field."""
    column_types = dict(companies_df.dtypes)

    def build_cell_struct(view_code: int, field: str) -> Column:
        is_text = column_types.get(field) == "string"
        return struct(
            lit(view_code).alias("view_code"),
            lit(field).alias("field_name"),
            lower("ticker").alias("ticker"),
            (lit(None) if is_text else col(field)).cast("double").alias("num_value"),
            (col(field) if is_text else lit(None)).cast("string").alias("text_value"),
        )

    cell_structs = [
        build_cell_struct(view_code, field)
        for view_code in view_codes
        for field in view_fields(view_code)
    ]
    return without_nan(companies_df).select("company_id", inline(array(*cell_structs)))
