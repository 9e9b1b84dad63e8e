"""Parse result tables from stored screener pages and determine which pages each screen requires."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from marketloom.functions.markup import (
    extract_link_texts,
    parse_pages,
    extract_table_rows,
)
from marketloom.functions.text import fill_template
from marketloom.operators.joins import skew_aware_join
from marketloom.operators.records import get_latest_records
from marketloom.operators.reshape import explode_range
from marketloom.operators.views import VIEW_CODES, field_name
from marketloom.sources.page_cache import parse_bodies_with_cache

ROWS_PER_PAGE = 20
PAGE_KEY_COLUMNS = ("screen_id", "view_code", "page_offset")
PAGE_VERSION_COLUMNS = ("fetched_at", "page_id")

_GROUPED_NUMBER_PATTERN = r"\A[+-]?[0-9][0-9,]*+(?:\.[0-9]+)?\z"


def parse_page_tables(pages: DataFrame, cache_dir: str | None = None) -> DataFrame:
    """Return the result ``table`` of each page's latest version, header row first; empty if the page has none.

    The page at offset 0 duplicates the first page and is skipped. Parsing runs before deduplication because retries
    are rare and a table is much cheaper to shuffle than its page. With ``cache_dir``, only uncached bodies are parsed.
    """
    result_pages = pages.filter(col("page_offset") > 0).select(
        *PAGE_KEY_COLUMNS, *PAGE_VERSION_COLUMNS, "body"
    )
    return get_latest_records(
        parse_bodies_with_cache(
            result_pages, "page_id", _parse_result_table, "table", cache_dir
        ),
        PAGE_KEY_COLUMNS,
        PAGE_VERSION_COLUMNS,
    )


def _parse_result_table(body: Column) -> Column:
    return extract_table_rows(body, "screener-table", "ticker")


def get_pages_without_table(tables: DataFrame) -> DataFrame:
    """Return the pages whose latest version has no result table."""
    return tables.filter(size("table") == 0).drop("table")


def explode_table_cells(tables: DataFrame) -> DataFrame:
    """Return one row per data cell that has a corresponding header."""
    rows = _explode_data_rows(tables, get("table", 0))
    cells = rows.select(
        *PAGE_KEY_COLUMNS,
        "row_pos",
        posexplode(arrays_zip("headers", "cells")).alias("index", "pair"),
    )
    return cells.select(
        *PAGE_KEY_COLUMNS,
        "row_pos",
        (col("index") + 1).alias("col_pos"),
        col("pair.headers").alias("header"),
        col("pair.cells").alias("cell"),
    )


def extract_page_view_rows(pages: DataFrame, cache_dir: str | None = None) -> DataFrame:
    """Return the pages' table rows in the schema expected by ``operators.views.merge_view_rows``."""
    rows = _explode_data_rows(
        parse_page_tables(pages, cache_dir), transform(get("table", 0), field_name)
    )
    row_no = "shiftleft(bigint(page_offset), 32) + row_pos AS row_no"
    return rows.selectExpr(
        "screen_id", "view_code", row_no, "headers AS fields", "cells"
    )


def _explode_data_rows(tables: DataFrame, headers: Column) -> DataFrame:
    """Explode data rows, truncating ``headers`` and ``cells`` to equal length and removing thousands separators."""
    rows = tables.withColumn("headers", headers).selectExpr(
        "*", "posexplode(`table`) AS (row_pos, texts)"
    )
    strip_commas_expr = f"if(contains(text, ',') AND text RLIKE r'{_GROUPED_NUMBER_PATTERN}', replace(text, ','), text)"
    return rows.filter("row_pos > 0").selectExpr(
        *PAGE_KEY_COLUMNS,
        "row_pos",
        "slice(headers, 1, size(texts)) AS headers",
        f"transform(slice(texts, 1, size(headers)), text -> {strip_commas_expr}) AS cells",
    )


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Return the pages without their bodies, adding the view's ``page_count`` to pages at offset 0.

    The count comes from the second-to-last pagination link (the last is "next") and defaults to 1 if not numeric.
    """
    is_offset_zero = col("page_offset") == 0
    pages_to_parse = pages.select(
        *PAGE_KEY_COLUMNS,
        *PAGE_VERSION_COLUMNS,
        when(is_offset_zero, col("body")).alias("body"),
    )
    parsed = parse_pages(
        pages_to_parse, lambda body: extract_link_texts(body, "screener-pages"), "links"
    )
    link_text = try_element_at("links", lit(-2))
    page_count = coalesce(
        when(link_text.rlike(r"\A[0-9]+\z"), link_text.try_cast("int")), lit(1)
    )
    return parsed.select(
        *PAGE_KEY_COLUMNS,
        *PAGE_VERSION_COLUMNS,
        when(is_offset_zero, page_count).alias("page_count"),
    )


def get_page_counts(pages: DataFrame) -> DataFrame:
    """Return the page count of each screen and view that has a page at offset 0, using the latest such page."""
    page_metadata = extract_page_metadata(pages.filter(col("page_offset") == 0))
    return get_latest_records(
        page_metadata, ["screen_id", "view_code"], PAGE_VERSION_COLUMNS
    ).select("screen_id", "view_code", "page_count")


def build_page_manifest(
    requests: DataFrame, pages: DataFrame, url_template: str
) -> DataFrame:
    """List every page required by the resolved ``requests``, with its URL and whether it is already stored."""
    views = (
        requests.select(
            "screen_id",
            "filters",
            "sort_order",
            explode(lit(list(VIEW_CODES))).alias("view_code"),
        )
        .join(get_page_counts(pages), ["screen_id", "view_code"], "left")
        .fillna({"page_count": 1})
    )
    required_pages = explode_range(
        views, col("page_count"), "page_no", ["screen_id", "view_code"]
    )
    required_pages = required_pages.withColumn(
        "page_offset", col("page_no") * ROWS_PER_PAGE + 1
    )
    stored_pages = (
        pages.select(*PAGE_KEY_COLUMNS).distinct().withColumn("found", lit(True))
    )
    url = fill_template(
        url_template,
        view=col("view_code"),
        filters=col("filters"),
        offset=col("page_offset"),
        order=col("sort_order"),
    )
    return required_pages.join(stored_pages, list(PAGE_KEY_COLUMNS), "left").select(
        *PAGE_KEY_COLUMNS,
        "page_count",
        col("found").isNotNull().alias("is_stored"),
        url.alias("source_url"),
    )


def compute_screen_completion(page_metadata: DataFrame) -> DataFrame:
    """Count each screen's expected and stored pages, given the latest ``extract_page_metadata`` row for each page."""
    page_counts = array(
        *(
            F.max(when(col("view_code") == view, col("page_count")))
            for view in VIEW_CODES
        )
    )
    screens = page_metadata.groupBy("screen_id").agg(page_counts.alias("counts"))
    expected_counts = transform(
        "counts", lambda count: coalesce(count, lit(1)).cast("long")
    )
    view_page_count = get(
        expected_counts,
        array_position(lit(list(VIEW_CODES)), col("view_code")).cast("int") - 1,
    )
    offset = col("page_offset")
    is_expected = (offset % ROWS_PER_PAGE == 1) & (
        offset < view_page_count * ROWS_PER_PAGE
    )
    screen_totals = (
        skew_aware_join(page_metadata, screens, ["screen_id"])
        .groupBy("screen_id", "counts")
        .agg(
            count_if(is_expected).alias("stored_pages"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .withColumn(
            "expected_pages",
            aggregate(
                expected_counts, lit(0).cast("long"), lambda acc, count: acc + count
            ),
        )
    )
    is_complete = forall("counts", isnotnull) & (
        col("stored_pages") == col("expected_pages")
    )
    return screen_totals.select(
        "screen_id",
        "expected_pages",
        "stored_pages",
        is_complete.alias("is_complete"),
        "last_fetched_at",
    )
