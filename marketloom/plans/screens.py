"""Jobs that run saved screens against the screener's stored result pages.

Jobs that parse the result tables accept a ``cache_dir``, which caches parsed pages across jobs and runs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from marketloom.operators import screening
from marketloom.operators.field_types import explode_typed_cells, typed_fields
from marketloom.operators.metrics import numeric_metric_columns
from marketloom.operators.screening import SCORING_FACTORS
from marketloom.operators.timelines import as_of_join
from marketloom.operators.views import merge_view_rows
from marketloom.runtime import materialize
from marketloom.settings import SCREENER_URL
from marketloom.sinks.documents import screen_documents
from marketloom.sinks.tables import StreamedDocumentTable, publish
from marketloom.sources import screener_pages, summary_pages
from marketloom.sources.screen_requests import read_requests
from marketloom.sources.tables import read_bodies

FOLLOW_UP_METRICS = ("moat_score", "price_to_fair_value", "price_to_graham_number")


def resolve_screen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve and validate each saved screen's filters and sort order, from its pasted URL or its own columns."""
    return read_requests(spark, data_dir).drop("requested_at")


def screener_table_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Extract the result table cells from the latest version of each stored screener page.

    Writes ``screener_cells``, and ``screener_pages_without_table`` for pages that need to be refetched.
    """
    tables = screener_pages.parse_page_tables(
        read_bodies(spark, data_dir, "screener_pages"), cache_dir
    )
    if output_dir:
        tables = materialize(tables)
        publish(
            screener_pages.get_pages_without_table(tables),
            output_dir,
            "screener_pages_without_table",
        )
    return publish(
        screener_pages.explode_table_cells(tables), output_dir, "screener_cells"
    )


def screener_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of result pages for each screen and view, parsed from the pagination control."""
    return screener_pages.get_page_counts(
        read_bodies(spark, data_dir, "screener_pages")
    )


def screener_page_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url_template: str = SCREENER_URL,
) -> DataFrame:
    """List the pages that each valid screen needs, with their URLs, and flag those missing from storage.

    Writes the missing pages to ``screener_pages_to_fetch``.
    """
    valid_requests = read_requests(spark, data_dir).filter("is_valid")
    manifest = screener_pages.build_page_manifest(
        valid_requests, read_bodies(spark, data_dir, "screener_pages"), url_template
    )
    publish(
        manifest.filter(~col("is_stored")).drop("is_stored"),
        output_dir,
        "screener_pages_to_fetch",
    )
    return manifest


def run_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    screen_ids: Sequence[int] | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Run every valid saved screen against its stored pages: merge the four views, infer types, sort and limit.

    If ``screen_ids`` is set, only those screens are read. Returns one row per screen, position and field. Writes
    ``screen_documents``, one per screen regardless of size, and ``invalid_screen_requests``.
    """
    requests = _filter_by_screen_ids(read_requests(spark, data_dir), screen_ids)
    valid_requests = requests.filter("is_valid")
    rows = _read_view_rows(spark, data_dir, screen_ids, cache_dir)
    if not output_dir:
        return screening.run_screens_as_cells(valid_requests, rows)
    results = materialize(screening.run_screens(valid_requests, rows))
    publish(requests.filter(~col("is_valid")), output_dir, "invalid_screen_requests")
    StreamedDocumentTable(spark, output_dir, "screen_documents").replace(
        screen_documents(valid_requests, results)
    )
    return explode_typed_cells(results).drop("requested_at", "typed_as")


def ranked_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors: Mapping[str, str] = SCORING_FACTORS,
    screen_ids: Sequence[int] | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Score each stored screen by overall and within-industry factor ranks, excluding financials and utilities.

    ``factors`` maps fields to ``ascending`` or ``descending``, best first. If ``screen_ids`` is set, only those screens
    are read. Writes ``ranked_screens``, where the ``fields`` map column holds all of a row's typed, merged fields.
    """
    rows = _read_view_rows(spark, data_dir, screen_ids, cache_dir)
    if output_dir:
        scored = _score_and_publish(rows, factors, output_dir).drop("cells", "types")
    else:
        scored = screening.score_screens(
            merge_view_rows(rows, fields=screening.scoring_fields(factors)), factors
        )
    leading_columns = ("screen_id", "row_position")
    return scored.select(
        *leading_columns, *scored.drop(*leading_columns, "variant_no").columns
    )


def scored_screen_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors: Mapping[str, str] = SCORING_FACTORS,
    screen_ids: Sequence[int] | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return every field of the ``ranked_screen`` rows, with percent and fully numeric fields cast to numbers.

    Types are inferred per screen, after financials and utilities are dropped. Writes ``ranked_screens``.
    """
    scored = _score_and_publish(
        _read_view_rows(spark, data_dir, screen_ids, cache_dir), factors, output_dir
    )
    return explode_typed_cells(
        scored.select("screen_id", "row_position", "ticker", "cells", "types")
    )


def screen_with_summaries(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = FOLLOW_UP_METRICS,
    cache_dir: str | None = None,
) -> DataFrame:
    """Enrich each screen's rows with their summary metrics, using an as-of join on the request time."""
    valid_requests = read_requests(spark, data_dir).filter("is_valid")
    rows = _read_view_rows(spark, data_dir, None, cache_dir)
    results = materialize(
        screening.run_screens(valid_requests, rows).drop("cells", "types")
    )
    pages = summary_pages.get_usable_pages(
        read_bodies(spark, data_dir, "summary_pages"), cache_dir
    )
    page_metrics = summary_pages.with_metrics(pages).select(
        "ticker", "fetched_at", "fetch_id", *numeric_metric_columns(metrics)
    )
    enriched = as_of_join(
        results, upper("ticker"), "requested_at", page_metrics, "page"
    )
    return enriched.select("screen_id", "row_position", "ticker", "page.*").drop(
        "fetched_at"
    )


def _filter_by_screen_ids(
    rows: DataFrame, screen_ids: Sequence[int] | None
) -> DataFrame:
    return (
        rows
        if screen_ids is None
        else rows.filter(col("screen_id").isin(list(screen_ids)))
    )


def _read_view_rows(
    spark: SparkSession,
    data_dir: str,
    screen_ids: Sequence[int] | None,
    cache_dir: str | None,
) -> DataFrame:
    pages = _filter_by_screen_ids(
        read_bodies(spark, data_dir, "screener_pages"), screen_ids
    )
    return screener_pages.extract_page_view_rows(pages, cache_dir)


def _score_and_publish(
    rows: DataFrame, factors: Mapping[str, str], output_dir: str | None
) -> DataFrame:
    merged = merge_view_rows(rows)
    scored = screening.with_typed_fields(
        screening.score_screens(merged, factors), merged, factors
    )
    publish(
        scored.withColumn("fields", typed_fields()).drop("cells", "types"),
        output_dir,
        "ranked_screens",
    )
    return scored
