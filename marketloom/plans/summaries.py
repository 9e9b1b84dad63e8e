"""Jobs for the stored company summary pages.

Jobs that parse every page accept a ``cache_dir``, which caches parsed pages across jobs and runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from marketloom.operators.metrics import (
    numeric_metric_columns,
    monthly_metric_coverage,
    sketch_metrics,
    summary_rows,
)
from marketloom.operators.records import filter_by_tickers
from marketloom.runtime import materialize
from marketloom.settings import SUMMARY_URL
from marketloom.sinks.documents import summary_documents
from marketloom.sinks.tables import publish, publish_documents
from marketloom.sources.summary_pages import (
    get_blocked_pages,
    get_latest_usable_pages,
    deduplicate_fetches,
    parse_pages,
    get_served_pages,
    get_usable_pages,
    with_metrics,
)
from marketloom.sources.tables import read_bodies, read_whole_table

KEY_METRICS = (
    "moat_score",
    "pe_ratio_ttm",
    "pb_ratio",
    "roe",
    "roa",
    "price_to_fair_value",
    "price_to_graham_number",
    "price_to_lynch_fair_value",
)


def blocked_page_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url_template: str = SUMMARY_URL,
) -> DataFrame:
    """Split fetches into blocked (access denied or bot challenge) and served pages, and return the blocked ones.

    Writes each fetch once, to either ``blocked_summary_pages`` or ``served_summary_pages``.
    """
    pages = read_whole_table(spark, data_dir, "summary_pages")
    if output_dir:
        publish(get_served_pages(pages), output_dir, "served_summary_pages")
    return publish(
        get_blocked_pages(pages, url_template), output_dir, "blocked_summary_pages"
    )


def summary_metrics_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Extract the raw label-value pairs from every served page, in page order.

    Writes ``summary_pairs``.
    """
    pages = deduplicate_fetches(
        parse_pages(read_bodies(spark, data_dir, "summary_pages"), cache_dir=cache_dir)
    )
    pairs = pages.select(
        "fetch_id", "ticker", posexplode("pairs").alias("index", "pair")
    )
    numbered_pairs = pairs.select(
        "fetch_id", (col("index") + 1).alias("pair_no"), "ticker", "pair.*"
    )
    return publish(numbered_pairs, output_dir, "summary_pairs")


def company_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url_template: str = SUMMARY_URL,
    tickers: Sequence[str] | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Parse each stored summary page into typed metrics, or into a status row if the page is blocked or empty.

    If ``tickers`` is set, only their pages are read. Writes ``summary_documents``, one per page.
    """
    raw_pages = filter_by_tickers(
        read_bodies(spark, data_dir, "summary_pages"), tickers
    )
    pages = with_metrics(
        deduplicate_fetches(parse_pages(raw_pages, url_template, cache_dir))
    )
    if output_dir:
        pages = materialize(pages)
        publish_documents(
            summary_documents(pages, url_template), output_dir, "summary_documents"
        )
    return summary_rows(pages)


def summary_metrics_wide(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = KEY_METRICS
) -> DataFrame:
    """Return one wide row of ``metrics`` per company, all taken from its latest page with at least one metric."""
    return with_metrics(
        get_latest_usable_pages(read_whole_table(spark, data_dir, "summary_pages"))
    ).select(
        "ticker",
        "fetch_id",
        "fetched_at",
        size("metrics").cast("long").alias("metric_count"),
        *numeric_metric_columns(metrics),
    )


def summary_layout_drift(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Track monthly metric coverage and flag metrics that were dropped by a page layout change."""
    return monthly_metric_coverage(_read_usable_pages(spark, data_dir, cache_dir))


def approx_metric_profile(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Profile each summary metric with approximate aggregates: company count, value diversity and typical value."""
    return sketch_metrics(_read_usable_pages(spark, data_dir, cache_dir))


def _read_usable_pages(
    spark: SparkSession, data_dir: str, cache_dir: str | None
) -> DataFrame:
    return with_metrics(
        deduplicate_fetches(
            get_usable_pages(read_bodies(spark, data_dir, "summary_pages"), cache_dir)
        )
    )
