"""Detect blocked fetches among stored company summary pages and extract labelled metrics from the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from marketloom.functions.arrays import last_per_key
from marketloom.functions.markup import extract_labelled_cells
from marketloom.functions.text import fill_template, slug
from marketloom.operators.joins import skew_aware_join
from marketloom.operators.records import get_latest_records, upper_tickers
from marketloom.runtime import materialize
from marketloom.settings import SUMMARY_URL
from marketloom.sources.page_cache import parse_bodies_with_cache
from marketloom.sources.tables import repartition_if_small

FETCH_VERSION_COLUMNS = ("fetched_at", "fetch_id")
_FETCH_COLUMNS = ("fetch_id", "ticker", "fetched_at", "reason", "detail")

# Substrings that indicate a bot challenge was served instead of the page.
CHALLENGE_MARKERS = ("Just a moment...", "cf-browser-verification")


def block_reason() -> Column:
    """Return ``status`` for a non-200 or missing HTTP status, ``challenge`` for a bot challenge, and null otherwise."""
    is_challenge = lit(False)
    for marker in CHALLENGE_MARKERS:
        is_challenge |= col("body").contains(marker)
    return when(~col("http_status").eqNullSafe(200), "status").when(
        is_challenge, "challenge"
    )


def _classify_pages(pages: DataFrame, url_template: str) -> DataFrame:
    pages = upper_tickers(pages).withColumn("reason", block_reason())
    status = coalesce(col("http_status").cast("string"), lit("null"))
    cause = when(col("reason") == "status", status).when(
        col("reason") == "challenge", "Cloudflare challenge"
    )
    url = fill_template(url_template, ticker=col("ticker"))
    return pages.withColumn("detail", concat(url, lit(" -> "), cause))


def get_blocked_pages(pages: DataFrame, url_template: str = SUMMARY_URL) -> DataFrame:
    """Return the distinct blocked fetches, each with a ``reason`` and a ``detail`` message that includes the URL."""
    blocked_pages = _classify_pages(pages, url_template).filter(
        col("reason").isNotNull()
    )
    return blocked_pages.select(*_FETCH_COLUMNS).distinct()


def get_served_pages(pages: DataFrame) -> DataFrame:
    """Return the fetches that were not blocked, deduplicated but otherwise unchanged."""
    return deduplicate_fetches(pages.filter(block_reason().isNull()))


def parse_pages(
    pages: DataFrame, url_template: str = SUMMARY_URL, cache_dir: str | None = None
) -> DataFrame:
    """Replace each body with its label-value ``pairs``. Blocked pages get a ``reason`` and ``detail``.

    With ``cache_dir``, only uncached bodies are parsed.
    """
    served_body = when(col("reason").isNull(), col("body")).alias("body")
    fetches = _classify_pages(pages, url_template).select(*_FETCH_COLUMNS, served_body)
    return parse_bodies_with_cache(
        fetches,
        "fetch_id",
        lambda body: extract_labelled_cells(body, "semi-bold"),
        "pairs",
        cache_dir,
    )


def deduplicate_fetches(pages: DataFrame) -> DataFrame:
    """Deduplicate redelivered fetches by ``fetch_id``."""
    return get_latest_records(pages, ["fetch_id"], ["fetched_at"])


def get_usable_pages(pages: DataFrame, cache_dir: str | None = None) -> DataFrame:
    """Return the parsed pages that have at least one metric, without deduplicating them."""
    parsed = parse_pages(pages.filter(block_reason().isNull()), cache_dir=cache_dir)
    return parsed.filter(_has_metric()).drop("reason", "detail")


def get_latest_usable_pages(pages: DataFrame) -> DataFrame:
    """Return each ticker's latest parsed page that has at least one metric.

    This is almost always the latest served page, so only those are parsed first. A ticker's full history is parsed
    only if that page has no metrics.
    """
    served_pages = upper_tickers(pages).filter(block_reason().isNull())
    latest_fetch_ids = get_latest_records(
        served_pages, ["ticker"], FETCH_VERSION_COLUMNS
    ).select("fetch_id")

    def get_matching_pages(keys: DataFrame) -> DataFrame:
        return repartition_if_small(
            skew_aware_join(served_pages, keys, keys.columns, "left_semi")
        )

    latest_pages = materialize(
        deduplicate_fetches(parse_pages(get_matching_pages(latest_fetch_ids))).drop(
            "reason", "detail"
        )
    )
    tickers_without_metrics = latest_pages.filter(~_has_metric()).select("ticker")
    if tickers_without_metrics.isEmpty():
        return latest_pages
    fallback_pages = get_latest_records(
        get_usable_pages(get_matching_pages(tickers_without_metrics)),
        ["ticker"],
        FETCH_VERSION_COLUMNS,
    )
    return latest_pages.filter(_has_metric()).unionByName(fallback_pages)


def _has_metric() -> Column:
    return exists("pairs", lambda pair: slug(pair["label"]) != "")


def with_metrics(parsed: DataFrame) -> DataFrame:
    """Replace ``pairs`` with ``metrics``, a map from each slugified label to its raw value.

    If several labels have the same slug, the last one on the page is kept, even if its value is missing.
    """
    entries = transform(
        "pairs",
        lambda pair: struct(slug(pair["label"]).alias("metric"), pair["raw_value"]),
    )
    metrics = map_from_entries(
        last_per_key(F.filter(entries, lambda pair: pair["metric"] != ""), "metric")
    )
    return parsed.withColumn("metrics", metrics).drop("pairs")
