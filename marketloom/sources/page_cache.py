"""Cache parse results so each distinct page is parsed once across retries, duplicates, jobs and runs.

Parsing HTML is far more expensive than hashing it, so results are stored in a table keyed by the SHA-256 of the body.
Each run hashes its pages, parses the cache misses, and joins the pages to the cache.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sha2

from marketloom.functions.markup import READER_VERSION, parse_pages
from marketloom.operators.pruning import KeySet
from marketloom.operators.records import get_latest_records
from marketloom.runtime import materialize
from marketloom.sinks.layout import SortedTable

_BODY_HASH_COLUMN = "body_sha256"


def parse_bodies_with_cache(
    pages: DataFrame,
    page_id: str,
    parser: Callable[[Column], Column],
    name: str,
    cache_dir: str | None = None,
) -> DataFrame:
    """Replace each page's ``body`` with the column ``name``, computed by ``parser``. Null bodies are treated as empty.

    Rows that share a ``page_id`` must be exact duplicates. With ``cache_dir``, only uncached bodies are parsed, once
    each, and the results are appended in a single commit. Like every table, the cache supports one writer at a time.
    """
    if not cache_dir:
        return parse_pages(pages, parser, name)

    cache = SortedTable(
        pages.sparkSession,
        cache_dir,
        f"page_{name}_v{READER_VERSION}",
        [_BODY_HASH_COLUMN],
        [_BODY_HASH_COLUMN],
    )
    hashed_pages = pages.withColumn(
        _BODY_HASH_COLUMN, sha2(coalesce("body", lit("")), 256)
    )
    page_metadata = materialize(hashed_pages.drop("body"))
    body_hashes = KeySet.of(page_metadata, _BODY_HASH_COLUMN)
    is_first_run = not cache.exists()

    cache_misses = page_metadata.groupBy(_BODY_HASH_COLUMN).agg(
        F.min(page_id).alias(page_id)
    )
    if not is_first_run:
        cache_misses = cache_misses.join(
            body_hashes.narrow(cache.versions()), _BODY_HASH_COLUMN, "left_anti"
        )
    # New pages have recent IDs, so filtering by ID lets the second scan of the bodies skip the rest of the table.
    new_ids = KeySet.of(cache_misses, page_id)
    if new_ids.stored.size or is_first_run:
        bodies = get_latest_records(
            new_ids.select(hashed_pages.select(page_id, _BODY_HASH_COLUMN, "body")),
            [_BODY_HASH_COLUMN],
            [page_id],
        )
        # Materialize first: the sorted write samples its input, which would otherwise parse every page twice.
        cache.append(
            materialize(
                parse_pages(bodies.select(_BODY_HASH_COLUMN, "body"), parser, name)
            )
        )
    return page_metadata.join(
        body_hashes.narrow(cache.versions()), _BODY_HASH_COLUMN
    ).drop(_BODY_HASH_COLUMN)
