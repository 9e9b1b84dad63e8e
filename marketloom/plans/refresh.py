"""Restartable incremental load that refreshes all stored research tables and reconciles every landed record."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marketloom.runtime import get_working_dir
from marketloom.sinks import merges
from marketloom.sinks.stores import open_table
from marketloom.sources.intake import IngestionTracker, fetch_date


@dataclass(frozen=True)
class Source:
    """Load configuration for a source: its merge function, target ``table`` and predicate for record-level rejects."""

    merge: Callable[[DataFrame, str], None]
    table: str
    is_whole_record: str = "true"


SOURCES = {
    "price_bars": Source(merges.merge_bars, "daily_bars"),
    "statement_lines": Source(merges.merge_lines, "statement_items"),
    "statement_details": Source(merges.merge_details, "statement_detail_items"),
    "macro_payloads": Source(
        merges.merge_observations, "macro_observations", "reason = 'unreadable'"
    ),
    "info_payloads": Source(merges.merge_info, "current_profiles"),
    "summary_pages": Source(merges.merge_summaries, "current_metrics"),
}


def refresh_research_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = tuple(SOURCES),
    bytes_per_commit: int = 64 * 2**30,
) -> DataFrame:
    """Incrementally load new data into the stored prices, statements, series, company info and summary metrics.

    The input directory holds all data landed so far. Each run reads only new files and merges only new records, in
    batches of about ``bytes_per_commit``, so an interruption loses at most one batch per source. Each rejected record
    is written once to ``<source>_quarantine`` with its rejection reason.

    Returns a reconciliation report computed from the stored tables. For each source and fetch date, delivered rows are
    split into duplicates (``repeat_count``), rejected records, records that supply a current row, and unused records.
    """
    unknown_sources = [name for name in sources if name not in SOURCES]
    if unknown_sources or not sources:
        raise ValueError(
            f"unknown source(s) {unknown_sources}; choose one or more of {', '.join(SOURCES)}"
        )
    folder = get_working_dir(spark, output_dir)
    trackers = {
        name: IngestionTracker(spark, data_dir, name, folder) for name in sources
    }

    @inheritable_thread_target(spark)
    def refresh_source(name: str) -> DataFrame:
        trackers[name].load_new(
            partial(SOURCES[name].merge, folder=folder), bytes_per_commit
        )
        return _build_load_report(spark, folder, name, trackers[name])

    # Sources share no tables, so they load concurrently and a failure in one does not stop the others.
    with ThreadPoolExecutor(len(trackers)) as pool:
        return reduce(DataFrame.union, pool.map(refresh_source, trackers))


def _build_load_report(
    spark: SparkSession, folder: str, name: str, intake: IngestionTracker
) -> DataFrame:
    """Build a source's reconciliation counts per fetch date. Every stored row has a fetch time, so no join is needed."""
    source = SOURCES[name]

    def get_distinct_records(df: DataFrame) -> DataFrame:
        return (
            df.select(intake.record_id, fetch_date())
            .distinct()
            .select("fetch_date", lit(1))
        )

    # The quarantine table already has one row per record-level reject, so it needs no deduplication.
    quarantined = (
        open_table(spark, folder, f"{name}_quarantine")
        .read()
        .filter(source.is_whole_record)
    )
    counts_by_metric = {
        "delivered": intake.files.read().select("fetch_date", "row_count"),
        "records": intake.records.versions().select("fetch_date", lit(1)),
        "rejected": quarantined.select(fetch_date(), lit(1)),
        "current": get_distinct_records(open_table(spark, folder, source.table).read()),
    }
    tagged_counts = (
        df.toDF("fetch_date", "amount").withColumn("tally", lit(metric))
        for metric, df in counts_by_metric.items()
    )
    delivered, records, rejected, current = (
        F.sum(when(col("tally") == metric, col("amount")).otherwise(0))
        for metric in counts_by_metric
    )
    by_fetch_date = reduce(DataFrame.union, tagged_counts).groupBy(
        lit(name).alias("source_table"), "fetch_date"
    )
    return by_fetch_date.agg(
        delivered.alias("delivered_count"),
        (delivered - records).alias("repeat_count"),
        rejected.alias("rejected_count"),
        current.alias("current_count"),
        (records - rejected - current).alias("unused_count"),
    )
