"""Streaming jobs that incrementally update a stored table as records arrive.

Each job stores its tables and checkpoint in a subdirectory of ``output_dir`` named after the job, and resumes from it.
Records can be corrected or redelivered weeks later, so there are no watermarks and late data is never dropped. All
state keeps the latest record per key, which makes results independent of arrival order, batching and duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, size

from marketloom.functions.dates import hour_start
from marketloom.operators.bars import build_interval_bars
from marketloom.operators.metrics import typed_metrics
from marketloom.operators.records import upper_tickers
from marketloom.operators.snapshots import SNAPSHOT_VERSION
from marketloom.operators.valuation import (
    MAGIC_INPUTS,
    magic_ratios,
    rank_by_magic_formula,
)
from marketloom.runtime import cached, get_working_dir
from marketloom.sinks.stores import open_table
from marketloom.sources import macro_payloads, price_bars, screener_pages, summary_pages
from marketloom.streaming import series_state
from marketloom.streaming.arrivals import run_foreach_batch, read_input_stream


def stream_weekly_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``weekly_bars`` and their four-price averages as daily bars and corrections arrive.

    The state for each ticker and week holds the latest bar for each of its seven days, so a correction replaces the
    original bar and can lower a high or a volume. Each micro-batch recomputes only the affected weeks.
    """
    job_dir = f"{get_working_dir(spark, output_dir)}/stream_weekly_bars"
    weekly_table = open_table(spark, job_dir, "weekly_bars")
    weeks_df = price_bars.get_latest_bars_by_week(
        read_input_stream(spark, data_dir, "price_bars", job_dir)
    )
    run_foreach_batch(
        weeks_df,
        job_dir,
        lambda batch_df: weekly_table.refresh(
            build_interval_bars(price_bars.explode_weekly_bars(batch_df))
        ),
        every,
    )
    return weekly_table.read()


def stream_summary_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert all metrics from each company's latest valid page into ``current_metrics`` as pages arrive.

    Blocked pages are written to ``summary_pages_quarantine``.
    """
    job_dir = f"{get_working_dir(spark, output_dir)}/stream_summary_metrics"
    quarantine_table = open_table(spark, job_dir, "summary_pages_quarantine")
    metrics_table = open_table(spark, job_dir, "current_metrics")

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            quarantine_table.merge(
                batch_df.filter(col("reason").isNotNull()).drop("metrics")
            )
            valid_df = batch_df.filter(size("metrics") > 0).drop("reason", "detail")
            metrics_table.merge(valid_df.withColumn("metrics", typed_metrics()))

    parsed_df = summary_pages.parse_pages(
        read_input_stream(spark, data_dir, "summary_pages", job_dir)
    )
    run_foreach_batch(
        summary_pages.with_metrics(parsed_df), job_dir, process_batch, every
    )
    exploded_df = metrics_table.read().select(
        "ticker", "fetch_id", explode("metrics").alias("metric", "value")
    )
    return exploded_df.select("ticker", "metric", "fetch_id", "value.*")


def stream_block_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``block_rate`` with the hourly share of summary fetches that were blocked."""
    job_dir = f"{get_working_dir(spark, output_dir)}/stream_block_rate"
    fetches_table = open_table(spark, job_dir, "summary_fetches")
    rates_table = open_table(spark, job_dir, "block_rate")

    def process_batch(batch_df: DataFrame) -> None:
        affected_hours_df = fetches_table.merge(batch_df).select("hour_start")
        rates_table.refresh(
            _compute_block_rates(fetches_table.lookup(affected_hours_df))
        )

    outcomes_df = read_input_stream(spark, data_dir, "summary_pages", job_dir).select(
        "fetch_id",
        "fetched_at",
        hour_start(col("fetched_at")).alias("hour_start"),
        summary_pages.block_reason().alias("reason"),
    )
    run_foreach_batch(outcomes_df, job_dir, process_batch, every)
    return rates_table.read()


def _compute_block_rates(fetches_df: DataFrame) -> DataFrame:
    return fetches_df.groupBy("hour_start").agg(
        count("*").alias("fetch_count"),
        count_if(col("reason") == "status").alias("status_count"),
        count_if(col("reason") == "challenge").alias("challenge_count"),
        (count("reason") / count("*")).alias("blocked_share"),
    )


def stream_macro_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``latest_values`` with each series' latest and previous value as responses and revisions arrive.

    A revision can retract any value, so all values are kept in streaming state. Each micro-batch recomputes only the
    affected series. Malformed records are written to ``macro_payloads_quarantine``.
    """
    job_dir = f"{get_working_dir(spark, output_dir)}/stream_macro_latest"
    quarantine_table = open_table(spark, job_dir, "macro_payloads_quarantine")
    latest_table = open_table(spark, job_dir, "latest_values")

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            quarantine_table.merge(series_state.extract_rejects(batch_df))
            latest_table.refresh(series_state.extract_latest_values(batch_df))

    parsed_df = macro_payloads.parse_payloads(
        read_input_stream(spark, data_dir, "macro_payloads", job_dir)
    )
    run_foreach_batch(
        series_state.track_series(macro_payloads.validate_entries(parsed_df)),
        job_dir,
        process_batch,
        every,
    )
    return latest_table.read().filter(col("observation_count") > 0)


def stream_screen_completion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``screen_completion`` as pages arrive, tracking which screens have all their pages and can be queried."""
    job_dir = f"{get_working_dir(spark, output_dir)}/stream_screen_completion"
    records_table = open_table(spark, job_dir, "screener_page_records")
    completion_table = open_table(spark, job_dir, "screen_completion")

    def process_batch(batch_df: DataFrame) -> None:
        affected_screens_df = records_table.merge(batch_df).select("screen_id")
        completion_table.refresh(
            screener_pages.compute_screen_completion(
                records_table.lookup(affected_screens_df)
            )
        )

    run_foreach_batch(
        screener_pages.extract_page_metadata(
            read_input_stream(spark, data_dir, "screener_pages", job_dir)
        ),
        job_dir,
        process_batch,
        every,
    )
    return completion_table.read()


def stream_magic_formula(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the market-wide magic formula ``ranking`` as fundamentals arrive.

    One new row can change every rank, so each micro-batch overwrites the whole ranking in a single commit.
    """
    job_dir = f"{get_working_dir(spark, output_dir)}/stream_magic_formula"
    fundamentals_table = open_table(spark, job_dir, "current_fundamentals")
    ranking_table = open_table(spark, job_dir, "ranking")
    output_columns = (
        "ticker",
        "snapshot_date",
        "sector_key",
        *magic_ratios(),
        "total_rank",
        "total_sector_rank",
    )

    def process_batch(batch_df: DataFrame) -> None:
        fundamentals_table.merge(batch_df)
        ranking_table.replace(
            rank_by_magic_formula(
                fundamentals_table.read(), ["ticker"], keep=["snapshot_date"]
            ).select(*output_columns)
        )

    history_df = upper_tickers(
        read_input_stream(spark, data_dir, "company_history", job_dir)
    )
    run_foreach_batch(
        history_df.select(*MAGIC_INPUTS, "snapshot_date", *SNAPSHOT_VERSION),
        job_dir,
        process_batch,
        every,
    )
    return ranking_table.read()
