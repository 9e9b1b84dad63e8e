"""Jobs that upsert a batch of landed records into current-state tables.

The input directory holds one batch. Loads are idempotent and batches may arrive out of order: an older record never
overwrites a newer one, and an interrupted load can be rerun. Without an output directory, a job starts from empty
tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketloom.operators.metrics import daily_metric_periods
from marketloom.runtime import get_working_dir
from marketloom.sinks.merges import merge_bars, merge_lines, merge_observations
from marketloom.sinks.stores import open_table
from marketloom.sources.macro_payloads import OBSERVATION_KEY_COLUMNS
from marketloom.sources.price_bars import BAR_KEY_COLUMNS, PRICE_COLUMNS
from marketloom.sources.summary_pages import get_usable_pages, with_metrics
from marketloom.sources.tables import read_bodies, read_whole_table


def daily_bars_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert overlapping price downloads into ``daily_bars`` and return that table, including the OHLC4 average.

    Bars without a date are written to ``price_bars_quarantine``.
    """
    working_dir = get_working_dir(spark, output_dir)
    batch_df = read_whole_table(spark, data_dir, "price_bars")
    merge_bars(batch_df, working_dir)
    return (
        open_table(spark, working_dir, "daily_bars")
        .read()
        .select(*BAR_KEY_COLUMNS, *PRICE_COLUMNS, "volume", "ohlc4", "fetched_at")
    )


def statement_items_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert statement lines into ``statement_items`` and return that table. Restatements overwrite earlier amounts.

    Lines missing a period or a label are written to ``statement_lines_quarantine``.
    """
    working_dir = get_working_dir(spark, output_dir)
    batch_df = read_whole_table(spark, data_dir, "statement_lines")
    merge_lines(batch_df, working_dir)
    return open_table(spark, working_dir, "statement_items").read().drop("line_id")


def macro_observations_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert JSON responses into ``macro_observations`` and return that table. Revisions overwrite earlier values.

    Malformed payloads and entries without a valid date are written to ``macro_payloads_quarantine``.
    """
    working_dir = get_working_dir(spark, output_dir)
    batch_df = read_bodies(spark, data_dir, "macro_payloads")
    merge_observations(batch_df, working_dir)
    return (
        open_table(spark, working_dir, "macro_observations")
        .read()
        .select(*OBSERVATION_KEY_COLUMNS, "obs_value", "fetched_at")
    )


def summary_metric_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge summary pages into ``summary_metric_history``, which holds the validity periods of each metric value.

    Parsed pages are stored in ``summary_readings``. Only the ticker and day pairs in the batch are rebuilt from that
    table, so a late-arriving page is applied in timestamp order and can split a period, and no page is parsed twice.
    """
    working_dir = get_working_dir(spark, output_dir)
    batch_df = read_bodies(spark, data_dir, "summary_pages")
    readings_table = open_table(spark, working_dir, "summary_readings")
    history_table = open_table(spark, working_dir, "summary_metric_history")
    merged_df = readings_table.merge(
        with_metrics(get_usable_pages(batch_df)).withColumn(
            "fetch_day", col("fetched_at").cast("date")
        )
    )
    history_table.refresh(
        daily_metric_periods(
            readings_table.lookup(merged_df.select("fetch_day", "ticker"))
        )
    )
    return history_table.read()
