"""Tests for metric periods, which are built by partitioning pages by ticker and minute before exploding metrics."""

from datetime import datetime, timedelta

from pyspark.sql.functions import spark_partition_id

from marketloom.operators.metrics import daily_metric_periods
from marketloom.operators.timelines import merge_daily_periods
from tests.support.runs import get_physical_plan

PAGES_SCHEMA = "fetch_id bigint, ticker string, fetched_at timestamp_ntz, metrics map<string,string>"


def timestamp_at_second(seconds):
    return datetime(2024, 4, 4) + timedelta(seconds=seconds)


def collect_metric_periods(spark, pages):
    periods_df = merge_daily_periods(
        daily_metric_periods(spark.createDataFrame(pages, PAGES_SCHEMA)),
        ["ticker", "metric"],
    )
    return (
        periods_df.drop("kind", "text_value")
        .orderBy("ticker", "metric", "valid_from")
        .collect()
    )


def test_plan_shuffles_once_before_explode_and_sorts_once(spark):
    plan = get_physical_plan(
        daily_metric_periods(
            spark.createDataFrame(
                [(1, "A", timestamp_at_second(0), {"roe": "1"})], PAGES_SCHEMA
            )
        )
    )
    assert plan.count(") Exchange\n") == plan.count(") Sort\n") == 1
    assert plan.index(") Exchange\n") < plan.index(") Generate\n")


def test_single_day_of_hot_ticker_is_distributed_across_partitions(spark):
    pages_df = spark.createDataFrame(
        [(n, "A", timestamp_at_second(30 * n), {"roe": str(n)}) for n in range(400)],
        PAGES_SCHEMA,
    )
    partition_sizes = [
        size
        for _, size in daily_metric_periods(pages_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 200


def test_handles_ties_duplicates_nulls_and_empty_pages(spark):
    pages = [
        (1, "A", timestamp_at_second(0), {"roe": "1", "roa": "5"}),
        (2, "A", timestamp_at_second(0), {"roe": "2"}),
        (3, "A", timestamp_at_second(10), {}),
        (4, "A", timestamp_at_second(20), None),
        (5, "A", timestamp_at_second(70), {"roe": "2"}),
        (6, "A", timestamp_at_second(80), {"roe": "-"}),
        (7, None, timestamp_at_second(0), {"roe": "3"}),
        (8, "B", None, {"roe": "4"}),
    ]
    assert collect_metric_periods(spark, pages + pages) == [
        (None, "roe", timestamp_at_second(0), None, 3.0, 1),
        ("A", "roa", timestamp_at_second(0), None, 5.0, 1),
        ("A", "roe", timestamp_at_second(0), timestamp_at_second(80), 2.0, 2),
        ("A", "roe", timestamp_at_second(80), None, None, 1),
        ("B", "roe", None, None, 4.0, 1),
    ]
    assert collect_metric_periods(spark, []) == []
