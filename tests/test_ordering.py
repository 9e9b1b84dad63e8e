"""Tests that row numbers, ranks, medians and timelines match reference results regardless of partitioning."""

import itertools
import math
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    spark_partition_id,
    zeroifnull,
)

from marketloom.operators import ordering
from marketloom.operators.ordering import (
    RankSpec,
    exact_medians,
    with_average_ranks,
    with_row_number,
    with_ranks_and_row_number,
)
from marketloom.operators.records import get_latest_records
from marketloom.operators.reshape import explode_range
from marketloom.operators.timelines import (
    daily_periods,
    merge_daily_periods,
    as_of_join,
    with_previous_value,
)
from tests.support.by_hand import average_ranks, nan_to_none, group_rows
from tests.support.compare import assert_same_rows


@pytest.fixture(params=["plain windows", "many slices"])
def slices(spark, request):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    if request.param == "many slices":
        request.getfixturevalue("large_groups")
        spark.conf.set("spark.sql.shuffle.partitions", 23)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def make_skewed_rows():
    """Generate skewed rows: most belong to one group, and most of that group's rows share one value."""
    rng = random.Random(1)
    values = [7.0] * 12 + [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1.5,
        2.0,
        9.0,
    ]
    return [
        (key, rng.choice(["hot"] * 6 + ["a", "", None]), rng.choice(values))
        for key in range(600)
    ]


SKEWED_SCHEMA = "key long, label string, value double"


def test_ties_get_average_rank(spark):
    df = spark.createDataFrame(
        list(enumerate([30.0, 20.0, 20.0, 10.0, None])), "key int, value double"
    )
    ranked_df = with_average_ranks(
        df, ["key"], {"rank": RankSpec("value", descending=True)}
    )
    assert [row["rank"] for row in ranked_df.orderBy("key").collect()] == [
        1,
        2.5,
        2.5,
        4,
        None,
    ]


def test_ranks_with_ties_across_partitions(spark, slices):
    rows = make_skewed_rows()
    rank_specs = {
        "up": RankSpec("value"),
        "down_in_group": RankSpec("value", descending=True, group="label"),
    }
    values = [nan_to_none(row[2]) for row in rows]
    labels = [row[1] for row in rows]
    expected = zip(
        range(len(rows)),
        average_ranks(values),
        average_ranks(values, labels, descending=True),
    )
    ranked_df = with_average_ranks(
        spark.createDataFrame(rows, SKEWED_SCHEMA), ["key"], rank_specs
    )
    assert_same_rows(ranked_df.select("key", *rank_specs).collect(), expected)


def test_row_numbers_ordered_by_rank_based_score(spark, slices):
    rows, expected = make_skewed_rows(), []
    for group in group_rows(rows, lambda row: row[1]).values():
        scores = [
            -(rank or 0.0)
            for rank in average_ranks([nan_to_none(row[2]) for row in group])
        ]
        sorted_pairs = sorted(zip(scores, (row[0] for row in group)))
        expected += [
            (key, score, position)
            for position, (score, key) in enumerate(sorted_pairs, 1)
        ]
    df = spark.createDataFrame(rows, SKEWED_SCHEMA)
    score_exprs = {"score": -zeroifnull("rank")}
    numbered_df = with_ranks_and_row_number(
        df,
        ["key"],
        {"rank": RankSpec("value")},
        score_exprs,
        ["score", "key"],
        ["label"],
    )
    assert_same_rows(
        numbered_df.select("key", "score", "row_position").collect(), expected
    )


def test_row_numbers_per_group_across_partitions(spark, slices):
    rows = make_skewed_rows()
    groups = group_rows(reversed(rows), lambda row: row[1]).values()
    expected = [
        (row[0], position) for group in groups for position, row in enumerate(group, 1)
    ]
    numbered_df = with_row_number(
        spark.createDataFrame(rows, SKEWED_SCHEMA), [desc("key")], ["label"]
    )
    assert_same_rows(numbered_df.select("key", "row_position").collect(), expected)


def test_only_oversized_groups_are_split(spark, large_groups, monkeypatch):
    split_dfs = []
    original_in_slices = ordering._in_slices
    monkeypatch.setattr(
        ordering,
        "_in_slices",
        lambda df, *args: split_dfs.append(df) or original_in_slices(df, *args),
    )
    input_df = spark.range(30).selectExpr("id", "if(id < 20, NULL, id) AS label")
    actual = with_row_number(input_df, ["id"], ["label"]).collect()
    assert sorted((row.id, row.row_position) for row in actual) == [
        (n, n + 1 if n < 20 else 1) for n in range(30)
    ]
    assert [df.count() for df in split_dfs] == [20]


def test_medians_across_partitions(spark, slices):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randint(0, size)) for _ in range(size)]
        for size in (1, 2, 3, 4, 301, 500)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_medians(
        spark.createDataFrame(rows, "size int, value double"),
        ["size"],
        "value",
        "median",
    )
    assert_same_rows(
        medians_df.collect(),
        [(size, statistics.median(values)) for size, values in groups.items()],
    )


def test_latest_records_are_partially_deduplicated_before_shuffle(spark, capsys):
    get_latest_records(
        spark.createDataFrame(make_skewed_rows(), SKEWED_SCHEMA), ["label"], ["key"]
    ).explain()
    plan = capsys.readouterr().out
    assert "Partial" in plan[plan.index("Exchange") :]


def test_large_exploded_range_is_complete_and_distributed_across_partitions(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 95_000)], "key int, size int")
    exploded_df = explode_range(df, col("size"), "n", ["key"]).withColumn(
        "task", spark_partition_id()
    )
    stats_df = exploded_df.groupBy("key").agg(
        count("*"), count_distinct("n"), F.max("n"), count_distinct("task") > 1
    )
    assert_same_rows(
        stats_df.collect(), [(2, 1, 1, 0, False), (3, 95_000, 95_000, 94_999, True)]
    )


def make_timeline_rows():
    """Generate time series rows for two keys, with gaps ranging from one second to several days."""
    rng = random.Random(3)
    timestamp = datetime(2024, 1, 1)
    rows = []
    for _ in range(400):
        timestamp += timedelta(seconds=rng.choice([1] * 8 + [50, 3600, 250_000]))
        rows.append((rng.choice("aaab"), timestamp, rng.choice([1, 1, 1, 2])))
    return rows


TIMELINE_SCHEMA = "key string, moment timestamp_ntz, value int"


def test_previous_values_across_days(spark):
    histories = group_rows(make_timeline_rows(), lambda row: row[0]).values()
    expected = [
        (*row, previous_row[2])
        for rows in histories
        for row, previous_row in zip(rows, [[None] * 3, *rows])
    ]
    actual_df = with_previous_value(
        spark.createDataFrame(make_timeline_rows(), TIMELINE_SCHEMA),
        ["key"],
        ["moment"],
        "value",
        "previous",
    )
    assert_same_rows(actual_df.collect(), expected)


def test_consecutive_equal_values_merge_into_periods_across_days(spark):
    expected = []
    for key, rows in group_rows(make_timeline_rows(), lambda row: row[0]).items():
        runs = [list(run) for _, run in itertools.groupby(rows, lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][1], end_time, run[0][2], len(run))
            for run, end_time in zip(runs, end_times)
        ]
    daily_df = daily_periods(
        spark.createDataFrame(make_timeline_rows(), TIMELINE_SCHEMA),
        ["key"],
        "moment",
        ["value"],
    )
    actual_df = merge_daily_periods(daily_df, ["key"])
    assert_same_rows(actual_df.collect(), expected)


def test_as_of_join_matches_latest_record_at_or_before_timestamp(spark):
    rows = make_timeline_rows()
    facts = make_timeline_rows()[10::7]
    expected = [
        (
            *row,
            max(
                (f[1:] for f in facts if f[0] == row[0] and f[1] <= row[1]),
                default=None,
            ),
        )
        for row in rows
    ]
    left_df, right_df = (
        spark.createDataFrame(side, TIMELINE_SCHEMA) for side in (rows, facts)
    )
    actual_df = as_of_join(left_df, col("key"), "moment", right_df, "fact")
    assert sorted(actual_df.collect()) == sorted(expected)
