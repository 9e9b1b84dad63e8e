"""Tests that skew-aware joins match regular joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, repeat, spark_partition_id

from marketloom.operators.joins import Facts, skew_aware_join


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows are exact duplicates of one row."""
    return spark.range(0, 4000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 700, 1)) AS key"
    )


@pytest.fixture
def facts(rows):
    return rows.filter("key < 600").groupBy("key").count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(rows, facts, large_groups, how):
    salted_df = skew_aware_join(rows, facts, ["key"], how)
    expected_df = rows.join(facts, "key", how)
    assert salted_df.columns == expected_df.columns
    assert sorted(salted_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_hot_key_is_distributed_across_partitions(rows, facts, large_groups):
    joined_df = skew_aware_join(rows, facts, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.filter("key = 0").groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 1000


def test_hot_key_in_single_input_partition_is_redistributed(spark, facts, large_groups):
    skewed_df = (
        spark.range(4000)
        .selectExpr("if(id % 2 = 0, 0, id % 700) AS key", "id")
        .repartition(4, "key")
    )
    joined_df = skew_aware_join(skewed_df, facts, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.filter("key = 0").groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 1000


@pytest.mark.parametrize(
    "value",
    [
        "text",
        "array(text, NULL)",
        "map(1, array(named_struct('a.b', text)))",
        "array_repeat(id, 1250)",
    ],
)
def test_size_estimate_includes_nested_values(spark, value):
    facts_df = (
        spark.range(10)
        .withColumn("text", repeat(lit("é"), 5000))
        .selectExpr(f"{value} AS `the.value`")
    )
    assert 100_000 <= Facts.store(facts_df).size <= 102_000
    assert Facts.store(facts_df.limit(0)).size == 0


def test_metrics_are_not_double_counted_after_shuffle(facts):
    assert Facts.store(facts, count("*"), F.max("key")).measures == [facts.count(), 599]
    assert Facts.store(facts.orderBy("count")).size == 24 * facts.count()


def test_facts_are_broadcast_only_within_size_threshold(rows, facts, capsys, request):
    skew_aware_join(rows, facts, ["key"]).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    request.getfixturevalue("large_groups")
    skew_aware_join(rows, facts, ["key"]).explain()
    assert "SortMergeJoin" in capsys.readouterr().out
