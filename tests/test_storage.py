"""Tests for stored tables, materialization and the shared checkpoint directory."""

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, concat, count, lit, when

from marketloom.runtime import (
    materialize_and_clean_shuffles,
    materialize_with_metrics,
    get_checkpoint_dir,
)
from marketloom.sinks import tables
from marketloom.sinks.layout import SortedTable
from marketloom.sinks.stores import SORTED_TABLES, open_table
from marketloom.sinks.tables import GroupedTable, KeyedTable, StoredTable
from tests.support.runs import collect_and_count_reads


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot_df = table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(8).filter(assert_true(col("id") < 7, "lost").isNull())
        )
    assert table.read().count() == 3

    table.replace(spark.range(5))
    table.append(spark.range(2))
    assert (
        first_snapshot_df.count(),
        StoredTable(spark, str(tmp_path), "numbers").read().count(),
    ) == (3, 7)
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "00000001-full",
        "00000002-full",
    ]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "numbers" / "note.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("mine")
    assert tables.publish(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert unrelated_file.read_text() == "mine"


def test_compaction_preserves_upserts_and_group_refreshes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    keyed_table = KeyedTable(spark, str(tmp_path), "keyed", ["key"], ["version"])
    grouped_table = GroupedTable(spark, str(tmp_path), "grouped", ["key"])
    for batch in (
        [("a", 5), ("b", 1), ("b", 2)],
        [("a", 3), ("a", 4)],
        [("c", 1)],
        [("b", 3)],
    ):
        batch_df = spark.createDataFrame(batch, "key string, version int")
        keyed_table.merge(batch_df)
        grouped_table.refresh(batch_df)
        assert (
            len(keyed_table.current_folders()) <= 2
            and len(grouped_table.current_folders()) <= 2
        )
    assert sorted(keyed_table.read().collect()) == [("a", 5), ("b", 3), ("c", 1)]
    assert sorted(grouped_table.read().collect()) == [
        ("a", 3),
        ("a", 4),
        ("b", 3),
        ("c", 1),
    ]


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = KeyedTable(spark, str(tmp_path), "keyed", ["id"], ["version"])
    for version, size in enumerate([50_000, 3, 2, 1]):
        table.merge(spark.range(size).withColumn("version", lit(version)))
    assert [Path(folder).name for folder in table.current_folders()] == [
        "00000001-part",
        "00000006-since-2",
    ]
    assert len(table.superseded_folders()) == 4
    assert sorted(table.read().groupBy("version").count().collect()) == [
        (0, 49_997),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


@pytest.mark.parametrize("name", SORTED_TABLES)
def test_lookup_prunes_row_groups_by_key(spark, tmp_path, name):
    table = open_table(spark, str(tmp_path), name)
    leading_key, *other_keys = table.keys
    for version, size in enumerate([700, 300, 0]):
        columns = [f"id AS {key}" for key in other_keys] + [
            f"{version} AS {column}" for column in table.version
        ]
        table.merge(
            spark.range(size).selectExpr(f"id % 100 AS {leading_key}", *columns)
        )

    matched_df = open_table(spark, str(tmp_path), name).lookup(
        spark.range(7, 8).toDF(leading_key)
    )
    rows, _, rows_read = collect_and_count_reads(
        matched_df.select(other_keys[0], table.version[0])
    )
    assert sorted(rows) == [(n, n < 300) for n in range(7, 700, 100)]
    assert table.read().count() == 700 and rows_read <= 1000 // 4


def test_lookup_finds_keys_in_commit_with_different_partitioning(spark, tmp_path):
    df = spark.range(8).withColumn("version", lit(0))
    partitioned_df = df.withColumn("partition", concat(col("id") % 2, lit("-of-2")))
    partitioned_df.write.partitionBy("partition").parquet(
        f"{tmp_path}/keyed/00000001-part"
    )
    table = SortedTable(spark, str(tmp_path), "keyed", ["id"], ["version"])
    assert table.lookup(spark.range(3, 4)).collect() == [(3, 0)]
    table.merge(spark.range(2).withColumn("version", lit(1)))
    assert sorted(table.lookup(spark.range(1, 4)).collect()) == [(1, 1), (2, 0), (3, 0)]
    assert table.lookup(spark.range(0)).collect() == []


def test_metrics_are_computed_from_materialized_rows_when_observation_is_missing(
    spark, monkeypatch
):
    metrics = count("*"), F.sum("id"), F.max(when(col("id") < 0, 1))
    assert materialize_with_metrics(spark.range(5), *metrics)[1] == [5, 10, 0]
    monkeypatch.setattr("marketloom.runtime._observed", lambda df, name: None)
    assert materialize_with_metrics(spark.range(5), *metrics)[1] == [5, 10, 0]


def test_shuffle_files_are_cleaned_up_after_materialization(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            name
            for path in local_dirs
            for _, _, names in os.walk(path)
            for name in names
            if "shuffle" in name
        }

    initial_files = list_shuffle_files()
    deadline = time.monotonic() + 20
    df = spark.range(1000).repartition(3, "id")
    materialized_df = materialize_and_clean_shuffles(df)
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert (
        len(materialized_df.collect()) == len(df.collect()) == 1000
        and list_shuffle_files() - initial_files
    )


def make_stub_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))


def test_local_session_creates_default_checkpoint_dir_in_warehouse(spark, tmp_path):
    session = make_stub_session("local[2]", {"spark.sql.warehouse.dir": str(tmp_path)})
    session._jvm, session._jsc = spark._jvm, spark._jsc
    checkpoint_dir = Path(get_checkpoint_dir(session))
    assert checkpoint_dir.is_dir() and checkpoint_dir.parent == tmp_path
