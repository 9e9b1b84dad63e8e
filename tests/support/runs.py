"""Helpers for running jobs and inspecting their query plans in tests."""

import itertools
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

import pytest

from marketloom.runtime import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from marketloom.sinks.tables import StoredTable


def as_if_large(spark):
    """Force large-data plans: treat every multi-row group as too large for one task and disable broadcasting."""
    return with_limits(spark, {MAX_GROUP_ROWS: 1, MAX_BROADCAST_BYTES: 0})


@contextmanager
def with_limits(spark, limits):
    for setting, value in limits.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting in limits:
            spark.conf.unset(setting)


def configure_plan_thresholds(spark, input_dir):
    """Force large-data plans for the edge-case (``awkward``) dataset and keep the defaults for the sample data."""
    return (
        as_if_large(spark)
        if os.path.basename(input_dir).startswith("awkward")
        else nullcontext()
    )


def stop_after_commit(monkeypatch, commit_number):
    """Interrupt the job right after its ``commit_number``-th commit, counted across all tables."""
    original_commit = StoredTable._commit
    counter = itertools.count(1)

    def commit_then_stop(*args):
        result = original_commit(*args)
        if next(counter) == commit_number:
            raise InterruptedError("stopped by the test")
        return result

    monkeypatch.setattr(StoredTable, "_commit", commit_then_stop)


def get_physical_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_and_count_reads(df):
    """Return the collected rows, plus the file and row counts of the Parquet scans after pruning and data skipping."""

    def find_scans(node):
        if node.nodeName() == "AdaptiveSparkPlan" or node.nodeName().endswith(
            "QueryStage"
        ):
            return find_scans(
                node.executedPlan()
                if node.nodeName() == "AdaptiveSparkPlan"
                else node.plan()
            )
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        return (
            [node]
            if node.nodeName().startswith("Scan parquet")
            else sum(map(find_scans, children), [])
        )

    rows = df.collect()
    scans = find_scans(df._jdf.queryExecution().executedPlan())
    return rows, *(
        sum(scan.metrics().apply(name).value() for scan in scans)
        for name in ("numFiles", "numOutputRows")
    )


@contextmanager
def recorded_plans(spark, record):
    """Call ``record`` with the plan of each checkpointed or written DataFrame, since a job's final plan omits these."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_plan(df):
        record(get_physical_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        )
        yield


def run_selected_jobs(request, build_job):
    """Run each ``job`` in a module's selected tests and return completed ``(DataFrame, rows)`` futures keyed by job.

    Jobs run concurrently because single-threaded query planning dominates their runtime on tiny tables.
    """

    def run_job(job):
        result_df = build_job(job)
        return result_df, result_df.collect()

    jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(run_job, job) for job in sorted(jobs)}
