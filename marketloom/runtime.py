"""Spark session setup, the shared working directory, and reliable checkpoints that survive executor loss."""

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession

from marketloom import files

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pages and their cells compress so well that Spark's default 1 MB minimum partition takes a core several seconds.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every column expression takes several extra calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is never evicted, so it must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Session config keys and their defaults. They affect the query plan but never the results.
MAX_GROUP_ROWS = "spark.marketloom.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.marketloom.maxBroadcastBytes"
_DEFAULT_LIMITS = {MAX_GROUP_ROWS: 100_000, MAX_BROADCAST_BYTES: 32 * 2**20}


def build_session(
    app_name: str = "marketloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for skewed joins. The master and resources come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_limit(rows: DataFrame, config_key: str) -> int:
    """Return the value of ``MAX_GROUP_ROWS`` or ``MAX_BROADCAST_BYTES`` in the DataFrame's session."""
    return int(rows.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured in the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It gets a new folder in its warehouse, which goes when the session does.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = files.create_temp_directory(
            spark, spark.conf.get("spark.sql.warehouse.dir")
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def get_working_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the directory for a job's persisted state: ``output_dir`` if given, otherwise one unique to this run."""
    return output_dir or f"{get_checkpoint_dir(spark)}/marketloom-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, for results that are reused or iterated on."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[int]]:
    """Checkpoint ``rows`` and collect integer aggregate ``metrics`` in the same pass. Nulls are returned as 0."""
    observed_df = rows.observe("measures", *metrics)
    result_df = materialize(observed_df)
    # Spark reports no metrics for a plan that it has optimised away, so fall back to aggregating the checkpoint.
    return result_df, [
        value or 0
        for value in _observed(observed_df, "measures")
        or result_df.agg(*metrics).first()
    ]


def _observed(rows: DataFrame, name: str) -> list | None:
    # An ``Observation`` would block on a listener event that a busy cluster may drop.
    metrics_option = rows._jdf.queryExecution().observedMetrics().get(name)
    if not metrics_option.isDefined():
        return None
    metrics_row = metrics_option.get()
    return [metrics_row.get(index) for index in range(metrics_row.size())]


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint the small result of large shuffles and have Spark delete the shuffle files immediately."""
    conf = rows.sparkSession.conf
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = conf.get(config_key)
    # A DataFrame captures the value of this setting when it is created.
    conf.set(config_key, True)
    try:
        cleanup_enabled_df = rows.select("*")
    finally:
        conf.set(config_key, previous_value)
    return materialize(cleanup_enabled_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for reuse across several writes. Lineage is preserved, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def shipped(function: Callable) -> Callable:
    """Register a task function's module to be pickled by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
