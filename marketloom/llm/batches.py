"""Batch size settings for full documents. Operators never set them; jobs apply them and then restore the session."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from marketloom.runtime import materialize

# Spark's default batch sizes suit narrow rows. With full documents they use hundreds of megabytes per core.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[bool]:
    """Temporarily apply the ``BATCH_SETTINGS`` not already set on the session, and yield whether any were applied."""
    override_keys = [key for key in BATCH_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in override_keys:
            spark.conf.set(key, BATCH_SETTINGS[key])
        yield bool(override_keys)
    finally:
        for key in override_keys:
            spark.conf.unset(key)


def in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job so that it runs inside ``small_batches``.

    Spark reads these settings at execution time, so if any were applied, the result is materialized before they are
    unset.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with small_batches(spark) as has_overrides:
            result_df = job(spark, *args, **kwargs)
            return materialize(result_df) if has_overrides else result_df

    return wrapper
