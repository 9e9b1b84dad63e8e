"""Read an input table as a file stream and process it in micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketloom import files
from marketloom.sources.tables import read_whole_table, table_path

# Maximum input bytes per core in a micro-batch, which limits the work lost on interruption.
BATCH_BYTES_PER_CORE = 64 * 2**20
# Approximate number of micro-batches used to process a single-file table.
SINGLE_FILE_BATCHES = 3


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, folder: str
) -> DataFrame:
    """Read the input table ``name`` as a stream with its declared schema.

    A directory is streamed in place. A single-file table is first split into smaller files staged under ``folder``.
    """
    df = read_whole_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(df.schema)
    cores = spark.sparkContext.defaultParallelism
    if files.is_directory(spark, path):
        return reader.option(
            "maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE
        ).parquet(path)

    staging_dir = f"{folder}/arrivals/{files.get_file_fingerprint(spark, path)}"
    if not files.has_success_marker(spark, staging_dir):
        rows_per_file = math.ceil(df.count() / (SINGLE_FILE_BATCHES * cores))
        df.write.options(
            **files.SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=rows_per_file
        ).parquet(staging_dir, mode="append")
    file_count = sum(
        child.endswith(".parquet") for child in files.list_directory(spark, staging_dir)
    )
    files_per_batch = math.ceil(file_count / SINGLE_FILE_BATCHES)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{folder}/arrivals/*"
    )


def run_foreach_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None,
) -> None:
    """Pass each micro-batch of new or updated rows to ``process_batch``, resuming from the checkpoint in ``folder``.

    Returns once the backlog is processed or, given a ``trigger_interval`` such as ``"1 minute"``, polls for new files
    until stopped. An interrupted batch is replayed on restart, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: process_batch(batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
