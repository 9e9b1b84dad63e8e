"""Incremental ingestion: track which files and records of an input table have been loaded.

Tracking files avoids rereading them. Tracking record IDs avoids reprocessing redelivered records, or the existing
rows of a file that was overwritten with a longer one.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, regexp_extract, unix_micros

from marketloom.functions.conditions import is_in
from marketloom.operators.joins import skew_aware_join
from marketloom.runtime import materialize
from marketloom.sinks.layout import SortedTable
from marketloom.sinks.tables import KeyedTable
from marketloom.sources.tables import SCHEMAS, read_whole_table, repartition_if_small

_FILE_IDENTITY_COLUMNS = ["file", "file_bytes", "modified_at"]


def fetch_date() -> Column:
    """Return the date part of ``fetched_at``."""
    return col("fetched_at").cast("date").alias("fetch_date")


class IngestionTracker:
    """Track the loaded files and records of input table ``name`` in state tables under ``folder``."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str, folder: str):
        self.record_id = next(iter(SCHEMAS[name]))
        self.files = KeyedTable(
            spark,
            folder,
            f"{name}_files",
            ["file", "fetch_date"],
            ["row_count", "modified_at"],
        )
        self.records = SortedTable(
            spark, folder, f"{name}_records", [self.record_id], ["fetch_date"]
        )
        # Identify files by their path relative to the table, so the input directory can be moved.
        self._landed = read_whole_table(spark, data_dir, name).select(
            "*",
            regexp_extract(
                "_metadata.file_path", rf"/{name}\.parquet(|/.*)\z", 1
            ).alias("file"),
            col("_metadata.file_size").alias("file_bytes"),
            unix_micros("_metadata.file_modification_time").alias("modified_at"),
        )

    def load_new(
        self, load_batch: Callable[[DataFrame], None], batch_bytes: int
    ) -> None:
        """Pass new records to ``load_batch``, in file batches of roughly ``batch_bytes``.

        A batch is recorded only after it has been loaded. An interrupted run therefore replays at most one batch,
        and ``load_batch`` must be idempotent.
        """
        is_first_run = not self.files.exists()
        row_counts = self._landed.groupBy(*_FILE_IDENTITY_COLUMNS, fetch_date()).agg(
            count("*").alias("row_count")
        )
        if is_first_run:
            # Every file must be counted anyway, so reuse the counts as the file listing.
            row_counts = materialize(row_counts)
        batches = list(
            self._batches(row_counts if is_first_run else self._landed, batch_bytes)
        )
        # Spark re-evaluates the file name filter on every row, so skip it when one batch covers the whole table.
        is_whole_table = is_first_run and len(batches) == 1
        for files in batches:
            batch_df = (
                self._landed
                if is_whole_table
                else self._landed.filter(is_in("file", files))
            )
            new_records = batch_df.drop(*_FILE_IDENTITY_COLUMNS)
            if self.records.exists():
                loaded_ids = self.records.lookup(
                    new_records.select(self.record_id)
                ).select(self.record_id)
                new_records = skew_aware_join(
                    new_records, loaded_ids, [self.record_id], "left_anti"
                )
            load_batch(
                repartition_if_small(new_records)
                if "body" in new_records.columns
                else new_records
            )
            self.records.merge(new_records.select(self.record_id, fetch_date()))
            self.files.merge(row_counts.filter(is_in("file", files)))

    def _batches(self, source_df: DataFrame, batch_bytes: int) -> Iterator[list[str]]:
        """Yield batches of pending files. The first run yields one even with no input, so the tables get created."""
        pending_files = source_df.select(*_FILE_IDENTITY_COLUMNS).distinct()
        is_first_run = not self.files.exists()
        if not is_first_run:
            pending_files = pending_files.join(
                self.files.read(), _FILE_IDENTITY_COLUMNS, "left_anti"
            )
        batch, total_bytes = [], 0
        # Collecting is safe because the driver already holds the table's file listing.
        for file, file_bytes, _ in sorted(
            pending_files.collect(), key=lambda row: (row.modified_at, row.file)
        ):
            if batch and total_bytes + file_bytes > batch_bytes:
                yield batch
                batch, total_bytes = [], 0
            batch.append(file)
            total_bytes += file_bytes
        if batch or is_first_run:
            yield batch
