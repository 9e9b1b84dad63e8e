"""Tables with atomic commits on any file system that Spark can write to.

A table is a directory of numbered commits, each an ordinary Spark output directory: ``00000001-full`` replaces all
earlier commits, ``00000002-part`` appends, and ``00000040-since-2`` replaces the commits from number 2 onwards. A
commit becomes visible once Spark writes its ``_SUCCESS`` marker, so an interrupted job leaves the table unchanged.
Nothing is overwritten or deleted, so concurrent readers are safe. A table supports only one writer at a time.
"""

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from marketloom import files
from marketloom.operators.joins import skew_aware_join
from marketloom.operators.records import get_latest_records
from marketloom.operators.timelines import merge_daily_periods

_COMMIT = re.compile(
    r"(?P<number>[0-9]{8})-(?:(?P<full>full)|part|since-(?P<since>[0-9]+))\Z"
)

# A merge writes only its batch. Above this many commits, the recent ones are compacted into one to keep reads fast.
MAX_PARTS = 32


def _first_covered_commit(commit: re.Match) -> int:
    """Return the first commit number that this commit covers."""
    return 1 if commit["full"] else int(commit["since"] or commit["number"])


class StoredTable:
    """A table stored under ``name`` in an output directory."""

    file_format = "parquet"

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        self.spark = spark
        self.folder = f"{output_dir.rstrip('/')}/{name}"
        self._schema: StructType | None = None

    def current_folders(self) -> list[str]:
        """Return the paths of the commits in the current snapshot, oldest first."""
        current_paths, superseded_from = [], math.inf
        for commit in reversed(self._commits()):
            path = f"{self.folder}/{commit[0]}"
            if int(commit["number"]) < superseded_from and files.has_success_marker(
                self.spark, path
            ):
                current_paths.append(path)
                superseded_from = _first_covered_commit(commit)
        return current_paths[::-1]

    def superseded_folders(self) -> list[str]:
        """Return the paths of superseded or incomplete commits, which the owner's retention policy may expire."""
        current_paths = self.current_folders()
        all_paths = (f"{self.folder}/{commit[0]}" for commit in self._commits())
        return [
            path
            for path in all_paths
            if path not in current_paths and path < max(current_paths, default="")
        ]

    def exists(self) -> bool:
        """Return whether the table has any successful commit."""
        return bool(self.current_folders())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        return self._load(self.current_folders())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them read back from storage."""
        return self._commit(rows, "full")

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return them read back from storage."""
        return self._commit(rows, "part")

    def _commits(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _COMMIT.match, sorted(files.list_directory(self.spark, self.folder))
                ),
            )
        )

    def _next_number(self) -> int:
        return 1 + max((int(commit["number"]) for commit in self._commits()), default=0)

    def _commit(self, rows: DataFrame, kind: str) -> DataFrame:
        path = f"{self.folder}/{self._next_number():08d}-{kind}"
        self._writer(rows).format(self.file_format).options(
            **files.SUCCESS_MARKER_OPTIONS
        ).save(path)
        self._schema = rows.schema
        return self._load([path])

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _load(self, paths: list[str], **options: str) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return self.spark.read.load(
            paths, self.file_format, self._schema, recursiveFileLookup=True, **options
        )


class DocumentTable(StoredTable):
    """A table stored as JSON Lines, with each document in the ``document`` column."""

    file_format = "text"

    def read_heads(self) -> DataFrame:
        """Read enough of each document to identify its request and outcome."""
        return self.read()

    def _commit(self, rows: DataFrame, kind: str) -> DataFrame:
        return super()._commit(rows.select("document"), kind)

    def _load(self, paths: list[str], **options: str) -> DataFrame:
        return super()._load(paths, **options).toDF("document")


class StreamedDocumentTable(DocumentTable):
    """A JSON Lines table for documents of any size, written from ``request_id``, ``position`` and ``fragment`` rows.

    Fragments are sorted, spilling to disk if needed, and separated by tabs, which JSON treats as whitespace. The
    fragment at position 0 starts with the request ID and, unless it is the whole document, ends by opening an array.
    """

    def read_heads(self) -> DataFrame:
        """Read each document's header with its array left empty, so the full array is never held in memory."""
        fragment = col("document")
        headers_df = self._load(self.current_folders(), lineSep="\t").filter(
            fragment.rlike(r'\A\n?\{"request_id":')
        )
        return headers_df.select(
            regexp_replace(fragment, r"\[\z", "[]}").alias("document")
        )

    def _commit(self, rows: DataFrame, kind: str) -> DataFrame:
        sorted_df = rows.repartition("request_id").sortWithinPartitions(
            "request_id", "position"
        )
        indexed_df = sorted_df.withColumn(
            "row_in_file", monotonically_increasing_id() % 2**33
        )
        line_break = when(
            (col("position") == 0) & (col("row_in_file") > 0), "\n"
        ).otherwise("")
        return super()._commit(
            indexed_df.select(concat(line_break, "fragment").alias("document")), kind
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.options(lineSep="\t", maxRecordsPerFile=0)


class _IncrementalTable(StoredTable, ABC):
    """A merge-on-read table, in which rows from one commit can supersede rows from another."""

    @abstractmethod
    def _without_obsolete(self, rows: DataFrame) -> DataFrame:
        """Drop superseded rows from the union of several commits."""

    def _add(self, rows: DataFrame) -> DataFrame:
        appended_df = self.append(rows)
        paths = self.current_folders()
        if len(paths) > MAX_PARTS:
            # Compact from the first commit no larger than all later ones combined, so large commits are rarely rewritten.
            sizes = [files.get_directory_size(self.spark, path) for path in paths]
            start_index = next(
                (
                    index
                    for index, size in enumerate(sizes[:-1])
                    if size <= sum(sizes[index + 1 :])
                ),
                -2,
            )
            start_commit = _first_covered_commit(_COMMIT.search(paths[start_index]))
            self._commit(
                self._without_obsolete(self._load(paths[start_index:])),
                f"since-{start_commit}",
            )
        return appended_df


class KeyedTable(_IncrementalTable):
    """A table that keeps the latest row per key.

    The row with the highest ``version`` is kept whichever commit holds it, so merges are idempotent and batches may
    arrive in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        keys: Sequence[str],
        version: Sequence[str],
    ):
        super().__init__(spark, output_dir, name)
        self.keys = keys
        self.version = version

    def merge(self, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch and return its deduplicated rows, read back from storage."""
        return self._add(self._without_obsolete(batch_df))

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        paths = self.current_folders()
        rows = self._load(paths)
        return self._without_obsolete(rows) if len(paths) > 1 else rows

    def _without_obsolete(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, self.keys, self.version)


class GroupedTable(_IncrementalTable):
    """A derived table in which refreshing a group replaces all of that group's existing rows."""

    def __init__(
        self, spark: SparkSession, output_dir: str, name: str, group: Sequence[str]
    ):
        super().__init__(spark, output_dir, name)
        self.group = group

    def refresh(self, rows: DataFrame) -> None:
        """Replace the groups present in ``rows`` and leave the others unchanged."""
        self._add(rows.withColumn("commit_no", lit(self._next_number())))

    def read(self) -> DataFrame:
        """Read each group's rows from the latest commit that contains the group."""
        paths = self.current_folders()
        rows = self._load(paths)
        return (self._without_obsolete(rows) if len(paths) > 1 else rows).drop(
            "commit_no"
        )

    def _without_obsolete(self, rows: DataFrame) -> DataFrame:
        latest_commits_df = rows.groupBy(*self.group).agg(
            F.max("commit_no").alias("commit_no")
        )
        return skew_aware_join(
            rows, latest_commits_df, latest_commits_df.columns, "left_semi"
        ).select(*rows.columns)


class SummaryTable(GroupedTable):
    """A grouped table with one row per group, which is cheaper to read."""

    def _without_obsolete(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, self.group, ["commit_no"])


class PeriodTable(GroupedTable):
    """A table of validity periods for the values tracked per ``keys``.

    Periods are stored as ``daily_periods``, so that a late-arriving reading rewrites only its own day, and are merged
    on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        group: Sequence[str],
        keys: Sequence[str],
    ):
        super().__init__(spark, output_dir, name, group)
        self.keys = keys

    def read(self) -> DataFrame:
        """Read the validity periods, merged across days."""
        return merge_daily_periods(super().read(), self.keys)


def publish(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Replace the table ``name`` with ``rows`` and read them back. Without ``output_dir``, return ``rows`` as is."""
    return (
        StoredTable(rows.sparkSession, output_dir, name).replace(rows)
        if output_dir
        else rows
    )


def publish_documents(documents_df: DataFrame, output_dir: str, name: str) -> None:
    """Replace the table ``name`` with one line of JSON for each row's ``document``."""
    DocumentTable(documents_df.sparkSession, output_dir, name).replace(documents_df)
