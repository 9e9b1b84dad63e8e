"""Keyed tables laid out for data skipping, so that Spark's native scan reads very little to look up a few keys.

Each commit is sorted by key, both across and within files, so Parquet's min/max statistics prune most row groups and
pages. If a key is within a row group's bounds but absent, the group is pruned by its dictionary or, when it has too
many distinct keys for dictionary encoding, by its Bloom filter.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from marketloom.functions.dates import in_range
from marketloom.operators.joins import skew_aware_join
from marketloom.operators.pruning import KeySet
from marketloom.sinks.tables import KeyedTable
from marketloom.sources.price_bars import (
    BAR_KEY_COLUMNS,
    BAR_VERSION_COLUMNS,
    PRICE_COLUMNS,
)
from marketloom.sources.tables import SCHEMAS

# The row group size bounds how much must be read for one key. Parquet's default is eight times this.
ROW_GROUP_BYTES = 16 * 2**20
_BLOOM_FILTER_KEYS = 100_000


class SortedTable(KeyedTable):
    """A keyed table optimised for point lookups on its first key column."""

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which holds the first key column and optionally others."""
        rows = KeySet.of(keys_df, self.keys[0]).select(self.versions())
        if len(keys_df.columns) > 1:
            rows = skew_aware_join(
                rows, keys_df.distinct(), keys_df.columns, "left_semi"
            )
        return self._without_obsolete(rows)

    def versions(self) -> DataFrame:
        """Return one row per key and current commit, without deduplicating and therefore without a shuffle."""
        return self._load(self.current_folders())

    def _writer(self, rows: DataFrame, *partition_columns: str) -> DataFrameWriter:
        sort_columns = [*partition_columns, *self.keys]
        options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            f"parquet.bloom.filter.enabled#{self.keys[0]}": True,
            f"parquet.bloom.filter.expected.ndv#{self.keys[0]}": _BLOOM_FILTER_KEYS,
        }
        return (
            rows.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .write.options(**options)
        )


class BarTable(SortedTable):
    """The current daily bars, partitioned by calendar quarter and sorted by ticker and date within each partition."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str = "daily_bars"):
        super().__init__(spark, output_dir, name, BAR_KEY_COLUMNS, BAR_VERSION_COLUMNS)

    def commits_between(self, *bounds: Column | None) -> list[DataFrame]:
        """Return each commit's bars between a start and end date, oldest commit first. Either bound may be ``None``."""
        quarter = col("quarter")
        # An unpartitioned commit has a null quarter, so partition pruning does not apply to it.
        partition_filter = quarter.isNull() | in_range(
            quarter, *(None if day is None else _quarter_of(day) for day in bounds)
        )
        predicate = partition_filter & in_range(col("bar_date"), *bounds)
        return [
            commit_df.filter(predicate).drop("quarter")
            for commit_df in self._in_quarters(self.current_folders())
        ]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        with_quarter_df = rows.withColumn("quarter", _quarter_of(col("bar_date")))
        return super()._writer(with_quarter_df, "quarter").partitionBy("quarter")

    def _load(self, paths: list[str]) -> DataFrame:
        return reduce(DataFrame.union, self._in_quarters(paths)).drop("quarter")

    def _in_quarters(self, paths: list[str]) -> list[DataFrame]:
        if not paths:
            raise FileNotFoundError(f"no bars have been loaded into {self.folder}")
        column_types = {**SCHEMAS["price_bars"], "ohlc4": "double", "quarter": "int"}
        column_names = (
            *BAR_KEY_COLUMNS,
            *PRICE_COLUMNS,
            "volume",
            *BAR_VERSION_COLUMNS,
            "ohlc4",
            "quarter",
        )
        schema = ", ".join(f"{name} {column_types[name]}" for name in column_names)
        return [self.spark.read.load(path, self.file_format, schema) for path in paths]


def _quarter_of(day: Column) -> Column:
    """Return the quarter partition value for a date, e.g. 20243 for Q3 2024."""
    return year(day) * 10 + F.quarter(day)
