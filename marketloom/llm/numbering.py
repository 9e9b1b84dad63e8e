"""Distributed row numbering for groups that are too large for a single task.

Each group is split into ordered buckets. Counting rows per bucket benefits from partial aggregation before the shuffle.
A row's index is its position within its bucket plus the row count of all preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from marketloom.operators.joins import skew_aware_join


def compute_bucket_offsets(
    df: DataFrame, group_cols: Sequence[str], bucket_col: str = "bucket"
) -> DataFrame:
    """Return each bucket's row count (``bucket_rows``) and starting offset within its group (``rows_before``)."""
    counts_df = df.groupBy(*group_cols, bucket_col).agg(count("*").alias("bucket_rows"))
    running_total = F.sum("bucket_rows").over(
        Window.partitionBy(*group_cols).orderBy(bucket_col)
    )
    return counts_df.withColumn("rows_before", running_total - col("bucket_rows"))


def with_group_index(
    df: DataFrame,
    offsets_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    index_col: str,
) -> DataFrame:
    """Add a contiguous, zero-based row index within each group, ordered by ``bucket`` and then ``order_by``."""
    bucket_keys = [*group_cols, "bucket"]
    indexed_df = df.withColumn(
        index_col,
        row_number().over(Window.partitionBy(*bucket_keys).orderBy(*order_by)) - 1,
    )
    joined_df = skew_aware_join(
        indexed_df, offsets_df.select(*bucket_keys, "rows_before"), bucket_keys
    )
    return joined_df.withColumn(index_col, col(index_col) + col("rows_before")).drop(
        "rows_before"
    )
