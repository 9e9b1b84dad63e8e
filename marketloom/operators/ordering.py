"""Exact row numbers, average ranks and medians for groups of any size.

A plain window sends each group to a single task, and one group can be the whole market. Group sizes are therefore
counted first, and plain windows are used only for groups of up to ``spark.marketloom.maxGroupRows`` rows. Larger groups
are range-partitioned into *slices* of similar size, which spreads a large group, or a long run of ties, across many
tasks. Windows then run within each slice and are corrected with offsets from the group's other slices. Only groups and
ties that span a slice boundary need offsets, so there are at most two per slice for any data, and they are broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    first,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marketloom.functions.numbers import nan_to_null
from marketloom.functions.text import named
from marketloom.operators.joins import Facts
from marketloom.runtime import (
    MAX_GROUP_ROWS,
    get_limit,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

_SLICE = "_slice"

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RankSpec:
    """Specifies a ranking by a numeric ``column``, either over all rows or partitioned by ``group``."""

    column: str
    descending: bool = False
    group: str | None = None

    def sort_value(self) -> Column:
        """Return an ascending sort key that is null for unranked rows. Negative zero is normalized to zero."""
        value = nan_to_null(col(self.column).cast("double"))
        sort_key = lit(0.0) - value if self.descending else lit(0.0) + value
        return when(col(self.group).isNotNull(), sort_key) if self.group else sort_key


def with_row_number(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "row_position",
) -> DataFrame:
    """Number the rows of each ``within`` group from 1. ``order`` should end in columns that break all ties."""
    return with_running_total(rows, lit(1), order, within, name, "_total").drop(
        "_total"
    )


def with_running_total(
    rows: DataFrame,
    weight: Column,
    order: Sequence[Column | str],
    within: Sequence[str],
    running_col: str,
    total_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` as ``running_col``, and its group total as ``total_col``."""
    slice_window = Window.partitionBy(*within, _SLICE).orderBy(*order)
    sum_columns = {
        running_col: F.sum(weight).over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        total_col: F.sum(weight).over(_unbounded_frame(slice_window)),
    }

    def transform_large_groups(large_df: DataFrame) -> DataFrame:
        sliced_df = _in_slices(
            large_df,
            [*within, *order],
            {**sum_columns, "_opens": F.row_number().over(slice_window) == 1},
        )
        return _with_slice_offsets(
            sliced_df, sliced_df.filter("_opens"), within, col(total_col)
        ).select(
            *map(named, rows.columns),
            (col(running_col) + col("_before")).alias(running_col),
            (col("_before") + col(total_col) + col("_after")).alias(total_col),
        )

    return _dispatch_by_group_size(
        rows,
        within,
        lambda small_df: small_df.withColumns(sum_columns),
        transform_large_groups,
    )


def with_average_ranks(
    rows: DataFrame,
    key: Sequence[str],
    ranks: Mapping[str, RankSpec],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each of ``ranks``, computed per ``within`` group. ``key`` must uniquely identify a row.

    Ties get the mean of their positions (1, 2.5, 2.5, 4). Rows with a null or NaN value, or a null group, get a null
    rank and don't affect other rows' ranks.
    """
    if not ranks:
        return rows
    transform_small_groups = partial(_window_ranks, ranks=ranks, within=within)
    return _dispatch_by_group_size(
        rows,
        within,
        transform_small_groups,
        lambda large_df: _sliced_ranks(large_df, key, ranks, within),
    )


def with_ranks_and_row_number(
    rows: DataFrame,
    key: Sequence[str],
    ranks: Mapping[str, RankSpec],
    scores: Mapping[str, Column],
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply ``with_average_ranks``, add the ``scores`` derived from the ranks, then ``with_row_number`` by ``order``.

    Groups that fit in a single task are materialized and shuffled only once for all three steps.
    """
    if not ranks:
        return with_row_number(rows.withColumns(scores), order, within)

    def transform_small_groups(small_df: DataFrame) -> DataFrame:
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*within, _SLICE).orderBy(*order))
            .cast("long")
        )
        return (
            _window_ranks(small_df, ranks, within)
            .withColumns(scores)
            .withColumn("row_position", row_number)
        )

    def transform_large_groups(large_df: DataFrame) -> DataFrame:
        return with_row_number(
            _sliced_ranks(large_df, key, ranks, within).withColumns(scores),
            order,
            within,
        )

    return _dispatch_by_group_size(
        rows, within, transform_small_groups, transform_large_groups
    )


def exact_medians(
    rows: DataFrame, group_cols: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the median of each group's non-null values, averaging the middle two when the count is even.

    Avoids Spark's ``median``, which holds all of a group's distinct values in the memory of one task.
    """
    value_counts_df = (
        rows.filter(col(value).isNotNull())
        .groupBy(*group_cols, value)
        .agg(count("*").alias("_count"))
    )
    cumulative_df = with_running_total(
        value_counts_df, col("_count"), [value], group_cols, "_through", "_total"
    )
    midpoint = col("_total") / 2
    middle_df = cumulative_df.filter(
        (col("_through") >= midpoint) & (col("_through") - col("_count") <= midpoint)
    )
    return middle_df.groupBy(*group_cols).agg(avg(value).alias(name))


def _dispatch_by_group_size(
    rows: DataFrame,
    within: Sequence[str],
    transform_small: _Transform,
    transform_large: _Transform,
) -> DataFrame:
    """Apply ``transform_small`` to groups that fit in one task, each as one slice, and ``transform_large`` to the rest.

    The input is materialized first so that counting and sampling don't recompute its lineage.
    """
    materialized_df, (row_count,) = materialize_with_metrics(
        rows.withColumn(_SLICE, lit(0)), count("*")
    )
    if row_count <= get_limit(rows, MAX_GROUP_ROWS):
        return transform_small(materialized_df).drop(_SLICE)
    if not within:
        return transform_large(materialized_df.drop(_SLICE))
    keyed_df = materialized_df.withColumn("_group", xxhash64(*within, _SLICE))
    oversized_df = (
        keyed_df.groupBy("_group")
        .count()
        .filter(col("count") > get_limit(rows, MAX_GROUP_ROWS))
    )
    oversized_groups = Facts.store(oversized_df)
    if not oversized_groups.size:
        return transform_small(materialized_df).drop(_SLICE)
    small_df, large_df = (
        oversized_groups.join(keyed_df, ["_group"], how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return (
        transform_small(small_df)
        .drop(_SLICE)
        .unionByName(transform_large(large_df.drop(_SLICE)))
    )


def _window_ranks(
    rows: DataFrame, ranks: Mapping[str, RankSpec], within: Sequence[str]
) -> DataFrame:
    return rows.withColumns(
        {name: _window_rank(rank, within) for name, rank in ranks.items()}
    )


def _window_rank(rank: RankSpec, within: Sequence[str]) -> Column:
    value = rank.sort_value()
    window = Window.partitionBy(*within, *filter(None, [rank.group]), _SLICE).orderBy(
        value.asc_nulls_last()
    )
    return when(
        value.isNotNull(), (F.rank().over(window) + count("*").over(window)) / 2
    )


def _sliced_ranks(
    rows: DataFrame,
    key: Sequence[str],
    ranks: Mapping[str, RankSpec],
    within: Sequence[str],
) -> DataFrame:
    """Compute all ranks in one sort by exploding each row into one entry per rank. The first entry carries the row."""
    entries = [
        struct(
            lit(index).alias("_rank_no"),
            (col(rank.group) if rank.group else lit(None))
            .cast("string")
            .alias("_peers"),
            rank.sort_value().alias("_value"),
        )
        for index, rank in enumerate(ranks.values())
    ]
    rank_no = col("_rank_no")
    exploded_df = (
        rows.select(
            *dict.fromkeys([*key, *within]),
            struct("*").alias("_row"),
            inline(array(*entries)),
        )
        .withColumn("_row", when(rank_no == 0, col("_row")))
        .filter((rank_no == 0) | col("_value").isNotNull())
    )
    rank_columns = [
        F.max(when(rank_no == index, col("_rank"))).alias(name)
        for index, name in enumerate(ranks)
    ]
    return (
        _rank_entries(exploded_df, [*within, "_rank_no", "_peers"], key)
        # A row's few entries are in different slices, so partial aggregation before the shuffle would not help.
        .repartition(*key)
        .groupBy(*key)
        .agg(first("_row", ignorenulls=True).alias("_row"), *rank_columns)
        .select("_row.*", *ranks)
    )


def _rank_entries(
    entries_df: DataFrame, group_cols: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Add ``_rank``, the average rank of ``_value``. A hash of ``key`` spreads tied values across slices."""
    slice_window = Window.partitionBy(*group_cols, _SLICE).orderBy(
        asc_nulls_last("_value")
    )
    sliced_df = _in_slices(
        entries_df,
        [*group_cols, asc_nulls_last("_value"), xxhash64(*key)],
        {
            "_first": F.rank().over(slice_window),
            "_last": count("*").over(slice_window),
            "_size": count("*").over(_unbounded_frame(slice_window)),
            "_index": F.row_number().over(slice_window),
        },
    )
    min_rank = col("_first")
    max_rank = col("_last")
    boundary_ties_df = sliced_df.filter(
        (col("_index") == min_rank) & ((min_rank == 1) | (max_rank == col("_size")))
    )
    ranked_df = _with_slice_offsets(
        sliced_df, boundary_ties_df.filter(min_rank == 1), group_cols, col("_size")
    )
    ranked_df = ranked_df.withColumn(
        "_rank", col("_before") + (min_rank + max_rank) / 2
    ).drop("_before", "_after")
    # Each tied value in a later slice adds 0.5 to the average rank, and each one in an earlier slice subtracts 0.5.
    tie_offsets_df = _with_slice_offsets(
        ranked_df, boundary_ties_df, [*group_cols, "_value"], max_rank - min_rank + 1
    )
    rank = col("_rank") + (col("_after") - col("_before")) / 2
    return tie_offsets_df.withColumn("_rank", when(col("_value").isNotNull(), rank))


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _in_slices(
    rows: DataFrame, order: Sequence[Column | str], windows: Mapping[str, Column]
) -> DataFrame:
    """Range-partition the rows into slices by ``order`` and add the window columns.

    Range boundaries are sampled, so the result is materialized to give every consumer the same slices.
    ``_all`` is a constant grouping key shared by every row.
    """
    sliced_df = rows.repartitionByRange(*order).withColumn(_SLICE, spark_partition_id())
    # Hash-partitioning by slice ID for the windows would assign several slices to some tasks.
    partitioned_df = sliced_df.repartitionById(get_shuffle_partitions(rows), _SLICE)
    return materialize(partitioned_df.withColumns({**windows, "_all": lit(True)}))


def _with_slice_offsets(
    sliced_df: DataFrame, subtotals_df: DataFrame, keys: Sequence[str], amount: Column
) -> DataFrame:
    """Add each key's total ``amount`` in earlier slices as ``_before``, and in later slices as ``_after``.

    ``subtotals_df`` has one row per key and slice.
    """
    keys = keys or ["_all"]
    key_window = Window.partitionBy(*keys).orderBy(_SLICE)
    running_total = F.sum(amount).over(key_window)
    offsets_df = subtotals_df.select(
        struct(_SLICE, *keys).alias("_part"),
        (running_total - amount).alias("_before"),
        (F.sum(amount).over(_unbounded_frame(key_window)) - running_total).alias(
            "_after"
        ),
    ).filter((col("_before") != 0) | (col("_after") != 0))
    join_condition = [
        col(column).eqNullSafe(col("_part")[column]) for column in (_SLICE, *keys)
    ]
    joined_df = sliced_df.join(broadcast(offsets_df), join_condition, "left").drop(
        "_part"
    )
    return joined_df.withColumns(
        {offset_col: zeroifnull(offset_col) for offset_col in ("_before", "_after")}
    )
