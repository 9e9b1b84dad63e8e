"""Exact selection of each group's k-th smallest key without sorting the group (Floyd and Rivest, 1975).

Two sampled pivots bracket the target rank and partition the keys. Counting the keys in each partition, with partial
aggregation before the shuffle, identifies the one containing that rank, and only that one is searched next. Each pass
typically retains about 1% of the keys, and the pivots converge once a partition is no larger than the sample size.
Randomness affects only the number of passes, never the result.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    rand,
    row_number,
    sqrt,
    translate,
    when,
)

from marketloom.operators.joins import Facts, skew_aware_join
from marketloom.runtime import MAX_GROUP_ROWS, get_limit, materialize

_MIN_SAMPLE_SIZE = 64
# Place the pivots at least three standard deviations on either side of the target's expected rank in the sample.
_MARGIN = 1.5
_HEX_DIGITS = "0123456789ABCDEF"
_BELOW, _AT_LOW, _BETWEEN, _AT_HIGH, _ABOVE = range(5)


def ascending_sort_keys(
    value: Column, dtype: str = "double", descending: bool = False
) -> list[Column]:
    """Return keys whose ascending order sorts ``value``, of Spark type ``dtype``, in the given direction, nulls last.

    Unlike sort order expressions, these columns can be packed into a struct and compared with a threshold.
    """
    if descending and dtype == "string":
        # The "Z" terminator is greater than every hex digit, so a prefix sorts after the strings that extend it.
        value = concat(
            translate(F.hex(value), _HEX_DIGITS, _HEX_DIGITS[::-1]), lit("Z")
        )
    elif descending:
        value = bitwise_not(value) if dtype.endswith("int") else -value
    return [value.isNull(), value]


def top_k_with_ties(
    df: DataFrame, key: Column, k: Column, group_col: str | None = None
) -> DataFrame:
    """Return the ``k`` rows with the smallest ``key`` in each group, including ties.

    The key and group must be non-null, though struct fields may be null. ``k`` must be at least 1 and constant within
    a group; groups with fewer rows are returned in full. The input is read twice, and only its keys are materialized.
    """
    group_key = col(group_col) if group_col else lit(0)
    thresholds = select_kth_keys(
        df.select(
            group_key.alias("_group"), key.alias("_key"), k.cast("long").alias("_rank")
        )
    )
    if not group_col:
        return df.filter(
            coalesce(key <= thresholds.agg(F.max("_key")).scalar(), lit(True))
        )
    joined = skew_aware_join(
        df, thresholds.withColumnRenamed("_group", group_col), [group_col], "left"
    )
    return joined.filter(coalesce(key <= col("_key"), lit(True))).select(*df.columns)


def select_kth_keys(keys: DataFrame) -> DataFrame:
    """Return the ``_rank``-th smallest ``_key`` of each ``_group`` that has more than ``_rank`` rows."""
    keys = materialize(keys)
    rank = col("_rank")
    size = col("_size")
    group_sizes = keys.groupBy("_group").agg(
        F.max(rank).alias("_rank"), F.count("*").alias("_size")
    )
    pending_groups = Facts.store(group_sizes.filter(rank < size))
    candidates = keys.drop("_rank")
    results = [candidates.limit(0)]
    has_pending = pending_groups.size > 0
    for seed in count():
        if not has_pending:
            return reduce(DataFrame.union, results)
        partitioned = _partition_by_pivots(
            pending_groups.join(candidates, ["_group"]), seed
        )
        is_pivot = col("_part").isin(_AT_LOW, _AT_HIGH)
        targets = Facts.store(
            _find_target_partitions(partitioned, is_pivot), count_if(~is_pivot)
        )
        results.append(targets.rows.filter(is_pivot).select("_group", "_pivot"))
        if has_pending := targets.measures[0] > 0:
            pending_groups = targets.part("_group", "_rank", "_size", where=~is_pivot)
            remaining = targets.part("_group", "_part", where=~is_pivot).join(
                partitioned, ["_group", "_part"], "left_semi"
            )
            candidates = materialize(remaining.select("_group", "_key"))


def _partition_by_pivots(candidates: DataFrame, seed: int) -> DataFrame:
    """Assign each key a ``_part``. Keys equal to a pivot get their own partition, ensuring progress even if all tie."""
    key = col("_key")
    size = col("_size")
    sample_rank = col("_place")
    sample_size = col("_drawn")
    sample = candidates.filter(
        rand(seed) * size < max(get_limit(candidates, MAX_GROUP_ROWS), _MIN_SAMPLE_SIZE)
    )
    window = Window.partitionBy("_group")
    sample = sample.withColumns(
        {
            "_place": row_number().over(window.orderBy(key)),
            "_drawn": F.count("*").over(window),
        }
    )
    expected_rank = col("_rank") * (sample_size / size)
    margin = when(sample_size < size, _MARGIN * sqrt(sample_size)).otherwise(0)
    pivots = sample.groupBy("_group").agg(
        F.max(when(sample_rank <= greatest(expected_rank - margin, lit(1)), key)).alias(
            "_low"
        ),
        F.min(
            when(sample_rank >= least(expected_rank + margin, sample_size), key)
        ).alias("_high"),
    )
    low, high = col("_low"), col("_high")
    part = (
        when(key < low, _BELOW)
        .when(key <= low, _AT_LOW)
        .when(key < high, _BETWEEN)
        .when(key <= high, _AT_HIGH)
    )
    return skew_aware_join(candidates, pivots, ["_group"], "left").withColumn(
        "_part", part.otherwise(_ABOVE)
    )


def _find_target_partitions(partitioned: DataFrame, is_pivot: Column) -> DataFrame:
    """Return each group's partition containing the target key, with its ``_size`` and the key's ``_rank`` within it."""
    pivot = when(
        is_pivot, when(col("_part") == _AT_LOW, col("_low")).otherwise(col("_high"))
    )
    part_sizes = partitioned.groupBy(
        "_group", "_rank", "_part", pivot.alias("_pivot")
    ).agg(F.count("*").alias("_size"))
    offset = F.sum("_size").over(Window.partitionBy("_group").orderBy("_part")) - col(
        "_size"
    )
    return part_sizes.withColumn("_rank", col("_rank") - offset).filter(
        col("_rank").between(1, col("_size"))
    )
