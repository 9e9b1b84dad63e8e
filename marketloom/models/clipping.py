"""Sigma clipping: iteratively remove each group's outliers until none remain."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, stddev_pop

from marketloom.functions.numbers import finite_or_null
from marketloom.operators.joins import skew_aware_join
from marketloom.runtime import materialize, shipped

# Groups with up to this many values (2 MB) run all their passes in a single task.
MAX_LOCAL_VALUES = 250_000

# Keep values exactly on the threshold, even if floating-point error puts them slightly outside it.
_TOLERANCE_FACTOR = 1 + 1e-12

_RESULT_SCHEMA = "label string, start_count bigint, kept_count bigint, pass_count int, mean double, low double, high double"


def clip_outliers(
    df: DataFrame,
    group_col: str,
    value_col: str,
    deviations: float,
    max_local_values: int = MAX_LOCAL_VALUES,
) -> DataFrame:
    """Per group, repeatedly drop finite values beyond ``deviations`` standard deviations of the mean until none remain.

    Returns the group's ``label``, its ``start_count`` and ``kept_count``, the ``pass_count`` of passes that dropped
    a value, and the ``mean``, ``low`` and ``high`` of the remaining values.
    """
    if deviations < 1:
        raise ValueError(
            "clipping at less than one standard deviation could remove every value"
        )
    values = df.select(col(group_col).alias("label"), col(value_col).alias("value"))
    group_sizes = values.groupBy("label").agg(count("*").alias("start_count"))
    large_groups = materialize(
        group_sizes.filter(col("start_count") > max_local_values)
    )
    limit = deviations * _TOLERANCE_FACTOR

    def clip_small_groups(values_df: DataFrame) -> DataFrame:
        return values_df.groupBy("label").applyInArrow(
            lambda table: _clip_locally(table, limit), _RESULT_SCHEMA
        )

    if large_groups.isEmpty():
        return clip_small_groups(values)
    small_group_values = skew_aware_join(values, large_groups, ["label"], "left_anti")
    return clip_small_groups(small_group_values).unionByName(
        _clip_distributed(values, large_groups, limit)
    )


@shipped
def _clip_locally(table: pa.Table, limit: float) -> pa.Table:
    inliers = np.sort(table["value"].to_numpy())
    pass_count = 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > limit * inliers.std()
    ).any():
        inliers = inliers[~is_outlier]
        pass_count = pass_count + 1
    return pa.table(
        {
            "label": table["label"][:1],
            "start_count": [len(table)],
            "kept_count": [len(inliers)],
            "pass_count": pa.array([pass_count], pa.int32()),
            "mean": [inliers.mean()],
            "low": inliers[:1],
            "high": inliers[-1:],
        }
    )


def _clip_distributed(values: DataFrame, groups: DataFrame, limit: float) -> DataFrame:
    """Clip large groups with one aggregation per pass.

    The remaining values always form an interval, so its bounds are the only state carried between passes.
    """
    active_groups = groups.withColumns({"floor": lit(-np.inf), "ceiling": lit(np.inf)})
    result, pass_count = None, 0
    while True:
        summary = materialize(
            skew_aware_join(values, active_groups, ["label"])
            .filter(col("value").between(col("floor"), col("ceiling")))
            .groupBy("label", "start_count")
            .agg(
                count("*").alias("kept_count"),
                lit(pass_count).alias("pass_count"),
                avg("value").alias("mean"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                finite_or_null(limit * stddev_pop("value")).alias("reach"),
            )
        )
        low, high = col("low"), col("high")
        floor = greatest(low, col("mean") - col("reach"))
        ceiling = least(high, col("mean") + col("reach"))
        has_outliers = (low < high) & ((floor > low) | (ceiling < high))
        converged = summary.filter(~has_outliers).drop("reach")
        result = converged if result is None else result.unionByName(converged)
        unconverged = summary.filter(has_outliers).withColumns(
            {"floor": floor, "ceiling": ceiling}
        )
        active_groups = unconverged.select(*active_groups.columns)
        if active_groups.isEmpty():
            return result
        pass_count += 1
