"""Equi-join on hash buckets that produces bounded-size tiles instead of individual row pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from marketloom.operators.joins import skew_aware_join

_TILE_KEYS = ["bucket", "left_slice", "right_slice"]


def join_tiles(left: DataFrame, right: DataFrame | None, tile_rows: int) -> DataFrame:
    """Join two (``bucket``, ``member``) DataFrames on ``bucket``, returning ``left`` and ``right`` member arrays.

    Each pair of members in a bucket appears in exactly one tile. A bucket side with more than ``tile_rows`` members is
    hash-partitioned into slices of about that size, and each pair of slices forms a tile. This distributes skewed
    buckets across the cluster without dropping any pairs.

    If ``right`` is None, ``left`` is self-joined and only one of each pair of symmetric tiles is returned.
    """
    is_self_join = right is None
    combined = left.withColumn("is_left", lit(True))
    combined = combined.unionByName(
        (left if is_self_join else right).withColumn("is_left", lit(False))
    )
    is_left = col("is_left")

    slice_counts = combined.groupBy("bucket").agg(
        ceil(count_if(is_left) / tile_rows).alias("left_slices"),
        ceil(count_if(~is_left) / tile_rows).alias("right_slices"),
    )
    skewed_buckets = slice_counts.filter("left_slices > 1 OR right_slices > 1")
    sliced = skew_aware_join(combined, skewed_buckets, ["bucket"], "left").fillna(
        1, ["left_slices", "right_slices"]
    )

    own_slices = when(is_left, col("left_slices")).otherwise(col("right_slices"))
    other_slices = when(is_left, col("right_slices")).otherwise(col("left_slices"))
    replicated = (
        sliced.filter("left_slices > 0 AND right_slices > 0")
        .withColumn("own", pmod(xxhash64("member"), own_slices))
        .withColumn("other", explode(sequence(lit(0), other_slices - 1)))
        .withColumn("left_slice", expr("if(is_left, own, other)"))
        .withColumn("right_slice", expr("if(is_left, other, own)"))
    )
    if is_self_join:
        replicated = replicated.filter("left_slice <= right_slice")
    tiles = replicated.groupBy(*_TILE_KEYS).agg(
        collect_list(when(is_left, col("member"))).alias("left"),
        collect_list(when(~is_left, col("member"))).alias("right"),
    )
    return tiles.filter((size("left") > 0) & (size("right") > 0)).select(
        "left", "right"
    )
