"""Partition documents into size-balanced shards of similar documents, using a k-d tree over their metadata.

The tree is built one level at a time. Each node is split along its widest dimension at the byte-weighted median. All
medians of a level are computed together without sorting: tasks aggregate their rows into a histogram per node, and the
bin containing the median is refined until it is small enough to assign to one side. Only one row per node is
collected, and the texts are shuffled once, when slots are assigned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    octet_length,
    replace,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from marketloom.llm.columns import (
    pack_passthrough_columns,
    uniform_hash,
    sanitized_text_column,
)
from marketloom.llm.numbering import compute_bucket_offsets, with_group_index
from marketloom.runtime import materialize, get_shuffle_partitions

# Each tree level is collected and broadcast, at under 100 bytes per node.
MAX_SHARDS = 2**19

_NUM_BINS = 256
_MAX_FLOAT = 3e38


@dataclass(frozen=True)
class _MedianSearch:
    """Search state for node ``shard``: its median is ``goal`` bytes into the rows keyed from ``low`` to ``high``."""

    shard: int
    left_shards: int
    axis: int
    goal: float
    low: list[float]
    high: list[float]


def text_dimensions() -> list[Column]:
    """Return the default dimensions: text length, bytes per character (a proxy for script) and mean line length.

    Identical texts match on all three, so they share a shard unless a split must separate them to keep shards balanced.
    """
    size = octet_length(sanitized_text_column()) + 1
    num_lines = size - octet_length(replace(sanitized_text_column(), lit("\n")))
    return [
        log(size),
        size / (length(sanitized_text_column()) + 1),
        log(size / num_lines),
    ]


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 2**30,
    dimensions: Sequence[Column | str] | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus one, so 1 for null), ``shard`` and ``slot`` (consecutive from 0 per shard).

    The shard count is ``shards`` if given, and is otherwise derived from ``target_bytes``. A split deviates from its
    median by at most half of ``tolerance`` times the shard size, or half a document, so some shards may be empty when
    documents are few or very long. Ties in a dimension are broken by text hash, then by ID hash. Duplicate rows go to
    the same shard and get distinct slots.

    A node's width in each of the ``dimensions`` is normalized by the whole table's range. Null and NaN are treated as
    0, and non-numeric dimensions, such as a source, are hashed.
    """
    dimensions = list(dimensions or text_dimensions())
    df = pack_passthrough_columns(
        docs,
        ["size", "shard", "slot"],
        size=coalesce(octet_length(col("text").cast("string")), lit(0)).cast("bigint")
        + 1,
        point=array(*(_to_coordinate(docs, dimension) for dimension in dimensions)),
        by_text=uniform_hash("text"),
        by_id=uniform_hash("doc_id"),
        order=uniform_hash("doc_id", "text"),
        # Every row starts in node 0. Avoid a literal: Spark would constant-fold it and lose the first join's key.
        shard=floor(uniform_hash("doc_id")),
    )
    points = materialize(df.drop("row"))
    root = _collect_bounding_boxes(points, len(dimensions))
    total_bytes = root[0].weight if root else 0
    num_shards = max(1, -(-total_bytes // target_bytes)) if shards is None else shards
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(
            f"{num_shards} shards were asked for; there must be between 1 and {MAX_SHARDS}"
        )

    # Map each node, identified by its first shard ID, to the number of shards it will be split into.
    leaf_counts, nodes = {0: num_shards}, root
    while searches := [
        _init_median_search(node, root[0], leaf_counts[node.shard])
        for node in nodes
        if leaf_counts[node.shard] > 1
    ]:
        splits = _find_split_points(
            points, searches, tolerance * total_bytes / num_shards
        )
        points = _assign_child_nodes(points, splits)
        df = _assign_child_nodes(df, splits)
        for search in searches:
            leaf_counts[search.shard + search.left_shards] = (
                leaf_counts[search.shard] - search.left_shards
            )
            leaf_counts[search.shard] = search.left_shards
        nodes = (
            _collect_bounding_boxes(points, len(dimensions))
            if max(leaf_counts.values()) > 1
            else []
        )

    bucket = floor(col("order") * -(-8 * get_shuffle_partitions(docs) // num_shards))
    offsets = compute_bucket_offsets(points.withColumn("bucket", bucket), ["shard"])
    indexed_df = with_group_index(
        df.withColumn("bucket", bucket), offsets, ["shard"], ["order"], "slot"
    )
    return indexed_df.select("row.*", "size", col("shard").cast("int"), "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as one Parquet file per shard, sorted by slot."""
    partitioned_df = sharded_df.repartitionById(
        get_shuffle_partitions(sharded_df), "shard"
    ).sortWithinPartitions("shard", "slot")
    partitioned_df.write.partitionBy("shard").parquet(path)


def _to_coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    """Convert a dimension to a finite number. Single precision keeps differences from overflowing or underflowing."""
    value = col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        return uniform_hash(value)
    number = coalesce(nanvl(value.cast("float").cast("double"), lit(0.0)), lit(0.0))
    return least(greatest(number, lit(-_MAX_FLOAT)), lit(_MAX_FLOAT)) + 0.0


def _bounding_box_aggregates(vector_col: str, num_dims: int) -> list[Column]:
    """Return aggregates for a group's total size (``weight``) and its bounding box corners, ``low`` and ``high``."""
    components = [col(vector_col)[index] for index in range(num_dims)]
    low = array(*map(F.min, components))
    high = array(*map(F.max, components))
    return [F.sum("size").alias("weight"), low.alias("low"), high.alias("high")]


def _collect_bounding_boxes(points: DataFrame, num_dims: int) -> list[Row]:
    return (
        points.groupBy("shard")
        .agg(*_bounding_box_aggregates("point", num_dims))
        .collect()
    )


def _init_median_search(node: Row, root: Row, num_leaves: int) -> _MedianSearch:
    def normalized_width(axis: int) -> float:
        return (node.high[axis] - node.low[axis]) / (
            root.high[axis] - root.low[axis] or 1.0
        )

    axis = max(range(len(root.low)), key=normalized_width)
    left_shards = num_leaves // 2
    low = [node.low[axis], 0.0, 0.0]
    high = [node.high[axis], 1.0, 1.0]
    return _MedianSearch(
        node.shard, left_shards, axis, node.weight * left_shards / num_leaves, low, high
    )


def _split_key() -> Column:
    """Return the sort key for the rows of a node that is split along ``axis``."""
    return array(get("point", col("axis").cast("int")), "by_text", "by_id")


def _create_broadcast_df(df: DataFrame, records: list[dict]) -> DataFrame:
    return broadcast(df.sparkSession.createDataFrame(pa.Table.from_pylist(records)))


def _find_split_points(
    points: DataFrame, searches: list[_MedianSearch], tolerance_bytes: float
) -> DataFrame:
    """Return each node's split point, ``cut``: the smallest key assigned to its right child."""
    splits = []
    while searches:
        median_bins = {
            row.shard: row for row in _find_median_bins(points, searches).collect()
        }
        refined_searches = []
        for search in searches:
            box = median_bins[search.shard]
            if box.weight > tolerance_bytes and box.low != box.high:
                refined_searches.append(
                    _MedianSearch(
                        search.shard,
                        search.left_shards,
                        search.axis,
                        box.goal,
                        box.low,
                        box.high,
                    )
                )
            else:
                split_point = (
                    box.low
                    if 2 * box.goal <= box.weight
                    else [*box.high[:2], box.high[2] + 2.0**-53]
                )
                splits.append(
                    {
                        "shard": search.shard,
                        "left_shards": search.left_shards,
                        "axis": search.axis,
                        "cut": split_point,
                    }
                )
        searches = refined_searches
    return _create_broadcast_df(points, splits)


def _find_median_bins(points: DataFrame, searches: list[_MedianSearch]) -> DataFrame:
    """Bin each search's rows by the first key component that still varies, and return the bin containing the median."""
    key = col("key")
    low = col("low")
    high = col("high")
    candidates = points.join(
        _create_broadcast_df(points, [vars(search) for search in searches]), "shard"
    ).withColumn("key", _split_key())
    for i in range(3):
        candidates = candidates.filter(key[i].between(low[i], high[i]))
    fraction = coalesce(
        *(try_divide(key[i] - low[i], high[i] - low[i]) for i in range(3))
    )
    bins = candidates.groupBy(
        "shard", "goal", floor(fraction * _NUM_BINS).alias("bin")
    ).agg(*_bounding_box_aggregates("key", 3))
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - col("weight")
    return bins.withColumn("goal", col("goal") - preceding_weight).filter(
        "goal > 0 AND goal <= weight"
    )


def _assign_child_nodes(df: DataFrame, splits: DataFrame) -> DataFrame:
    shard_offset = when(_split_key() >= col("cut"), col("left_shards")).otherwise(0)
    return (
        df.join(splits, "shard", "left")
        .withColumn("shard", col("shard") + shard_offset)
        .select(*df.columns)
    )
