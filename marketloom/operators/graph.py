"""Connected components using the large-star and small-star algorithm of Kiveris et al. (2014).

Each edge points from a ``node`` to a smaller ``root``. The two steps rewire edges until each component is a star
centred on its minimum node. They converge in a logarithmic number of iterations regardless of path length, and never
collect a node's adjacency list.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from marketloom.operators.joins import skew_aware_join
from marketloom.runtime import materialize, shipped


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node of its component.

    The minimum node itself has no output row.
    """
    oriented_df = edge_list_df.select(
        greatest(*edge_list_df.columns).alias("node"),
        least(*edge_list_df.columns).alias("root"),
    )
    edges_df = oriented_df.filter(col("node") != col("root"))
    while True:
        # Sort for determinism: a retried task gets the same batches, so all downstream tasks see the same edges.
        sorted_df = edges_df.sortWithinPartitions("root", "node")
        edges_df = materialize(
            sorted_df.mapInArrow(_contract_batches, edges_df.schema).distinct()
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(materialize(_large_star(edges_df)))


@shipped
def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch's components into stars with union-find, which saves iterations without adding a shuffle."""
    for batch in batches:
        parents = {}

        def find(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for edge in zip(*(column.to_pylist() for column in batch.columns)):
            min_root, max_root = sorted(map(find, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        yield pa.record_batch(
            [list(parents), [find(node) for node in parents]], schema=batch.schema
        )


def explode_bidirectional(src_col: str, dst_col: str) -> Column:
    """Explode an edge into two rows, one per direction, with columns ``node`` and ``other``."""
    directions = ((src_col, dst_col), (dst_col, src_col))
    return inline(
        array(
            *(
                struct(col(a).alias("node"), col(b).alias("other"))
                for a, b in directions
            )
        )
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    by_node = edges_df.select(explode_bidirectional("node", "root")).groupBy("node")
    degrees_df = by_node.agg(
        count("*").alias("degree"), bool_or(col("other") < col("node")).alias("is_leaf")
    )
    return degrees_df.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = skew_aware_join(
        edges_df,
        _min_neighbours(edges_df).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    rewired_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = skew_aware_join(edges_df, _min_neighbours(edges_df), ["node"])
    return joined_df.select(rewired_node.alias("node"), col("least").alias("root"))
