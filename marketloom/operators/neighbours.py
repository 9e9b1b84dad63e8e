"""Exact k-nearest-neighbour search within groups, using equi-joins on grid cells.

The grid is hierarchical: cells at each *level* have side 1, 2, 4 and so on. For every site (a distinct coordinate
within a group), the search finds the smallest enclosing cell that contains enough other sites. The distance to the
k-th nearest site in that cell bounds the search radius, and only cells within that radius are probed. Dense regions
use fine grids and outliers use coarse ones. Each cell is probed by few sites, because those sites must be far apart
relative to the cell size, so the worst-case cost is O(n log n).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
)

from marketloom.operators.joins import skew_aware_join
from marketloom.operators.records import top_n_per_key
from marketloom.runtime import materialize


def nearest_neighbours(
    points: DataFrame, key: str, group: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours within its group, breaking ties by the lower ``key``.

    The output columns are ``key``, ``neighbour_no``, ``neighbour`` and ``squared_distance``. Coordinates must be
    rank-like: positive, and either equal or at least 1 apart.
    """
    # Each point matches itself and is only filtered out at the end, so search for one extra neighbour.
    search_k = k + 1
    site_cols = [group, *axes]
    sites = materialize(
        top_n_per_key(points, site_cols, [key], search_k, "_place")
        .groupBy(*site_cols)
        .agg(F.min(key).alias("site"), collect_list(key).alias("residents"))
        # This DataFrame is small but fans out below, so set the partition count explicitly rather than by data size.
        .repartition(points.sparkSession.sparkContext.defaultParallelism, "site")
    )
    grid = _Grid(sites, group, axes)

    initial_probes = grid.with_cell(_find_finest_levels(grid, search_k))
    nearest_in_cell = top_n_per_key(
        grid.visit(initial_probes), ["site"], ["squared_distance"], search_k, "_place"
    )
    radii = materialize(
        nearest_in_cell.groupBy("site", *site_cols).agg(
            F.max("squared_distance").alias("squared_reach")
        )
    )

    in_radius = grid.visit(grid.cells_within_reach(radii)).filter(
        col("squared_distance") <= col("squared_reach")
    )
    candidates = in_radius.withColumn("neighbour", explode("residents"))
    nearest = (
        top_n_per_key(
            candidates, ["site"], ["squared_distance", "neighbour"], search_k, "_place"
        )
        .groupBy("site", *site_cols)
        .agg(
            sort_array(collect_list(struct("squared_distance", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != col(key)), 1, k
    )
    return (
        skew_aware_join(points, nearest, site_cols)
        .select(key, posexplode(neighbours).alias("index", "found"))
        .select(
            key,
            (col("index") + 1).alias("neighbour_no"),
            "found.neighbour",
            "found.squared_distance",
        )
    )


class _Grid:
    """Hierarchical grid index that maps sites to cells at the resolution given by each row's ``level`` column."""

    def __init__(self, sites: DataFrame, group: str, axes: Sequence[str]):
        self.sites = sites
        self.group = group
        self.axes = axes
        self.cell = [*(f"cell_{axis}" for axis in axes), "level", group]

    @staticmethod
    def index(coordinate: Column) -> Column:
        return floor(coordinate / F.pow(2.0, "level"))

    def with_cell(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"cell_{axis}": self.index(col(axis)) for axis in self.axes}
        )

    def cells_within_reach(self, radii: DataFrame) -> DataFrame:
        """Return one row per cell in each site's search radius, at a level giving at most three cells per axis."""
        radius = ceil(sqrt("squared_reach"))
        probes = radii.withColumn(
            "level", ceil(log2(greatest(radius, lit(1)))).cast("int")
        )
        for axis in self.axes:
            cell_indices = sequence(
                self.index(col(axis) - radius), self.index(col(axis) + radius)
            )
            probes = probes.withColumn(f"cell_{axis}", explode(cell_indices))
        return probes

    def visit(self, probes: DataFrame) -> DataFrame:
        """Join each probe to the sites in its cell. A group's sites are indexed only at the levels it probes."""
        levels = probes.groupBy(self.group).agg(collect_set("level").alias("levels"))
        sites = skew_aware_join(self.sites, levels, [self.group])
        indexed = self.with_cell(sites.withColumn("level", explode("levels")))
        targets = indexed.select(
            *self.cell,
            "residents",
            *(col(axis).alias(f"other_{axis}") for axis in self.axes),
        )
        deltas = [col(axis) - col(f"other_{axis}") for axis in self.axes]
        pairs = probes.join(targets.hint("merge"), self.cell)
        return pairs.withColumn(
            "squared_distance", sum(delta * delta for delta in deltas)
        )


def _find_finest_levels(grid: _Grid, min_sites: int) -> DataFrame:
    """Return each site's finest level at which its cell contains at least ``min_sites`` sites, or its whole group."""
    extent = grid.sites.agg(F.max(array_max(array(*grid.axes)))).first()[0] or 1
    levels = lit(list(range(math.floor(extent).bit_length())))
    cells = grid.with_cell(
        grid.sites.drop("residents").withColumn("level", explode(levels))
    )
    # Capping cells at ``min_sites`` sites before the shuffle still identifies the sparse ones and keeps all their rows.
    capped = top_n_per_key(cells, grid.cell, ["site"], min_sites, "_place")
    sparse = capped.withColumn(
        "size", count("*").over(Window.partitionBy(*grid.cell))
    ).filter(col("size") < min_sites)
    return materialize(
        sparse.groupBy("site", grid.group, *grid.axes).agg(
            (F.max("level") + 1).alias("level")
        )
    )
