"""Tests for nearest-neighbour search and connected components on degenerate and skewed inputs."""

import random

from marketloom.operators.graph import connected_components
from marketloom.operators.neighbours import nearest_neighbours
from tests.support.by_hand import group_rows
from tests.support.compare import assert_same_rows


def test_nearest_neighbours_with_collinear_clustered_duplicate_and_outlier_points(
    spark,
):
    rng = random.Random(1)
    shapes = {
        "line": [(n, n) for n in range(1, 200)],
        "clump": [(rng.randint(500, 520), rng.randint(500, 520)) for _ in range(300)]
        + [(1, 1), (1024, 3)],
        "copies": [(4.5, 4.5)] * 40 + [(9, 9)],
        "pair": [(1, 2), (2, 1)],
        "alone": [(1, 1)],
    }
    coordinates = [
        (group, float(x), float(y))
        for group, points in shapes.items()
        for x, y in points
    ]
    points = [
        (key, *coords)
        for key, coords in zip(rng.sample(range(10_000), len(coordinates)), coordinates)
    ]
    expected = []
    for members in group_rows(points, lambda point: point[1]).values():
        for key, _, x, y in members:
            nearest = sorted(
                ((x - a) ** 2 + (y - b) ** 2, other)
                for other, _, a, b in members
                if other != key
            )[:3]
            expected += [
                (key, rank, other, distance)
                for rank, (distance, other) in enumerate(nearest, 1)
            ]
    points_df = spark.createDataFrame(
        points, "key long, shape string, x double, y double"
    )
    assert_same_rows(
        nearest_neighbours(points_df, "key", "shape", ["x", "y"], 3).collect(), expected
    )


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(2).sample(range(600), 600)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
        (2000, 1000),
    ]
    expected = [
        *((node, 0) for node in range(1, 600)),
        *((node, 1000) for node in [*range(1001, 1300), 2000]),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect(),
        expected,
    )
