"""Tests for fitted models and estimates, validated against dense linear algebra, exact counts and held-out accuracy."""

import math
import random
from bisect import bisect_left, bisect_right
from fractions import Fraction

import numpy as np
import pytest

from marketloom.jobs import JOBS
from marketloom.models.clipping import clip_outliers
from marketloom.models.effects import with_fixed_effect_residuals
from marketloom.models.naive_bayes import predict_leave_one_out
from marketloom.models.regression import with_fitted_values
from marketloom.operators.factors import with_approx_percentiles
from tests.support.by_hand import average_ranks, group_rows
from tests.support.compare import assert_same_rows
from tests.support.tables import read_input_rows, stored


def filter_finite_rows(rows, *columns):
    return [
        row
        for row in rows
        if all(
            row[column] is not None and math.isfinite(row[column]) for column in columns
        )
    ]


def least_squares_fit(target, labels, features=()):
    design_matrix = np.array(
        [
            [value == level for value in column]
            for column in labels
            for level in set(column)
        ]
        + list(features),
        float,
    ).T
    return design_matrix @ np.linalg.lstsq(design_matrix, np.array(target))[0]


def test_neutralized_roa(spark, data_dir):
    rows = [
        row
        for row in filter_finite_rows(read_input_rows(data_dir, "companies"), "roa")
        if None not in (row["industry"], row["country"])
    ]
    roa, *labels = (
        [row[column] for row in rows] for column in ("roa", "industry", "country")
    )
    expected = dict(
        zip((row["company_id"] for row in rows), roa - least_squares_fit(roa, labels))
    )
    actual = {
        row.company_id: row.neutral_roa
        for row in JOBS["neutralized_roa"](spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("max_direct_labels", [0, 100])
def test_fixed_effects_with_chained_and_disconnected_labels(spark, max_direct_labels):
    rng = random.Random(1)
    pairs = [
        (str(edge // 2), str((edge + 1) // 2))
        for edge in range(7)
        for _ in range(1 + 30 * (edge % 2))
    ]
    rows = [
        (key, *pair, rng.gauss(0, 5))
        for key, pair in enumerate(pairs + [("x", "y")] * 2)
    ]
    df = spark.createDataFrame(rows, "key int, a string, b string, value double")
    actual = (
        with_fixed_effect_residuals(df, "value", "a", "b", "rest", max_direct_labels)
        .orderBy("key")
        .collect()
    )
    _, *labels, values = zip(*rows)
    assert [row.rest for row in actual] == pytest.approx(
        values - least_squares_fit(values, labels), abs=1e-8
    )


def test_fair_multiples(spark, data_dir):
    features = ("roa", "eps_past_5y", "debt_eq")
    rows = filter_finite_rows(
        read_input_rows(data_dir, "companies"), "p_fcf", *features
    )
    rows = [row for row in rows if row["p_fcf"] > 0 and row["sector_key"] is not None]
    multiples, sectors, *columns = (
        [row[column] for row in rows] for column in ("p_fcf", "sector_key", *features)
    )
    fitted = np.exp(least_squares_fit(np.log(multiples), [sectors], columns)).tolist()
    expected = [
        (row["company_id"], row["sector_key"], row["p_fcf"], f, row["p_fcf"] / f)
        for row, f in zip(rows, fitted)
    ]
    assert_same_rows(JOBS["fair_multiple_model"](spark, data_dir).collect(), expected)


def test_fit_with_collinear_and_constant_features(spark):
    rng = random.Random(2)
    rows = [
        (
            key,
            str(key % 3),
            float(key % 7),
            0.3 * (key % 7),
            0.1 * (key % 3),
            rng.random(),
        )
        for key in range(60)
    ]
    df = spark.createDataFrame(
        rows, "key int, label string, a double, b double, c double, y double"
    )
    actual = (
        with_fitted_values(df, "y", ["a", "b", "c"], "label", "fitted")
        .orderBy("key")
        .collect()
    )
    _, labels, *features, target = zip(*rows)
    assert [row.fitted for row in actual] == pytest.approx(
        least_squares_fit(target, [labels], features)
    )


def test_fit_ignores_feature_with_no_within_group_variance(spark):
    df = spark.range(0, 900, 1, 7).selectExpr(
        "id", "id % 29 AS label", "0.1d * (id % 29) AS x", "sqrt(id) AS y"
    )
    actual = with_fitted_values(df, "y", ["x"], "label", "fitted").collect()
    expected = least_squares_fit(
        [row.y for row in actual], [[row.label for row in actual]]
    )
    assert [row.fitted for row in actual] == pytest.approx(expected)


def reference_sigma_clip(label, values):
    retained, iterations = [Fraction(value) for value in values], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return (
                label,
                len(values),
                len(retained),
                iterations,
                float(mean),
                float(min(retained)),
                float(max(retained)),
            )
        retained, iterations = inliers, iterations + 1


def test_clipped_multiples(spark, data_dir):
    rows = [
        row
        for row in filter_finite_rows(read_input_rows(data_dir, "companies"), "p_fcf")
        if row["p_fcf"] > 0
    ]
    industries = group_rows(rows, lambda row: row["industry"])
    expected = [
        reference_sigma_clip(name, [r["p_fcf"] for r in group])
        for name, group in industries.items()
        if name is not None
    ]
    assert_same_rows(
        JOBS["clipped_industry_multiples"](spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("max_local_values", [0, 12, 1000])
def test_single_task_and_distributed_clipping_match_reference(spark, max_local_values):
    groups = {
        "tails": [float(n % 5) for n in range(40)] + [30.0, 900.0, -2e4],
        "on the limit": [0.1] * 9 + [0.7],
        "equal": [0.1] * 30,
        "single": [4.0],
    }
    df = spark.createDataFrame(
        [(label, v) for label, values in groups.items() for v in values],
        "g string, v double",
    )
    expected = [reference_sigma_clip(*group) for group in groups.items()]
    assert_same_rows(
        clip_outliers(df, "g", "v", 3.0, max_local_values).collect(), expected
    )


def test_peer_clusters(spark, data_dir):
    factors = ("market_cap", "roa", "p_fcf", "debt_eq")
    rows = filter_finite_rows(read_input_rows(data_dir, "companies"), *factors)
    percentiles = [
        [rank / len(rows) for rank in average_ranks([row[factor] for row in rows])]
        for factor in factors
    ]
    actual = JOBS["peer_clusters"](spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in actual],
        zip((row["company_id"] for row in rows), *percentiles),
    )

    def sum_of_squares(members):
        return len(members) * np.var([row[1:5] for row in members], axis=0).sum()

    clusters = group_rows(actual, lambda row: row.cluster_no)
    assert sorted(clusters) == list(range(8))
    assert sum(map(sum_of_squares, clusters.values())) <= sum_of_squares(actual) / 2
    assert len({row[1:] for row in actual}) == len({row[1:5] for row in actual})


def test_leave_one_out_prediction_has_no_label_leakage(spark):
    def predict(*rows):
        texts_df = spark.createDataFrame(
            [(key, *row) for key, row in enumerate(rows)],
            "key int, text string, label string",
        )
        return [
            row.guess
            for row in predict_leave_one_out(texts_df, "key", "text", "label", "guess")
            .orderBy("key")
            .collect()
        ]

    other_rows = [
        ("oil gas", "energy"),
        ("oil wells", "energy"),
        ("chips", "tech"),
        ("…", None),
    ]
    for held_out_label in ("tech", "one of a kind", None):
        predictions = predict(("Oil oil oil", held_out_label), *other_rows)
        assert predictions[0] == "energy" and None not in predictions
    assert predict(("oil", "energy"), ("chips", None)) == [None, "energy"]


def assert_near_quantile(sorted_values, value, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.01 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def assert_percentiles(pairs):
    assert all((value is None) == (percentile is None) for value, percentile in pairs)
    values, percentiles = zip(*sorted(pair for pair in pairs if pair[0] is not None))
    assert list(percentiles) == sorted(percentiles) and len(
        set(zip(values, percentiles))
    ) == len(set(values))
    for value, percentile in zip(values, percentiles):
        lower = bisect_left(values, value) / len(values)
        upper = bisect_right(values, value) / len(values)
        assert lower - 0.01 <= percentile <= upper + 0.01


def test_approx_percentiles_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 5d, exp(id * 7919 % 60000 / 2000d)) AS value"
    )
    assert_percentiles(with_approx_percentiles(df, {"percentile": "value"}).collect())
