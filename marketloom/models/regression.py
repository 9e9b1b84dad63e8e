"""Least-squares regression with an intercept per group."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count

from marketloom.functions.numbers import covariance
from marketloom.operators.joins import skew_aware_join
from marketloom.runtime import materialize

# Directions in which the scaled features have less relative variance than this are treated as exactly collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def with_fitted_values(
    df: DataFrame,
    target_col: str,
    features: Sequence[str],
    group_col: str,
    output_col: str,
) -> DataFrame:
    """Add the least-squares fit of ``target_col`` on ``features``, with common slopes and one intercept per group.

    The slopes are derived from the pooled within-group covariances, so one aggregation handles any number of groups
    and the linear system has only one row per feature.
    """
    variables = [*features, target_col]
    moments = materialize(
        df.groupBy(group_col).agg(
            array(*map(avg, variables)).alias("_means"),
            array(
                *(covariance(a, b) * count("*") for a in features for b in variables)
            ).alias("_products"),
        )
    )
    pooled = moments.agg(
        *(
            F.sum(col("_products")[cell])
            for cell in range(len(features) * len(variables))
        )
    ).first()
    slopes = _solve_normal_equations(
        np.array([value or 0.0 for value in pooled]).reshape(
            len(features), len(variables)
        )
    )

    means = col("_means")
    contributions = (
        float(slope) * (col(features[index]) - means[index])
        for index, slope in enumerate(slopes)
    )
    fitted = sum(contributions, means[len(features)])
    return (
        skew_aware_join(df, moments.drop("_products"), [group_col])
        .withColumn(output_col, fitted)
        .drop("_means")
    )


def _solve_normal_equations(augmented_matrix: np.ndarray) -> np.ndarray:
    """Solve the normal equations, whose last column is the right-hand side. Constant features get a zero slope."""
    gram = augmented_matrix[:, :-1]
    rhs = augmented_matrix[:, -1]
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(
            gram / np.outer(scale, scale), rhs / scale, rcond=_COLLINEARITY_TOLERANCE
        )[0]
        / scale
    )
