"""Principal component analysis of weekly returns.

There are far more tickers than weeks, so each task accumulates the week-by-week Gram matrix of its tickers. The
components are the leading eigenvectors of the summed matrix, whose size depends only on the window length.
"""

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    datediff,
    get,
    lit,
    struct,
    transform,
    zip_with,
)

from marketloom.functions.arrays import constant_array
from marketloom.runtime import materialize, shipped


def compute_principal_components(
    returns: DataFrame, count: int, min_weeks: int
) -> tuple[DataFrame, DataFrame]:
    """Return the loadings of each ticker with at least ``min_weeks`` returns, and the ``count`` factor series.

    ``returns`` has ``ticker``, ``week_start`` and ``log_return``. Each ticker is centred on its own mean, and its
    missing weeks are imputed with that mean.
    """
    series = materialize(
        returns.groupBy("ticker")
        .agg(
            collect_list(struct("week_start", "log_return")).alias("weeks"),
            avg("log_return").alias("mean"),
        )
        .filter(F.size("weeks") >= min_weeks)
    )
    dates = col("weeks.week_start")
    first_week, last_week = series.agg(
        F.min(array_min(dates)), F.max(array_max(dates))
    ).first()
    weeks = (
        [
            first_week + timedelta(weeks=index)
            for index in range((last_week - first_week).days // 7 + 1)
        ]
        if first_week
        else []
    )
    vectors = series.select(
        "ticker",
        transform(
            dates, lambda week: (datediff(week, lit(first_week)) / 7).cast("int")
        ).alias("indexes"),
        transform("weeks.log_return", lambda value: value - col("mean")).alias(
            "values"
        ),
    )
    components = _top_eigenvectors(
        _compute_gram_matrix(vectors.drop("ticker"), len(weeks)), count
    )

    def project_onto(component: np.ndarray) -> Column:
        weights = constant_array(component.tolist(), "double")
        return _array_sum(
            zip_with(
                "indexes", "values", lambda index, value: value * get(weights, index)
            )
        )

    loadings = vectors.select(
        "ticker",
        F.size("values").cast("long").alias("week_count"),
        _array_sum(transform("values", lambda value: value * value)).alias(
            "total_squares"
        ),
        *(
            project_onto(component).alias(f"loading_{number}")
            for number, component in enumerate(components, 1)
        ),
    )
    return loadings, returns.sparkSession.createDataFrame(
        _build_factor_table(weeks, components)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _compute_gram_matrix(vectors: DataFrame, size: int) -> np.ndarray:
    partial_sums = vectors.mapInArrow(
        lambda batches: _accumulate_gram_matrix(batches, size),
        "cell long, product double",
    )
    cells = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    gram = np.zeros(size * size)
    gram[cells["cell"].to_numpy()] = cells["product"].to_numpy()
    return gram.reshape(size, size)


@shipped
def _accumulate_gram_matrix(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((size, size))
    for batch in batches:
        indexes = batch["indexes"]
        dense = np.zeros((len(batch), size))
        dense[indexes.value_parent_indices(), indexes.flatten()] = batch[
            "values"
        ].flatten()
        gram += dense.T @ dense
    yield pa.record_batch({"cell": np.arange(size * size), "product": gram.ravel()})


def _top_eigenvectors(gram: np.ndarray, count: int) -> np.ndarray:
    """Return the top ``count`` eigenvectors as rows, each signed so that its largest-magnitude entry is positive."""
    components = np.zeros((count, len(gram)))
    for component, vector in zip(components, np.linalg.eigh(gram).eigenvectors.T[::-1]):
        component[:] = vector * np.sign(vector[np.abs(vector).argmax()])
    return components


def _build_factor_table(weeks: list[date], components: np.ndarray) -> pa.Table:
    factors = {
        f"factor_{number}": component for number, component in enumerate(components, 1)
    }
    return pa.table({"week_start": pa.array(weeks, pa.date32()), **factors})
