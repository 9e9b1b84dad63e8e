"""Residuals from a two-way fixed effects model, fitted by least squares.

The fit needs only the count and sum for each pair of labels. The normal equations require each label's residuals to
sum to zero. They are solved directly when there are few labels, and otherwise by conjugate gradients in Spark.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from marketloom.operators.graph import explode_bidirectional
from marketloom.operators.joins import skew_aware_join
from marketloom.runtime import materialize

MAX_DIRECT_LABELS = 1_000

# The solver has converged when no label's mean residual exceeds this fraction of the largest label mean.
_TOLERANCE = 1e-12
_MAX_STEPS = 10_000


def with_fixed_effect_residuals(
    df: DataFrame,
    value_col: str,
    first_col: str,
    second_col: str,
    output_col: str,
    max_direct_labels: int = MAX_DIRECT_LABELS,
) -> DataFrame:
    """Add the residual of ``value_col`` after fixed effects for the non-null labels ``first_col``, ``second_col``."""
    labelled = df.withColumns(
        {"_first": _node_id("1", first_col), "_second": _node_id("2", second_col)}
    )
    pairs = labelled.groupBy("_first", "_second").agg(
        count("*").alias("weight"), F.sum(value_col).alias("total")
    )
    edges = materialize(
        pairs.select(explode_bidirectional("_first", "_second"), "weight", "total")
    )

    is_small = edges.select("node").distinct().count() <= max_direct_labels
    effects = _solve_directly(edges) if is_small else _solve_iteratively(edges)
    residuals = labelled.withColumn(output_col, col(value_col))
    for node_col in ("_first", "_second"):
        residuals = skew_aware_join(
            residuals, effects.toDF(node_col, "_effect"), [node_col]
        )
        residuals = residuals.withColumn(
            output_col, col(output_col) - col("_effect")
        ).drop(node_col, "_effect")
    return residuals


def _node_id(prefix: str, label_col: str) -> Column:
    """Prefix a label so that equal values in the two label columns get distinct node ids."""
    return concat(lit(prefix), col(label_col).cast("string"))


def _solve_directly(edges: DataFrame) -> DataFrame:
    table = edges.toArrow()
    endpoints = [table[column].to_numpy() for column in ("node", "other")]
    nodes = np.unique(endpoints[0])
    src_indices, dst_indices = (np.searchsorted(nodes, labels) for labels in endpoints)
    system = np.zeros((len(nodes), len(nodes)))
    system[src_indices, dst_indices] = table["weight"].to_numpy()
    scale = np.sqrt(system.sum(axis=1))
    system = system / np.outer(scale, scale) + np.eye(len(nodes))
    totals = np.bincount(src_indices, table["total"].to_numpy(), len(nodes))
    effects = np.linalg.lstsq(system, totals / scale, rcond=1e-13)[0] / scale
    return edges.sparkSession.createDataFrame(
        pa.table({"node": pa.array(nodes, pa.string()), "effect": effects})
    )


def _solve_iteratively(edges: DataFrame) -> DataFrame:
    """Solve the normal equations by conjugate gradients, preconditioned by each label's row count."""
    size = col("size")
    residual = col("residual")
    direction = col("direction")
    state = edges.groupBy("node").agg(
        F.sum("weight").alias("size"), F.sum("total").alias("residual")
    )
    state = state.withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    initial_error = previous_norm_sq = None
    for _ in range(_MAX_STEPS):
        norm_sq, error = state.agg(
            F.sum(residual * residual / size), F.max(F.abs(residual) / size)
        ).first()
        initial_error = initial_error or error
        if not error or error <= initial_error * _TOLERANCE:
            return state.select("node", "effect")
        beta = norm_sq / previous_norm_sq if previous_norm_sq else 0.0
        state = state.withColumn("direction", residual / size + beta * direction)

        neighbour_sums = edges.join(
            state.select(col("node").alias("other"), "direction"), "other"
        )
        neighbour_sums = neighbour_sums.groupBy("node").agg(
            F.sum(col("weight") * direction).alias("pull")
        )
        state = materialize(
            state.join(neighbour_sums, "node").withColumn(
                "pull", col("pull") + size * direction
            )
        )
        step_size = norm_sq / state.agg(F.sum(direction * col("pull"))).first()[0]
        updates = {
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * col("pull"),
        }
        state = state.withColumns(updates).drop("pull")
        previous_norm_sq = norm_sq
    raise RuntimeError(f"the effects did not converge in {_MAX_STEPS} steps")
