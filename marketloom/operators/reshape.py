"""Reshaping between long tables, which support arbitrary keys, and wide tables, which are easier to read."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from marketloom.functions.arrays import constant_array

# Up to this many columns, conditional aggregation is cheaper than building a map.
_MAX_NARROW_COLUMNS = 16
_RANGE_BLOCK_SIZE = 10_000


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from job parameters. Unlike with ``createDataFrame``, reads start no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = constant_array(
        [dict(zip(schema.names, row)) for row in rows], schema.simpleString()
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def collect_column_names(labels: DataFrame) -> list[str]:
    """Collect the sorted distinct values of a single-column DataFrame, for use as a wide table's column names."""
    return sorted(row[0] for row in labels.distinct().collect())


def resolve_name_collisions(
    names: Sequence[str], reserved: Sequence[str]
) -> dict[str, str]:
    """Map a unique column name to each of ``names``, appending underscores if it is ``reserved`` or already used."""
    used = {name.lower() for name in reserved}
    columns = {}
    for name in names:
        column = name
        while column.lower() in used:
            column += "_"
        used.add(column.lower())
        columns[column] = name
    return columns


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that Spark does not inline it into every column derived from it."""
    return explode_outer(array(value))


def pivot_to_wide(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot ``value_col`` to one row per key. ``columns`` maps each output column name to a label in ``label_col``.

    Labels must be unique within a key. Unlike ``pivot``, this supports multiple columns for the same label, dots in
    column names, and any number of columns.
    """
    if 0 < len(columns) <= _MAX_NARROW_COLUMNS:
        return df.groupBy(*keys).agg(
            *(
                F.max(when(col(label_col) == label, col(value_col))).alias(name)
                for name, label in columns.items()
            )
        )
    entry = when(col(label_col).isNotNull(), struct(label_col, value_col))
    value_map = col("_found")
    grouped = df.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias("_found")
    )
    grouped = grouped.withColumn("_found", evaluate_once(value_map))
    return grouped.select(
        *keys, *(value_map[label].alias(name) for name, label in columns.items())
    )


def explode_range(
    df: DataFrame, count: Column, index_col: str, keys: Sequence[str]
) -> DataFrame:
    """Repeat each row ``count`` times, with a 0-based index in ``index_col``.

    Each range is first split into blocks and repartitioned, so a very large count does not skew a single task.
    """
    block_starts = explode(sequence(lit(0), count - 1, lit(_RANGE_BLOCK_SIZE)))
    blocks = (
        df.filter(count > 0)
        .withColumn("_start", block_starts)
        .repartition(*keys, "_start")
    )
    indexes = sequence(
        "_start", least(col("_start").cast("long") + _RANGE_BLOCK_SIZE, count) - 1
    )
    return blocks.withColumn(index_col, explode(indexes)).drop("_start")
