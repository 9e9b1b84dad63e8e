"""Skew-aware joins to per-key lookup tables, for data where one key may account for much of the table.

Spark's adaptive skew join optimization cannot be relied on here: it skips a join if one side is an aggregate on the
join key, which these lookup tables usually are.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from marketloom.functions.text import quoted
from marketloom.runtime import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    get_limit,
    materialize,
    materialize_with_metrics,
)

# Only the N most frequent keys are salted. Any other key accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key. Supports inner, left, semi and anti joins.

    The lookup table is materialized, and broadcast if its estimated size is small. Otherwise a salted shuffle join
    spreads each hot key's rows across tasks and replicates that key's lookup rows to each of them.
    """
    return Facts.store(lookup_df).join(df, keys, how)


@dataclass(frozen=True)
class Facts:
    """A materialized lookup table with its estimated size, reusable across joins."""

    rows: DataFrame
    size: int
    measures: Sequence[int] = ()

    @classmethod
    def store(cls, lookup_df: DataFrame, *measures: Column) -> "Facts":
        """Materialize the lookup table, computing its ``size`` and any integer ``measures`` in the same pass.

        The size estimates bytes in Spark's memory: eight per value, plus the contents of variable-length values.
        """
        row_size_sql = " + ".join(
            _size_estimate_sql(quoted(field.name), field.dataType)
            for field in lookup_df.schema
        )
        materialized_df, (size, *measure_values) = materialize_with_metrics(
            lookup_df, expr(f"sum(8L + {row_size_sql})"), *measures
        )
        return cls(materialized_df, size, measure_values)

    def part(self, *columns: str, where: Column | None = None) -> "Facts":
        """Return a subset of the columns and rows, reusing the existing size estimate as an upper bound."""
        return Facts(
            (self.rows if where is None else self.rows.filter(where)).select(*columns),
            self.size,
        )

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to this lookup table. See ``skew_aware_join``."""
        if self.size <= get_limit(df, MAX_BROADCAST_BYTES):
            return df.join(broadcast(self.rows), list(keys), how)
        return _salted_join(df, self.rows, list(keys), how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    required_salts = least(
        ceil(count("*") / get_limit(df, MAX_GROUP_ROWS)), lit(_MAX_SALTS)
    )
    skewed_keys_df = (
        df.groupBy(*keys).agg(required_salts.alias("_salts")).filter(col("_salts") > 1)
    )
    hot_keys_df = broadcast(
        materialize(skewed_keys_df.orderBy(desc("_salts")).limit(_MAX_HOT_KEYS))
    )

    # Hashing the primitive columns spreads a key whose rows all arrive in one partition. Adding the partition ID,
    # which is stable across task retries, also spreads exact duplicates.
    primitive_cols = [
        field.name for field in df.schema if _is_primitive_type(field.dataType)
    ]
    num_salts = coalesce("_salts", lit(1))
    salt = pmod(
        F.hash(*map(quoted, [*keys, *primitive_cols])).cast("bigint")
        + spark_partition_id(),
        num_salts,
    )
    salted_df = (
        df.join(hot_keys_df, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _size_estimate_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + zeroifnull(octet_length({value_sql}))"
    if isinstance(data_type, VariantType):
        return _size_estimate_sql(f"to_json({value_sql})", StringType())
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_estimate_sql(
                        f"{value_sql}.{quoted(field.name)}", field.dataType
                    )
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        accessor_types = {
            "map_keys": data_type.keyType,
            "map_values": data_type.valueType,
        }
        return " + ".join(
            _size_estimate_sql(f"{accessor}({value_sql})", ArrayType(element_type))
            for accessor, element_type in accessor_types.items()
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _size_estimate_sql("item", data_type.elementType)
        is_variable_size = "item" in element_size_sql
        total_size_sql = (
            f"aggregate({value_sql}, 0L, (n, item) -> n + {element_size_sql})"
            if is_variable_size
            else f"array_size({value_sql}) * ({element_size_sql})"
        )
        return f"16L + zeroifnull({total_size_sql})"
    return "8L"


def _is_primitive_type(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)
