"""Column expressions for documents, and helpers for passing input columns through an operator unchanged."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    left,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A word is a run of characters other than ASCII whitespace. This matches Python's ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_BATCH_SIZE = 256


def sanitize_text(column: Column) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def sanitized_text_column() -> Column:
    """Return the ``text`` column with ``sanitize_text`` applied."""
    return sanitize_text(col("text"))


def text_digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256, for use as a join or grouping key."""
    return unhex(left(sha2(text, 256), lit(32)))


def text_bytes() -> Column:
    """Return the sanitized ``text`` column as UTF-8 bytes."""
    return sanitized_text_column().cast("binary")


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return regexp_count(sanitized_text_column(), lit(WORD_PATTERN)).cast("bigint")


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a pseudo-random number in (0, 1) that is deterministic across runs and task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def pack_passthrough_columns(
    rows: DataFrame, output_names: Iterable[str], **working_cols: Column
) -> DataFrame:
    """Select ``working_cols``, and pack the input columns into a ``row`` struct to avoid name collisions.

    Input columns listed in ``output_names`` are dropped. Unpack with ``select("row.*", *output_names)``.
    """
    quoted_names = (
        "`" + name.replace("`", "``") + "`" for name in rows.drop(*output_names).columns
    )
    return rows.select(
        struct(*quoted_names).alias("row"),
        *(expr.alias(name) for name, expr in working_cols.items())
    )


def with_row_udf_columns(
    rows: DataFrame, schema_ddl: str, row_fn: Callable[..., tuple], *inputs: Column
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying ``row_fn`` to each row's ``inputs``.

    Only the inputs are sent to Python, as Arrow batches, and they are converted to Python objects in small chunks.
    """
    schema = DataType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(map(row_fn, *values), arrow_type)
            for values in iter_column_chunks(*columns)
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *chunks])

    return with_batch_udf_columns(rows, schema_ddl, process_batch, *inputs)


def with_batch_udf_columns(
    rows: DataFrame, schema_ddl: str, batch_fn: Callable[..., pa.Array], *inputs: Column
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying ``batch_fn`` to each Arrow batch of ``inputs``."""
    schema = DataType.fromDDL(schema_ddl)
    # Mark the UDF nondeterministic, or Spark would push downstream filters below it and evaluate it twice per row.
    udf = arrow_udf(batch_fn, schema).asNondeterministic()
    return pack_passthrough_columns(rows, schema.names, found=udf(*inputs)).select(
        "row.*", "found.*"
    )


def iter_column_chunks(*columns: pa.Array) -> Iterator[list[list]]:
    """Yield the columns as Python lists, in chunks of up to ``_ROW_BATCH_SIZE`` rows."""
    for start in range(0, len(columns[0]), _ROW_BATCH_SIZE):
        yield [column.slice(start, _ROW_BATCH_SIZE).to_pylist() for column in columns]
