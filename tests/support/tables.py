"""Helpers for writing input tables from Python rows and reading input and output tables back."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketloom.sinks.tables import DocumentTable, StoredTable
from marketloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    SCHEMAS["view_rows"]["cells"]: pa.list_(
        pa.struct({"header": pa.string(), "cell": pa.string()})
    ),
    SCHEMAS["macro_requests"]["series_list"]: pa.list_(
        pa.struct({"display_name": pa.string(), "series_id": pa.string()})
    ),
}


def write_table(folder, table_name, rows, part=None):
    """Write rows as a Parquet input table, or as one of its part files if ``part`` is set. Omitted columns are null."""
    path = Path(folder) / f"{table_name}.parquet"
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in SCHEMAS[table_name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(folder)


def read_input_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_as_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def stored(spark, folder, table_name):
    return StoredTable(spark, str(folder), table_name).read()


def read_json_documents(spark, folder, table_name):
    """Parse a table's documents as strict JSON, rejecting NaN and Infinity."""

    def reject_constant(constant):
        raise AssertionError(f"{constant} is not JSON")

    rows = DocumentTable(spark, str(folder), table_name).read().collect()
    return [json.loads(row.document, parse_constant=reject_constant) for row in rows]
