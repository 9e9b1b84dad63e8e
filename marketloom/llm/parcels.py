"""Compact serialization for shuffling many small records: records for the same bucket are packed into one Spark row.

A record consists of a few integers and an optional 96-bit key. Each integer is delta-encoded against the previous
record, and small deltas take a single byte. This uses less than half the space of one row per record.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_BATCH_SCHEMA = "bucket int, steps binary, jumps binary, keys binary"

# Number of unsigned 32-bit integers per key.
KEY_PARTS = 3

_DELTA_ESCAPE = -128


def pack_records(
    buckets: np.ndarray, records: np.ndarray, keys: np.ndarray | None = None
) -> pa.RecordBatch:
    """Pack ``records`` and their ``keys`` into one row per bucket, preserving their order within each bucket."""
    sort_order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[sort_order].astype(np.int32)
    records = records[sort_order]
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    bucket_offsets = np.append(bucket_starts, len(sort_order))
    num_fields = records.shape[1]

    deltas = np.diff(records, axis=0, prepend=0)
    deltas[bucket_starts] = records[bucket_starts]
    deltas = deltas.ravel()
    overflow_indices = np.flatnonzero((deltas <= _DELTA_ESCAPE) | (deltas > 127))
    encoded_deltas = deltas.astype(np.int8)
    encoded_deltas[overflow_indices] = _DELTA_ESCAPE

    columns = {
        "bucket": buckets[bucket_starts],
        "steps": _to_binary_array(encoded_deltas, bucket_offsets * num_fields),
        "jumps": _to_binary_array(
            deltas[overflow_indices].astype("<i8"),
            8 * np.searchsorted(overflow_indices, bucket_offsets * num_fields),
        ),
        "keys": pa.nulls(len(bucket_starts), pa.binary()),
    }
    if keys is not None:
        columns["keys"] = _to_binary_array(
            keys.astype("<u4", copy=False).take(sort_order, axis=0),
            bucket_offsets * 4 * KEY_PARTS,
        )
    return pa.record_batch(columns)


def unpack_records(packed_table: pa.Table, num_fields: int) -> np.ndarray:
    """Decode packed rows into an array of records with ``num_fields`` integers each."""
    deltas = _concat_to_numpy(packed_table["steps"], np.int8).astype(np.int64)
    deltas[deltas == _DELTA_ESCAPE] = _concat_to_numpy(packed_table["jumps"], "<i8")
    record_counts = pc.binary_length(packed_table["steps"]).to_numpy() // num_fields
    prefix_sums = np.vstack(
        [np.zeros(num_fields, np.int64), deltas.reshape(-1, num_fields)]
    ).cumsum(axis=0)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[record_counts.cumsum() - record_counts], record_counts, axis=0
    )


def unpack_keys(packed_table: pa.Table) -> np.ndarray:
    """Decode the record keys from packed rows."""
    return _concat_to_numpy(packed_table["keys"], "<u4").reshape(-1, KEY_PARTS)


def _to_binary_array(values: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int64)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def _concat_to_numpy(column: pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
