"""Stateful stream processing of economic observations, keyed by series.

A revision can retract any value, so the state of a series holds the latest observation for each date and is bounded by
the number of dates. Spark partitions this state, persists it in the state store and restores it on restart.

``applyInPandasWithState`` has no map-side combine, so each task first pre-aggregates its observations with the same
deduplication. A series that is fetched repeatedly then shuffles one history per task rather than one per response.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    from_json,
    get,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketloom.runtime import shipped
from marketloom.sources.macro_payloads import REJECT_FIELDS

# Binary layout of an observation in the shuffle and the state store. A retracted value is NaN.
_OBSERVATION_DTYPE = np.dtype(
    [
        ("obs_date", "<i4"),
        ("fetched_at", "<i8"),
        ("response_id", "<i8"),
        ("entry_no", "<i4"),
        ("obs_value", "<f8"),
    ]
)
_STATE_INPUT_SCHEMA = pa.schema(
    {"series_id": pa.string(), "readings": pa.binary(), "rejected": pa.string()}
)
_STATE_SCHEMA = "readings binary"
_UPDATE_SCHEMA = "series_id string, valued bigint, days array<int>, values array<double>, rejected string"
_MAX_BUFFERED_OBSERVATIONS = 1_000_000
_REJECT_SALT_BUCKETS = 16
_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def track_series(entries_df: DataFrame) -> DataFrame:
    """Convert a ``validate_entries`` stream into updates for ``extract_latest_values`` and ``extract_rejects``.

    Rejected entries pass through the same stream so that each response is parsed only once. They are salted into
    separate groups that hold no state.
    """
    rejected_json = when(
        col("reason").isNotNull(),
        to_json(struct(*REJECT_FIELDS), _MICROSECOND_JSON_OPTIONS),
    )
    projected_df = entries_df.select(
        "series_id", *_OBSERVATION_DTYPE.names, rejected_json.alias("rejected")
    )
    preaggregated_df = projected_df.mapInArrow(
        _preaggregate_batches, "series_id string, readings binary, rejected string"
    )
    salt = when(col("rejected").isNull(), 0).otherwise(
        pmod(F.hash("rejected"), lit(_REJECT_SALT_BUCKETS)) + 1
    )
    grouped = preaggregated_df.withColumn("lane", salt).groupBy("series_id", "lane")
    return grouped.applyInPandasWithState(
        _update_series_state,
        _UPDATE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def extract_latest_values(updates_df: DataFrame) -> DataFrame:
    """Return the observation count and the latest and previous values of each series changed by a micro-batch."""
    column_pairs = (
        (
            date_from_unix_date(get("days", lag)).alias(f"{prefix}_date"),
            get("values", lag).alias(f"{prefix}_value"),
        )
        for lag, prefix in enumerate(("latest", "previous"))
    )
    changed_df = updates_df.where(col("rejected").isNull())
    return changed_df.select(
        "series_id", col("valued").alias("observation_count"), *sum(column_pairs, ())
    )


def extract_rejects(updates_df: DataFrame) -> DataFrame:
    """Return the micro-batch's rejected entries, with the same schema as ``get_rejected_entries``."""
    entry = from_json(
        "rejected",
        ", ".join(map(" ".join, REJECT_FIELDS.items())),
        _MICROSECOND_JSON_OPTIONS,
    )
    return updates_df.dropna(subset="rejected").select(inline(array(entry)))


def _deduplicate_by_date(observations: np.ndarray) -> np.ndarray:
    ordered = observations[
        np.lexsort([observations[name] for name in _OBSERVATION_DTYPE.names[-2::-1]])
    ]
    return ordered[np.diff(ordered["obs_date"], append=np.inf) > 0]


@shipped
def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        rejected = batch.filter(batch["rejected"].is_valid())
        yield pa.record_batch(
            [rejected["series_id"], [None] * len(rejected), rejected["rejected"]],
            schema=_STATE_INPUT_SCHEMA,
        )
        buffer.append(batch.filter(batch["rejected"].is_null()))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_OBSERVATIONS:
            yield _pack_series_histories(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _pack_series_histories(pa.concat_batches(buffer))


def _pack_series_histories(entries: pa.RecordBatch) -> pa.RecordBatch:
    observations = np.empty(len(entries), _OBSERVATION_DTYPE)
    encoded_ids = entries["series_id"].dictionary_encode()
    for name in _OBSERVATION_DTYPE.names:
        observations[name] = (
            entries[name]
            .cast(pa.from_numpy_dtype(_OBSERVATION_DTYPE[name]))
            .to_numpy(zero_copy_only=False)
        )
    series_codes = encoded_ids.indices.to_numpy()
    by_series = np.split(
        observations[series_codes.argsort(kind="stable")],
        np.bincount(series_codes).cumsum(),
    )[:-1]
    packed = [_deduplicate_by_date(history).tobytes() for history in by_series]
    return pa.record_batch(
        [encoded_ids.dictionary, packed, [None] * len(packed)],
        schema=_STATE_INPUT_SCHEMA,
    )


def _update_series_state(
    key: tuple[str, int], news: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    def build_update_row(observations: np.ndarray, rejected: str | None = None) -> dict:
        last_two = observations[:-3:-1]
        days = last_two["obs_date"].tolist()
        values = last_two["obs_value"].tolist()
        return {
            "series_id": key[0],
            "valued": len(observations),
            "days": days,
            "values": values,
            "rejected": rejected,
        }

    previous_state = bytes(state.get[0]) if state.exists else b""
    history = np.frombuffer(previous_state, _OBSERVATION_DTYPE)
    for pdf in news:
        history = _deduplicate_by_date(
            np.concatenate(
                [
                    history,
                    np.frombuffer(
                        b"".join(pdf["readings"].dropna()), _OBSERVATION_DTYPE
                    ),
                ]
            )
        )
        if rejected_rows := [
            build_update_row(history[:0], rejected)
            for rejected in pdf["rejected"].dropna()
        ]:
            yield pd.DataFrame(rejected_rows)
    if history.tobytes() != previous_state:
        state.update((history.tobytes(),))
        yield pd.DataFrame([build_update_row(history[~np.isnan(history["obs_value"])])])
