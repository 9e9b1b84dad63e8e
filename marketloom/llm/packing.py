"""Pack tokenized documents into fixed-length sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing runs on the length histogram, which has at most ``capacity``
entries regardless of corpus size. The result is a short list of *layouts*, each with a repeat count. Spark then
indexes the pieces of each length, and a piece's index determines its sequence and offset. Packing is global, which
avoids the wasted space of packing each partition separately.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from marketloom.llm.byte_pairs import encode_texts, load_encoding
from marketloom.llm.columns import pack_passthrough_columns, text_bytes, uniform_hash
from marketloom.llm.numbering import compute_bucket_offsets, with_group_index
from marketloom.runtime import materialize, get_shuffle_partitions

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
_MAX_BATCH_TEXT_BYTES = 5 * 2**20


def pack_documents(
    docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0
) -> DataFrame:
    """Build training sequences: tokenize documents into pieces, assign the pieces to sequences and assemble them."""
    return assemble_sequences(
        assign_pieces_to_sequences(
            tokenize_into_pieces(docs, capacity, tokenizer, end_id), capacity
        )
    )


def tokenize_into_pieces(
    docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0
) -> DataFrame:
    """Tokenize each document and append ``end_id``. A null or empty text produces only ``end_id``.

    Only documents longer than ``capacity`` tokens are split: the first piece holds the remainder and the rest are
    full. The output has only ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers). Rows are not deduplicated. ``tokenizer`` is the path of a byte-level BPE file and defaults to the
    one in ``TOKENIZER_DIR``; the file is only needed on the driver.
    """
    encoding = load_encoding(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenize_partition = partial(
        _tokenize_batches,
        docs.sparkSession.sparkContext.broadcast(encoding),
        capacity,
        end_id,
    )
    return docs.select(
        col("doc_id").cast("bigint"), text_bytes().alias("text")
    ).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def assign_pieces_to_sequences(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add each piece's ``sequence_id`` (contiguous from 0) and ``offset``, given ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece`` and assigned round-robin across sequences
    where possible, so duplicate rows rarely share a sequence. The assignment is deterministic.
    """
    output_cols = ["sequence_id", "offset"]
    length = col("length").cast("bigint")
    df = materialize(
        pack_passthrough_columns(
            pieces_df, output_cols, length=length, order=uniform_hash("doc_id", "piece")
        )
    )
    length_counts = dict(
        df.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have between 1 and {capacity} tokens"
        )

    # Bucket each length in proportion to its row count, so common lengths (such as full pieces) do not cause skew.
    rows_per_bucket = sum(length_counts.values()) / (8 * get_shuffle_partitions(df)) + 1
    buckets_per_length = (
        (piece_length, int(count / rows_per_bucket) + 1)
        for piece_length, count in length_counts.items()
    )
    df = df.join(
        _create_broadcast_df(df, "length buckets", buckets_per_length), "length"
    )
    df = df.withColumn("bucket", floor(col("order") * col("buckets")))
    indexed_df = with_group_index(
        df, compute_bucket_offsets(df, ["length"]), ["length"], ["order"], "number"
    )

    runs_df = _create_broadcast_df(
        df,
        "length first_number pieces first_sequence repeats offset",
        _iter_assignment_runs(length_counts, capacity),
    )
    joined_df = indexed_df.join(runs_df, "length").withColumn(
        "turn", col("number") - col("first_number")
    )
    return joined_df.filter("turn >= 0 AND turn < pieces").selectExpr(
        "row.*",
        "first_sequence + turn % repeats AS sequence_id",
        "`offset` + (turn DIV repeats) * length AS `offset`",
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_best_two_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Bin-pack a length histogram, yielding each layout's piece lengths and the number of sequences that use it.

    A sequence is filled greedily with the longest piece that fits. If it then holds several pieces, the smallest is
    replaced by the best-fitting pair of remaining pieces, provided that leaves less unused space. The layout is
    repeated while enough pieces remain, which is equivalent to packing one sequence at a time.
    """
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(length_counts)] = list(length_counts.values())
    while remaining_counts.any():
        layout = _fill_sequence(remaining_counts.copy(), capacity)
        layout_counts = np.bincount(layout, minlength=capacity + 1)
        repeats = int((remaining_counts[layout] // layout_counts[layout]).min())
        remaining_counts -= repeats * layout_counts
        yield layout, repeats


def _fill_sequence(remaining_counts: np.ndarray, capacity: int) -> list[int]:
    layout, free_space = [], capacity
    while len(candidate_lengths := np.flatnonzero(remaining_counts[: free_space + 1])):
        length = int(candidate_lengths[-1])
        num_pieces = min(int(remaining_counts[length]), free_space // length)
        layout += [length] * num_pieces
        remaining_counts[length] -= num_pieces
        free_space -= num_pieces * length
    if (
        free_space
        and len(layout) > 1
        and sum(pair := _find_best_pair(remaining_counts, free_space + layout[-1]))
        > layout[-1]
    ):
        layout[-1:] = pair
    return layout


def _find_best_pair(remaining_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two lengths with the largest sum that fits. Ties go to the most even pair to conserve small pieces."""
    lengths = np.flatnonzero(remaining_counts[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    pair_sums = np.where(
        (longer > shorter) | (remaining_counts[shorter] > 1), shorter + longer, 0
    )
    if not pair_sums.any():
        return []
    best_index = np.flatnonzero(pair_sums == pair_sums.max())[-1]
    return [int(longer[best_index]), int(shorter[best_index])]


def _iter_assignment_runs(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """For each layout and each length in it, yield the run of piece indices assigned to the layout's sequences.

    Each layout leaves some length with too few pieces for another repeat, and under half of its previous count. This
    bounds the output at ``4 * capacity`` layouts for any histogram, each with fewer than ``2 * sqrt(capacity)`` runs.
    """
    next_piece_index, next_sequence_id = Counter(), 0
    for layout, repeats in pack_best_two_fit(length_counts, capacity):
        offset = 0
        for length, group in groupby(layout):
            pieces_per_sequence = len(list(group))
            yield length, next_piece_index[
                length
            ], pieces_per_sequence * repeats, next_sequence_id, repeats, offset
            next_piece_index[length] += pieces_per_sequence * repeats
            offset += pieces_per_sequence * length
        next_sequence_id += repeats


def _create_broadcast_df(
    df: DataFrame, column_names: str, records: Iterator[tuple[int, ...]]
) -> DataFrame:
    columns = np.array(list(records), np.int64).reshape(-1, len(column_names.split())).T
    return broadcast(
        df.sparkSession.createDataFrame(pa.table(list(columns), column_names.split()))
    )


def _tokenize_batches(
    encoding: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    end_token_bytes = end_id.to_bytes(4, "little")
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // _MAX_BATCH_TEXT_BYTES
        )
        for first_row, num_rows in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            doc_ids, texts = batch.slice(first_row, num_rows).columns
            pieces = []
            for doc_id, tokens in zip(
                doc_ids.to_pylist(), encode_texts(encoding.value, texts)
            ):
                token_bytes = tokens.tobytes() + end_token_bytes
                start = 0
                for piece_index, end in enumerate(
                    range(len(tokens) % capacity + 1, len(tokens) + 2, capacity)
                ):
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            end - start,
                            token_bytes[4 * start : 4 * end],
                        )
                    )
                    start = end
            columns = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(zip(*pieces), _PIECE_TYPES)
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )
            pa.default_memory_pool().release_unused()
