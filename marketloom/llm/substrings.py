"""Removing passages that an earlier document already holds, by relative Lempel-Ziv parsing (Kuruppu et al., 2010).

1. *Index.* Every document is cut into reference blocks, which overlap so that each window of words lies whole in
   one. Every window is hashed, and the index links a document to the earliest block that has each of its hashes.
   Against any other block it could only have factors that are short, or that these blocks give as well.
2. *Fetch.* The linked blocks are cut from their documents and sent to the documents that are linked to them.
3. *Parse.* A document is greedily factored, word by word, against its blocks. Long factors become duplicate spans.

Hashes only route: no word goes unless the words themselves match. Of a window's 128 bits, 32 choose a bucket and the
others are its key there. A bucket holds about a million windows at any corpus size, so the chance that even one window
of 100 TB of text is sent to a wrong block is below one in a billion.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    when,
)

from marketloom.llm.columns import iter_column_chunks, text_bytes, with_row_udf_columns
from marketloom.llm.parcels import (
    KEY_PARTS,
    PACKED_BATCH_SCHEMA,
    pack_records,
    unpack_keys,
    unpack_records,
)
from marketloom.llm.windows import iter_shingles, hash_windows
from marketloom.runtime import materialize_and_clean_shuffles, get_shuffle_partitions

_RESULT_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept_text string"
_BLOCK_SCHEMA = "reference_id bigint, block bigint, salt int, words binary"
_LINK_COLUMNS = ["doc_id", "reference_id", "block"]

# How many windows start in one reference block.
_WINDOWS_PER_BLOCK = 64
_BUCKET_TEXT_BYTES = 5 * 2**20
_WINDOW_BATCH_SIZE = 700_000
_MAX_SALTS = 1024


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Cut out each word that lies in a run of ``min_words`` words which a document with a smaller id also has.

    Adds ``n_words``, ``n_removed``, the ``spans`` that went (word positions from 0, the end excluded) and
    ``kept_text``, in which the other words keep their white space. Runs are judged on the input, not on what is left.

    A passage that repeats only within one document stays. A null text has no words and stays null. Rows with the same
    id, repeated rows among them, take nothing from each other. A row without an id neither loses nor claims anything.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select("doc_id", "text")
    blocks = "blocks" + "_" * max(map(len, docs.columns))
    links = materialize_and_clean_shuffles(_find_candidate_links(texts, min_words))
    delivered = _fetch_blocks(texts, links, min_words).toDF("doc_id", blocks)
    joined = docs.join(delivered, "doc_id", "left")
    parsed = with_row_udf_columns(
        joined,
        _RESULT_SCHEMA,
        partial(_deduplicate_text, min_words),
        text_bytes(),
        col(blocks),
    )
    return parsed.drop(blocks).withColumn("kept_text", coalesce("kept_text", "text"))


def find_long_factors(
    words: Sequence[bytes], blocks: Sequence[bytes], min_words: int
) -> Iterator[tuple[int, int]]:
    """The start and end of each factor of ``min_words`` or more in the greedy parse of ``words`` against ``blocks``.

    A factor is the longest run from its start that any block holds. A plain parse would go on at its end, and so miss
    a match that straddles the boundary; this one goes on at the first window that reaches past the end.
    """
    # An empty word, which matches nothing, closes each block.
    reference, reach = [], 0
    for block in map(bytes.split, blocks):
        reference += [*block, b""]
        reach = max(reach, len(block))

    def suffix(position: int) -> list[bytes]:
        return reference[position : position + reach]

    # A suffix array that is grouped by first window. A group is put in order when it is first searched.
    keys = hash_windows(reference, min_words)
    wanted = hash_windows(words, min_words)
    suffixes, ordered = np.argsort(keys), set()
    lows, highs = (
        np.searchsorted(keys[suffixes], wanted, side) for side in ("left", "right")
    )

    starts = np.flatnonzero(highs > lows).tolist()
    index = 0
    while index < len(starts):
        start = starts[index]
        group, ahead = suffixes[lows[start] : highs[start]], list(
            words[start : start + reach]
        )
        if len(group) > 2:
            if lows[start] not in ordered:
                ordered.add(lows[start])
                group[:] = sorted(group.tolist(), key=suffix)
            place = bisect_left(group, ahead, key=suffix)
            group = group[max(place - 1, 0) : place + 1]
        length = max(
            _common_prefix_length(ahead, suffix(position))
            for position in group.tolist()
        )
        if length >= min_words:
            yield start, start + length
        index = bisect_left(starts, start + length - min_words + 1, index + 1)


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    differences = (
        place for place, (one, other) in enumerate(zip(left, right)) if one != other
    )
    return next(differences, min(len(left), len(right)))


def _deduplicate_text(min_words: int, text: bytes, blocks: list[bytes] | None) -> tuple:
    """One row's results. A text that loses nothing is not sent back."""
    words, spans = text.split(), []
    for start, end in find_long_factors(words, blocks, min_words) if blocks else ():
        spans.append(
            (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
        )
    if not spans:
        return len(words), 0, [], None

    raw = np.frombuffer(b" " + text, np.uint8)
    is_space = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    edges = [0, *offsets[np.ravel(spans)].tolist(), len(text)]
    kept = b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))
    return len(words), sum(end - start for start, end in spans), spans, kept.decode()


def _find_candidate_links(texts: DataFrame, min_words: int) -> DataFrame:
    """Each ``doc_id`` with the earlier blocks to parse it against, as ``reference_id`` and ``block``."""
    named = texts.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), text_bytes().alias("text")
    )
    size = texts.agg(F.sum(octet_length(col("text").cast("string")))).first()[0]
    tasks = get_shuffle_partitions(texts)
    buckets = tasks * ((size or 0) // (tasks * _BUCKET_TEXT_BYTES) + 1)

    # Sorted, a retried task combines the same documents as before, and the steps between ids are small.
    ordered = named.sortWithinPartitions("doc_id", "text")
    windows = ordered.mapInArrow(
        partial(_index_batches, min_words, buckets), PACKED_BATCH_SCHEMA
    )
    by_hash = windows.repartitionById(tasks, "bucket").groupBy("bucket")
    links = by_hash.applyInArrow(
        lambda parcels: _match_bucket(parcels, buckets), PACKED_BATCH_SCHEMA
    )
    by_document = links.repartitionById(tasks, "bucket").groupBy("bucket")
    return by_document.applyInArrow(
        _unpack_distinct_links, ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
    )


def _index_batches(
    min_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_ids, digests, waiting = [], [], 0
    for doc_id, text in (
        row
        for batch in batches
        for rows in iter_column_chunks(*batch.columns)
        for row in zip(*rows)
    ):
        doc_ids.append(doc_id)
        digests.append(
            np.fromiter(
                map(xxhash.xxh3_128_digest, iter_shingles(text.split(), min_words)),
                "S16",
            )
        )
        waiting += len(digests[-1]) + 1
        if waiting >= _WINDOW_BATCH_SIZE:
            yield from _build_index_entries(doc_ids, digests, buckets)
            doc_ids, digests, waiting = [], [], 0
    if doc_ids:
        yield from _build_index_entries(doc_ids, digests, buckets)


def _build_index_entries(
    doc_ids: list[int], digests: list[np.ndarray], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Repeats among these documents are linked here, so that even the commonest window sends just one entry."""
    sizes = np.array([len(own) for own in digests])
    positions = np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)
    places = np.column_stack(
        [np.repeat(np.array(doc_ids, np.int64), sizes), positions // _WINDOWS_PER_BLOCK]
    )
    parts = np.concatenate(digests).view("<u4").reshape(-1, KEY_PARTS + 1)
    keys = parts[:, :KEY_PARTS]
    routes = parts[:, KEY_PARTS]
    is_first, links = _link_to_first_occurrence(keys, places)
    yield pack_records(routes[is_first] % buckets, places[is_first], keys[is_first])
    yield _pack_links(links, buckets)


def _match_bucket(parcels: pa.Table, buckets: int) -> pa.Table:
    """Link the entries of one bucket of the index. Parcels without keys hold links that were already made."""
    entries = parcels.filter(parcels["keys"].is_valid())
    linked = parcels.filter(parcels["keys"].is_null())
    _, links = _link_to_first_occurrence(
        unpack_keys(entries), unpack_records(entries, 2)
    )
    return pa.Table.from_batches(
        [_pack_links(np.vstack([links, unpack_records(linked, 3)]), buckets)]
    )


def _link_to_first_occurrence(
    keys: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which entries are the earliest of their key, and a link to that one from each later document."""
    heads = keys[:, 0].astype(np.uint64) << 32 | keys[:, 1]
    order = np.argsort(heads)
    opens = _differs_from_previous(heads[order, None])
    shared = order[~(opens & np.roll(opens, -1))]
    shared = shared[
        np.lexsort(
            (places[shared, 1], places[shared, 0], keys[shared, 2], heads[shared])
        )
    ]
    opens = _differs_from_previous(keys[shared])
    later = shared[~opens]
    first = shared[opens][opens.cumsum() - 1][~opens]

    is_first = np.ones(len(keys), bool)
    is_first[later] = False
    links = np.column_stack([places[later, 0], places[first]])
    return is_first, links[links[:, 0] != links[:, 1]]


def _differs_from_previous(records: np.ndarray) -> np.ndarray:
    return np.append(True, (records[1:] != records[:-1]).any(axis=1))[: len(records)]


def _deduplicate_records(records: np.ndarray) -> np.ndarray:
    ordered = records[np.lexsort(records.T[::-1])]
    return ordered[_differs_from_previous(ordered)]


def _pack_links(links: np.ndarray, buckets: int) -> pa.RecordBatch:
    links = _deduplicate_records(links)
    scrambled = links[:, 0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
    return pack_records(scrambled % buckets, links)


def _unpack_distinct_links(parcels: pa.Table) -> pa.Table:
    return pa.table(
        list(_deduplicate_records(unpack_records(parcels, 3)).T), names=_LINK_COLUMNS
    )


def _fetch_blocks(texts: DataFrame, links: DataFrame, min_words: int) -> DataFrame:
    """For each linked ``doc_id`` the texts of its blocks: at most one for each of its windows.

    A block is cut once for each salt that asks for it, so the documents that share a passage fetch it in many tasks.
    """
    salted = links.withColumn(
        "salt",
        pmod(F.hash("doc_id"), lit(min(get_shuffle_partitions(texts), _MAX_SALTS))),
    )
    wanted = salted.groupBy(col("reference_id").alias("doc_id")).agg(
        collect_set(struct("block", "salt")).alias("wanted")
    )
    # As an outer join, this shares its shuffle of the texts with the join that delivers the blocks.
    sources = texts.join(wanted, "doc_id", "left").select(
        col("doc_id").cast("bigint"),
        when(col("wanted").isNotNull(), text_bytes()).alias("text"),
        "wanted",
    )
    cut = sources.mapInArrow(partial(_extract_blocks, min_words), _BLOCK_SCHEMA)
    return (
        salted.join(cut, ["reference_id", "block", "salt"])
        .groupBy("doc_id")
        .agg(collect_list("words"))
    )


def _extract_blocks(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    kind = pa.struct(
        {
            "reference_id": pa.int64(),
            "block": pa.int64(),
            "salt": pa.int32(),
            "words": pa.binary(),
        }
    )
    for batch in batches:
        blocks = []
        for doc_id, text, wanted in (
            row
            for rows in iter_column_chunks(*batch.drop_null().columns)
            for row in zip(*rows)
        ):
            words = text.split()
            for request in wanted:
                start = request["block"] * _WINDOWS_PER_BLOCK
                block = b" ".join(
                    words[start : start + _WINDOWS_PER_BLOCK + min_words - 1]
                )
                blocks.append((doc_id, request["block"], request["salt"], block))
                if len(blocks) * _WINDOWS_PER_BLOCK >= _WINDOW_BATCH_SIZE:
                    yield pa.RecordBatch.from_struct_array(pa.array(blocks, kind))
                    blocks = []
        yield pa.RecordBatch.from_struct_array(pa.array(blocks, kind))
