"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

Two fingerprints that differ in at most d bits, when split into d + k blocks, match on at least k of them. Candidates
are found by joining on every combination of k blocks, then verified by Hamming distance. There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)

from marketloom.llm.columns import (
    pack_passthrough_columns,
    text_bytes,
    with_row_udf_columns,
)
from marketloom.llm.tiles import join_tiles
from marketloom.llm.windows import iter_shingles
from marketloom.operators.graph import connected_components
from marketloom.operators.joins import Facts, skew_aware_join
from marketloom.runtime import materialize

_SEED = 42
_HASH_BATCH_SIZE = 65_535
_MAX_SHARED_BLOCKS = 4


def compute_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row; other columns are dropped.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    connected component. Null, empty or blank text has fingerprint zero, which is matched like any other. Duplicate rows
    are preserved. Rows with a null id are matched normally; a component with only such rows has a null id.
    """
    fingerprints = materialize(
        with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    return with_component(fingerprints, "doc_id", max_distance, tile_rows).select(
        "doc_id", "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each ``compute_simhash_groups`` component.

    Ties on id are broken by the text hash, and exact duplicates are reduced to one row.
    """
    key = concat_ws(":", col("doc_id").cast("string"), xxhash64("text"))
    rank = struct(isnull("doc_id").alias("unnamed"), "doc_id", key.alias("key"))
    fingerprints = materialize(
        with_fingerprint(docs.select(rank.alias("rank"), "text"), shingle_words).drop(
            "text"
        )
    )
    by_key = with_component(fingerprints, "rank", max_distance, tile_rows).groupBy(
        col("rank.key").alias("key")
    )
    key_stats = by_key.agg(
        bool_or(col("rank.key") == col("least.key")).alias("stays"),
        count("*").alias("rows"),
    )

    # Join only on dropped or duplicated keys, which avoids shuffling the text as long as that set is small.
    duplicate_keys = Facts.store(
        key_stats.filter("NOT stays OR rows > 1"), count_if("stays")
    )
    keyed = pack_passthrough_columns(docs, [], key=key)
    deduplicated = duplicate_keys.join(keyed, ["key"], "left_anti")
    if duplicate_keys.measures[0]:
        exact_duplicates = duplicate_keys.part("key", where=col("stays")).join(
            keyed, ["key"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def with_fingerprint(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add the SimHash ``fingerprint``: each bit is set if over half of the text's XXH64 shingle hashes have it set.

    ASCII letters are lowercased. Every occurrence of a shingle is counted, and a text shorter than ``shingle_words``
    is treated as a single shingle.
    """
    return with_row_udf_columns(
        docs,
        "fingerprint bigint",
        partial(_compute_fingerprint, shingle_words),
        text_bytes(),
    )


def with_component(
    fingerprints: DataFrame, label_col: str, max_distance: int, tile_rows: int
) -> DataFrame:
    """Add ``least``, the minimum ``label_col`` value in each row's connected component.

    Rows are deduplicated by ``fingerprint`` for the similarity search.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must lie between 0 and 16 bits")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(label_col).alias("first"), count("*").alias("copies")
        )
    )
    # Materialize between edge verification and contraction so each core needs one Python worker instead of two.
    components = connected_components(
        materialize(_find_near_duplicate_edges(distinct, max_distance, tile_rows))
    )
    members = components.unionByName(
        components.select(col("root").alias("node"), "root").distinct()
    )
    with_roots = distinct.join(
        members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = materialize(
        with_roots.filter("root IS NOT NULL OR copies > 1").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    labels = skew_aware_join(
        duplicates,
        duplicates.groupBy("root").agg(F.min("first").alias("least")),
        ["root"],
    )
    labelled = skew_aware_join(
        fingerprints, labels.select("fingerprint", "least"), ["fingerprint"], "left"
    )
    return labelled.withColumn("least", coalesce("least", label_col))


def build_block_masks(
    num_fingerprints: int, max_distance: int, tile_rows: int
) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    Larger inputs get more and wider masks, which keeps buckets of unrelated fingerprints small.
    """
    for num_shared in range(1, _MAX_SHARED_BLOCKS + 1):
        num_blocks = max_distance + num_shared
        if num_fingerprints / 2 ** (64 * num_shared / num_blocks) <= tile_rows / 4:
            break
    blocks = [
        (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, num_shared)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _compute_fingerprint(shingle_words: int, text: bytes) -> tuple[int]:
    words = text.lower().split()
    if not words:
        return (0,)
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (
            hash_fn(shingle, _SEED)
            for shingle in iter_shingles(words, min(shingle_words, len(words)))
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (
        int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
        ),
    )


def _find_near_duplicate_edges(
    distinct: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in build_block_masks(distinct.count(), max_distance, tile_rows)
        )
    )
    bucketed = distinct.select("fingerprint", explode(masks).alias("mask")).select(
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
        col("fingerprint").alias("member"),
    )
    tiles = join_tiles(bucketed, None, tile_rows).filter(
        (size("left") > 1) | (col("left") != col("right"))
    )
    return tiles.mapInArrow(
        partial(_verify_tiles, max_distance), "one bigint, other bigint"
    )


def _verify_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for left, right in zip(*batch.columns):
            edges.extend(
                _iter_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
            )
        if edges:
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), names=["one", "other"]
            )


def _iter_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield a star graph per connected component of a tile, so n near-duplicates produce about n edges, not n²."""
    distance = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
    adjacency = (distance > 0) & (distance <= max_distance)
    unvisited_left = adjacency.any(axis=1)
    unvisited_right = adjacency.any(axis=0)
    for seed in np.flatnonzero(unvisited_left):
        if not unvisited_left[seed]:
            continue
        visited, frontier = [], np.array([seed])
        while len(frontier):
            unvisited_left[frontier] = False
            neighbors = np.flatnonzero(
                adjacency[frontier].any(axis=0) & unvisited_right
            )
            unvisited_right[neighbors] = False
            visited += [left[frontier], right[neighbors]]
            frontier = np.flatnonzero(
                adjacency[:, neighbors].any(axis=1) & unvisited_left
            )
        members = np.unique(np.concatenate(visited))
        yield np.stack([members[1:], np.full(len(members) - 1, members[0])])
