"""Approximate nearest neighbours by multiprobe p-stable LSH (Datar et al., 2004; Lv et al., 2007).

Each hash quantises a random Gaussian projection into slots, and a table's bucket combines the slots of several hashes.
A neighbour outside the query's bucket has most likely crossed the slot boundaries nearest to the query, so the query
also probes those buckets, most likely first. This needs few tables, and so few copies of each vector. Buckets are
joined in bounded tiles, and the candidates from all tables are merged and ranked by exact distance.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    struct,
    xxhash64,
)

from marketloom.llm.tiles import join_tiles
from marketloom.operators.records import top_n_per_key
from marketloom.runtime import materialize

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_HASHES = 32
# Slot widths to try, as multiples of the distance to a query's k-th neighbour.
_CANDIDATE_WIDTHS = (1, 1.5, 2, 3, 4, 6, 10)
_ROW_BATCH_SIZE = 512
_MATCH_BUFFER_SIZE = 500_000
# Only the most common dimensionalities are indexed. Any other covers at most a ninth of the vectors and is searched
# by brute force.
_MAX_INDEXED_DIMENSIONALITIES = 8

_Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HashTables:
    """LSH tables with ``hashes`` hash functions each and slot size ``width``, probed at ``probes`` buckets per table.

    ``recall`` and ``visited`` (candidates per indexed row, summed over the tables) are measured during fitting.
    """

    dimensions: int
    tables: int
    probes: int
    seed: int = 0
    hashes: int = 0
    width: float = 1.0
    recall: float | None = None
    visited: float | None = None

    def buckets(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return ``probes`` bucket ids per vector and table: the vector's own, then the most likely alternatives."""
        for buckets in self.refine(vectors, probes):
            pass
        return buckets

    def refine(self, vectors: np.ndarray, probes: int) -> Iterator[np.ndarray]:
        """Yield the result of ``buckets`` for zero hash functions, then the first one, the first two and so on.

        Probing an adjacent slot costs the squared distance to its boundary, which is, up to a constant, the negative
        log probability that a neighbour lies there. Costs are additive across hashes, so the lowest-cost buckets
        always extend those of the previous step. A bucket id is a random linear function of its slots.
        """
        rng = np.random.default_rng(self.seed)
        buckets = np.broadcast_to(
            rng.integers(2**63, size=(self.tables, 1)), (len(vectors), self.tables, 1)
        )
        costs = np.zeros(buckets.shape)
        yield buckets
        for _ in range(self.hashes):
            directions = rng.standard_normal((self.dimensions, self.tables))
            shifts = rng.random(self.tables)
            multipliers = rng.integers(2**63, size=(self.tables, 1)) | 1
            projections = np.nan_to_num(
                vectors @ directions / self.width + shifts
            ).clip(-(2.0**62), 2.0**62)[..., None]
            slots, offsets = np.divmod(projections, 1)
            buckets = buckets + slots.astype(np.int64) * multipliers
            if probes > 1:
                buckets = np.concatenate(
                    [buckets, buckets - multipliers, buckets + multipliers], axis=2
                )
                costs = np.concatenate(
                    [costs, costs + offsets**2, costs + (1 - offsets) ** 2], axis=2
                )
                best_probes = costs.argsort(axis=2, kind="stable")[..., :probes]
                buckets, costs = (
                    np.take_along_axis(values, best_probes, axis=2)
                    for values in (buckets, costs)
                )
            yield buckets


def fit_hash_tables(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    tables: int = 4,
    probes: int = 64,
    sample_rows: int = 2000,
    trial_queries: int = 200,
    seed: int = 0,
) -> HashTables:
    """Choose the slot width and hash count that scan the fewest rows while reaching ``recall``.

    Collects ``sample_rows`` vectors, sampled by the hash of ``vec_id``. The first ``trial_queries`` of them are
    searched by brute force against *all* rows, so recall is measured at the corpus's real density. If no configuration
    reaches the target, no hashes are used and the search is exhaustive. Fits the most common dimensionality only.
    """
    exhaustive = HashTables(
        _get_common_dimensions(vectors)[0], 1, 1, seed, recall=1.0, visited=1.0
    )
    valid_df = _filter_valid_vectors(vectors, exhaustive.dimensions)
    sampled = (
        valid_df.orderBy(xxhash64(lit(seed), "vec_id")).limit(sample_rows).toArrow()
    )
    ids, sample = _to_numpy_arrays(
        sampled.to_struct_array().combine_chunks() if len(sampled) else None,
        exhaustive.dimensions,
    )
    trial_indices = np.sort(np.unique(ids, return_index=True)[1])[:trial_queries]

    ground_truth = _brute_force_search(
        valid_df, ids[trial_indices], sample[trial_indices], k
    ).drop("rank")
    ground_truth = (
        valid_df.join(broadcast(ground_truth), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    if not len(ground_truth):
        return exhaustive
    _, neighbours = _to_numpy_arrays(
        ground_truth.to_struct_array().combine_chunks(), exhaustive.dimensions
    )
    query_indices = (
        ground_truth["query_id"].to_numpy()[:, None] == ids[trial_indices]
    ).argmax(axis=1)
    radius = (
        float(np.quantile(ground_truth["score"].to_numpy(), 0.9, method="lower")) or 1.0
    )

    configs = []
    for width in _CANDIDATE_WIDTHS:
        family = HashTables(
            exhaustive.dimensions, tables, probes, seed, _MAX_HASHES, width * radius
        )
        configs += _iter_tables_meeting_recall(
            family, recall, sample[trial_indices], query_indices, neighbours, sample
        )
    return min(
        configs, key=lambda config: (config.visited, -config.hashes), default=exhaustive
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    index: HashTables | None = None,
    tile_rows: int = 512,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the Euclidean distance in
    double precision, with ties broken by the smaller id. A query never matches its own id, and duplicate ids count
    once, at their minimum distance. Rows with a null id are skipped, as are vectors that are null, all zero, or contain
    a null or non-finite element. A query is only compared with vectors of the same dimensionality.

    If ``index`` is omitted, ``fit_hash_tables`` builds one per common dimensionality. A query with no index for its
    dimensionality, or with fewer than ``k`` candidates, falls back to an exact search of that dimensionality.
    """
    indexes = (
        [index]
        if index
        else [
            fit_hash_tables(_filter_valid_vectors(vectors, size), k)
            for size in _get_common_dimensions(vectors)
        ]
    )

    def search_buckets(query_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
        return _rank_matches(
            join_tiles(query_df, corpus_df, tile_rows).mapInArrow(
                partial(_search_tiles, k), _MATCH_SCHEMA
            ),
            k,
        )

    def probe_index(tables: HashTables) -> DataFrame:
        query_df, corpus_df = (
            _filter_valid_vectors(df, tables.dimensions) for df in (queries, vectors)
        )
        return search_buckets(
            _assign_buckets(query_df, tables, tables.probes),
            _assign_buckets(corpus_df, tables, 1),
        )

    approx_matches = materialize(reduce(DataFrame.union, map(probe_index, indexes)))
    complete_query_ids = approx_matches.filter(col("rank") == k).select("query_id")
    fallback_queries = _filter_valid_vectors(queries).join(
        complete_query_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    if fallback_queries.isEmpty():
        return approx_matches
    bucket_cols = (
        F.size("embedding").alias("bucket"),
        struct("vec_id", "embedding").alias("member"),
    )
    exact_matches = search_buckets(
        fallback_queries.select(*bucket_cols),
        _filter_valid_vectors(vectors).select(*bucket_cols),
    )
    return approx_matches.join(complete_query_ids, "query_id", "left_semi").unionByName(
        exact_matches
    )


def _get_common_dimensions(vectors: DataFrame) -> list[int]:
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    return [
        row.length
        for row in length_counts.orderBy(desc("count"), "length").take(
            _MAX_INDEXED_DIMENSIONALITIES
        )
    ] or [1]


def _filter_valid_vectors(df: DataFrame, dimensions: int | None = None) -> DataFrame:
    vectors = df.select(col("vec_id").cast("bigint"), "embedding")
    if vectors.schema["embedding"].dataType.simpleString() != "array<float>":
        vectors = vectors.withColumn(
            "embedding", col("embedding").cast("array<double>")
        )
    all_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & all_finite & exists("embedding", lambda x: x != 0)
    )
    return (
        valid_df.filter(F.size("embedding") == dimensions) if dimensions else valid_df
    )


def _to_numpy_arrays(
    records: pa.StructArray | None, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    if records is None:
        return np.empty(0, np.int64), np.empty((0, dimensions))
    return records.field("vec_id").to_numpy(), _to_matrix(
        records.field("embedding"), dimensions
    )


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _iter_tables_meeting_recall(
    family: HashTables,
    target_recall: float,
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
) -> Iterator[HashTables]:
    """Yield ``family`` with one hash, two hashes and so on, while the trial queries still meet ``target_recall``."""
    steps = zip(
        family.refine(queries, family.probes),
        family.refine(neighbours, 1),
        family.refine(sample, 1),
    )
    next(steps)
    for hashes, (query_buckets, neighbour_buckets, sample_buckets) in enumerate(
        steps, 1
    ):
        recall = float(
            (query_buckets[query_indices] == neighbour_buckets).any(axis=(1, 2)).mean()
        )
        if recall < target_recall:
            return
        sample_buckets = np.sort(sample_buckets, axis=None)
        query_buckets = np.sort(query_buckets, axis=None)
        collisions = (
            np.searchsorted(sample_buckets, query_buckets, "right")
            - np.searchsorted(sample_buckets, query_buckets)
        ).sum()
        yield replace(
            family,
            hashes=hashes,
            recall=recall,
            visited=float(collisions / len(queries) / len(sample)),
        )


def _assign_buckets(df: DataFrame, index: HashTables, probes: int) -> DataFrame:
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        chunks = (
            embeddings.slice(start, _ROW_BATCH_SIZE)
            for start in range(0, len(embeddings), _ROW_BATCH_SIZE)
        )
        buckets = np.concatenate(
            [
                index.buckets(_to_matrix(chunk, index.dimensions), probes)
                for chunk in chunks
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(buckets) + 1, dtype=np.int32) * buckets[0].size,
            buckets.ravel(),
        )

    hashed = materialize(
        df.withColumn(
            "buckets", arrow_udf(compute_buckets, "array<bigint>")("embedding")
        )
    )
    return hashed.select(
        explode("buckets").alias("bucket"),
        struct("vec_id", "embedding").alias("member"),
    )


def _brute_force_search(
    df: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _ROW_BATCH_SIZE)
            for batch in batches
            for start in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        chunk_arrays = (
            _to_numpy_arrays(chunk.to_struct_array(), queries.shape[1])
            for chunk in chunks
        )
        return _merge_matches(
            (_exact_knn(query_ids, queries, *arrays, k) for arrays in chunk_arrays), k
        )

    return _rank_matches(df.mapInArrow(search_partition, _MATCH_SCHEMA), k)


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = (tile for batch in batches for tile in zip(*batch.columns))
    tile_arrays = (
        [
            array
            for side in tile
            for array in _to_numpy_arrays(side.values, len(side[0]["embedding"]))
        ]
        for tile in tiles
    )
    return _merge_matches((_exact_knn(*arrays, k) for arrays in tile_arrays), k)


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> _Matches:
    """Find each query's exact ``k`` nearest neighbours in ``vectors``.

    A matrix product prunes the rows that are farther than the k-th even after allowing for rounding error. Distances
    to the remaining rows are computed from element-wise differences.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        squared_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
        approx_sq_dist = squared_norms - 2 * queries @ vectors.T
        error = 1e-15 * queries.shape[1] * squared_norms
        is_not_self = query_ids[:, None] != ids
        kth = min(k + len(ids) - len(np.unique(ids)), len(ids)) - 1
        upper_bound = np.partition(
            np.where(is_not_self, approx_sq_dist + error, np.inf), kth, axis=1
        )[:, kth, None]
        rows, columns = np.nonzero(
            is_not_self & ~(approx_sq_dist - error > upper_bound)
        )
        scores = np.empty(len(rows))
        for start in range(0, len(rows), 8 * _ROW_BATCH_SIZE):
            chunk = slice(start, start + 8 * _ROW_BATCH_SIZE)
            scores[chunk] = np.sqrt(
                ((queries[rows[chunk]] - vectors[columns[chunk]]) ** 2).sum(axis=1)
            )
    return query_ids[rows], ids[columns], scores


def _merge_matches(matches: Iterable[_Matches], k: int) -> Iterator[pa.RecordBatch]:
    """Merge matches within a task, so that it emits about ``k`` rows per query rather than per query and tile."""
    buffer, buffer_size = [], 0
    for chunk in matches:
        buffer.append(chunk)
        buffer_size += len(chunk[0]) + 1
        if buffer_size >= _MATCH_BUFFER_SIZE:
            yield _select_top_k(buffer, k)
            buffer, buffer_size = [], 0
    if buffer:
        yield _select_top_k(buffer, k)


def _select_top_k(matches: list[_Matches], k: int) -> pa.RecordBatch:
    query_ids, ids, scores = map(np.concatenate, zip(*matches))
    order = np.lexsort((scores, ids, query_ids))
    is_duplicate = (query_ids[order][1:] == query_ids[order][:-1]) & (
        ids[order][1:] == ids[order][:-1]
    )
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    order = order[np.lexsort((scores[order], query_ids[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.record_batch(
        {"query_id": query_ids[order], "vec_id": ids[order], "score": scores[order]}
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches and rank the top ``k`` per query.

    Each upstream task emits about ``k`` rows per query, so all of a query's rows fit in one task.
    """
    deduplicated = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    nearest = top_n_per_key(deduplicated, ["query_id"], ["score", "vec_id"], k, "rank")
    return nearest.select("query_id", "rank", "vec_id", "score")
