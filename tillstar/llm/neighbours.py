"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

Each vector is stored in the most probable partition according to the router. A query probes several of its most
probable partitions, and all candidates in them are ranked by exact cosine similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.router import Router, train_router, rescale_vectors
from tillstar.llm.vectors import (
    TopKCandidates,
    TileConfig,
    max_vector_length,
    ranked,
    search_tiles,
    to_matrix,
    get_valid_vectors,
)
from tillstar.storage import materialize, release

SAMPLE_ROWS_PER_PARTITION = 24

_ROUNDING_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class VectorIndex:
    """A trained router and a materialized (vec_id, vector, part) DataFrame of all valid vectors."""

    router: Router
    rows: DataFrame


def build_index(
    vectors_df: DataFrame, sample_rows: int = 16_384, target_recall: float = 0.97
) -> VectorIndex:
    """Train a router on at most `sample_rows` random vectors, then assign every vector to a partition.

    The partition count is roughly the square root of the row count, limited by the sample size. The input needs
    `vec_id` and `embedding`; other columns are ignored. Null ids, null or zero vectors and vectors with a null or
    non-finite component are dropped. Duplicate ids are deduplicated, keeping the vector that sorts first.
    """
    valid_df = materialize(get_valid_vectors(vectors_df, allow_zero=False), "vectors")
    sampled_vectors = (
        valid_df.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(sample_rows)
        .toArrow()["vector"]
    )
    sample = to_matrix(sampled_vectors, max_vector_length(sampled_vectors))
    # Deduplicate the sample: identical vectors would span several partitions that no classifier could separate.
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    num_partitions = max(
        min(math.isqrt(valid_df.count()), len(sample) // SAMPLE_ROWS_PER_PARTITION), 1
    )
    router = train_router(sample, num_partitions.bit_length() - 1, target_recall)
    index_df = materialize(
        valid_df.withColumn("part", _select_probe_partitions(router, 1)[0]), "index"
    )
    release(valid_df)
    return VectorIndex(router, index_df)


def nearest_neighbours(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int,
    probes: int | None = None,
    tile_config: TileConfig = TileConfig(),
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` cosine matches in the probed partitions.

    Ties are broken by the smaller id. Queries are validated as in `build_index` and never match their own id.
    `probes` defaults to the router's probe count. Additional partitions are probed until they contain `k`
    candidates, so a query returns fewer rows only if the index has fewer. Shorter vectors are zero-padded. Either
    input may be empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    partition_sizes = np.zeros(len(index.router.biases), np.int64)
    for partition_id, row_count in index.rows.groupBy("part").count().collect():
        partition_sizes[partition_id] = row_count
    probe_partitions = _select_probe_partitions(
        index.router, probes or index.router.probes, partition_sizes, least_rows=k + 1
    )
    routed_df = materialize(
        get_valid_vectors(queries_df, allow_zero=False).withColumn(
            "parts", probe_partitions
        ),
        "queries",
    )
    probes_df = routed_df.select("vec_id", "vector", F.explode("parts").alias("part"))
    return ranked(
        search_tiles(
            index.rows,
            probes_df,
            lambda shard, query_block: _rerank(shard, query_block, k),
            tile_config,
        ),
        k,
    )


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact (query_id, vec_id) pairs found in `approximate_df`, or 1 if `exact_df` is empty."""
    hits_df = exact_df.join(
        approximate_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits_df.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
    ).first()[0]


def _select_probe_partitions(
    router: Router, probes: int, sizes: np.ndarray | None = None, least_rows: int = 0
) -> Column:
    """Select the `probes` most probable partitions for `vector`, adding more until their `sizes` reach `least_rows`."""

    @F.arrow_udf("array<int>")
    def route_vectors(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors, len(router.weights))
        partition_ids = router.likeliest(points, len(sizes) if least_rows else probes)
        is_probed = np.broadcast_to(
            np.arange(partition_ids.shape[1]) < probes, partition_ids.shape
        )
        if least_rows:
            is_probed = is_probed | (
                np.cumsum(sizes[partition_ids], axis=1) - sizes[partition_ids]
                < least_rows
            )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_probed.sum(axis=1))),
            partition_ids[is_probed].astype(np.int32),
        )

    return route_vectors("vector")


def _rerank(shard: pa.Table, query_block: pa.Table, k: int) -> TopKCandidates:
    """Select candidates with a matrix product, then rescore each pair.

    Pairwise scoring gives identical vectors the same floating-point rounding in every task.
    """
    num_dimensions = max_vector_length(shard["vector"], query_block["vector"])
    shard = shard.sort_by("vec_id")
    points = rescale_vectors(to_matrix(shard["vector"], num_dimensions))
    queries = rescale_vectors(to_matrix(query_block["vector"], num_dimensions))
    eligible_rows = _limit_duplicates(points, k + 1)
    points = points[eligible_rows]
    ids = shard["vec_id"].to_numpy()[eligible_rows]
    point_norms = np.sqrt((points * points).sum(axis=1))
    query_norms = np.sqrt((queries * queries).sum(axis=1))
    top_k = TopKCandidates(query_block["vec_id"].to_numpy(), k)
    num_candidates = min(k + 1, len(points))
    for query_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_slice = slice(query_start, query_start + _QUERY_BATCH_SIZE)
        approx_scores = (
            queries[query_slice]
            @ points.T
            / point_norms
            / query_norms[query_slice, None]
        )
        pairs = np.argwhere(
            approx_scores
            >= np.partition(approx_scores, -num_candidates, axis=1)[
                :, [-num_candidates]
            ]
            - _ROUNDING_TOLERANCE
        )
        for pair_start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            query_rows, point_rows = (
                pairs[pair_start : pair_start + _PAIR_BATCH_SIZE] + (query_start, 0)
            ).T
            cosines = (queries[query_rows] * points[point_rows]).sum(axis=1) / (
                query_norms[query_rows] * point_norms[point_rows]
            )
            top_k.offer(query_rows, ids[point_rows], cosines)
    return top_k


def _limit_duplicates(points: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first `max_copies` rows of each distinct point. Later duplicates lose all tie-breaks."""
    row_bytes = (
        np.ascontiguousarray(points)
        .view(f"V{points.itemsize * points.shape[1]}")
        .ravel()
    )
    order = np.argsort(row_bytes, kind="stable")
    exceeds_limit = np.zeros(len(points), bool)
    exceeds_limit[order[max_copies:]] = (
        row_bytes[order[max_copies:]] == row_bytes[order[:-max_copies]]
    )
    return np.flatnonzero(~exceeds_limit)
