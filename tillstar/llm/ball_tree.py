"""Exact top-k inner product search using branch and bound on one ball tree per shard.

The scores within a ball are bounded by `query . centre + |query| * radius` (Ram and Gray, "Maximum Inner-Product
Search Using Cone Trees", 2012). Shards are searched in waves of increasing size. After each wave, a query's current
k-th best result becomes the threshold for later shards, which prune from the root and return only better candidates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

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

LEAF_ROWS = 512
WAVE_GROWTH_FACTOR = 8
QUERY_BATCH_SIZE = 1024

# Pad each radius by this fraction of `radius + |centre|`, so that floating-point error never prunes a tie.
_ROUNDING_TOLERANCE = 1e-9

# Cap on integer scores. It leaves room for a sentinel below every score that can be negated without overflow.
_MAX_INTEGER_SCORE = 2**63 - 2


@dataclass(frozen=True)
class Ball:
    """A ball tree node. `rows` holds the row indices of its points; `children` is empty for a leaf."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...]


def build_tree(
    points: np.ndarray, indices: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> Ball:
    """Build a ball tree by median splits along the axis between two distant points. Balanced even with duplicates."""
    node_points = points[indices]
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    radius = distances.max() + _ROUNDING_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(indices) <= leaf_rows:
        return Ball(indices, centre, radius, ())
    left_pivot = node_points[distances.argmax()]
    right_pivot = node_points[np.linalg.norm(node_points - left_pivot, axis=1).argmax()]
    halves = np.array_split(
        indices[np.argsort(node_points @ (right_pivot - left_pivot))], 2
    )
    return Ball(
        indices,
        centre,
        radius,
        tuple(build_tree(points, half, leaf_rows) for half in halves),
    )


def search_tree(
    root: Ball,
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    top_k: TopKCandidates,
) -> int:
    """Update `top_k` with every point that could qualify, and return the number of scores computed.

    Queries traverse the tree in batches of `QUERY_BATCH_SIZE`. Each visits the child with its higher upper bound first.
    """
    norms = np.linalg.norm(queries, axis=1)

    def compute_upper_bounds(node: Ball, query_idx: np.ndarray) -> np.ndarray:
        return queries[query_idx] @ node.centre + norms[query_idx] * node.radius

    def visit(node: Ball, query_idx: np.ndarray, upper_bound: np.ndarray) -> int:
        query_idx = query_idx[upper_bound >= top_k.scores[query_idx, -1]]
        if not len(query_idx):
            return 0
        if not node.children:
            return scan_leaf(node, query_idx)
        left, right = node.children
        left_bound = compute_upper_bounds(left, query_idx)
        right_bound = compute_upper_bounds(right, query_idx)
        left_first = left_bound >= right_bound
        return (
            visit(left, query_idx[left_first], left_bound[left_first])
            + visit(right, query_idx, right_bound)
            + visit(left, query_idx[~left_first], left_bound[~left_first])
        )

    def scan_leaf(leaf: Ball, query_idx: np.ndarray) -> int:
        scores = _inner_products(
            queries[query_idx], points[leaf.rows], top_k.scores.dtype
        )
        thresholds = top_k.scores[query_idx, -1]
        if np.count_nonzero(scores >= thresholds[:, None]) > 2 * top_k.k * len(
            query_idx
        ):
            # Keep k + 1 candidates, since one of them may be the query itself.
            thresholds = np.maximum(
                thresholds, np.partition(scores, -top_k.k - 1, axis=1)[:, -top_k.k - 1]
            )
        hit_queries, hit_points = np.nonzero(scores >= thresholds[:, None])
        top_k.offer(
            query_idx[hit_queries],
            ids[leaf.rows[hit_points]],
            scores[hit_queries, hit_points],
        )
        return scores.size

    batches = np.split(
        np.arange(len(queries)), range(QUERY_BATCH_SIZE, len(queries), QUERY_BATCH_SIZE)
    )
    return sum(
        visit(root, batch, compute_upper_bounds(root, batch)) for batch in batches
    )


def _inner_products(
    queries: np.ndarray, points: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Compute pairwise inner products, preferring doubles: much faster than integers and exact for sums below 2^53."""
    scores = queries @ points.T
    if (
        dtype == float
        or np.abs(queries).sum(axis=1).max() * np.abs(points).max(initial=0) < 2**53
    ):
        return scores.astype(dtype, copy=False)
    queries, points = (
        np.clip(values, -(2**62), 2**62).astype(dtype) for values in (queries, points)
    )
    return np.where(
        np.abs(scores) < 2**63,
        queries @ points.T,
        np.where(scores > 0, _MAX_INTEGER_SCORE, -_MAX_INTEGER_SCORE),
    )


def top_inner_products(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    tiling: TileConfig = TileConfig(),
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return each query's `k` highest inner products as (query_id, rank, vec_id, score), breaking ties by smaller id.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id, and gets
    fewer than `k` rows, possibly none, if there are too few candidates. Null ids, null vectors and vectors with a
    null or non-finite component are dropped. Ids are deduplicated by keeping the vector that sorts first, and shorter
    vectors are zero-padded. Integer vectors get exact bigint scores, up to 2^63 - 2 in magnitude; others get doubles.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors_df, queries_df)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    score_type, min_score = (
        ("bigint", F.lit(-_MAX_INTEGER_SCORE - 1))
        if is_integral
        else ("double", F.lit(float("-inf")))
    )
    candidates_df = materialize(
        get_valid_vectors(vectors_df).withColumn("part", F.lit(0)), "candidates"
    )
    valid_queries_df = materialize(
        get_valid_vectors(queries_df).withColumn("part", F.lit(0)), "queries"
    )
    num_shards = max(-(-candidates_df.count() // tiling.shard_rows), 1)
    shard_id = F.pmod(F.hash("vec_id"), F.lit(num_shards))

    def search(shard: pa.Table, query_block: pa.Table) -> TopKCandidates:
        dim = max_vector_length(shard["vector"], query_block["vector"])
        points = to_matrix(shard["vector"], dim)
        thresholds = (
            query_block["floor_score"].to_numpy(),
            query_block["floor_id"].to_numpy(),
        )
        top_k = TopKCandidates(query_block["vec_id"].to_numpy(), k, thresholds)
        tree = build_tree(points, np.arange(len(points)), leaf_rows)
        search_tree(
            tree,
            points,
            shard["vec_id"].to_numpy(),
            to_matrix(query_block["vector"], dim),
            top_k,
        )
        return top_k

    top_k_df = ranked(
        valid_queries_df.select(
            F.col("vec_id").alias("query_id"), "vec_id", min_score.alias("score")
        ).limit(0),
        k,
    )
    start_shard, end_shard = 0, 1
    while start_shard < num_shards:
        wave_df = candidates_df.filter(
            (shard_id >= start_shard) & (shard_id < end_shard)
        )
        hits_df = search_tiles(
            wave_df,
            _with_score_threshold(valid_queries_df, top_k_df, k, min_score),
            search,
            tiling,
            score_type,
        )
        previous_df = top_k_df
        top_k_df = materialize(
            ranked(hits_df.unionByName(top_k_df.drop("rank")), k), "best"
        )
        release(previous_df)
        start_shard = end_shard
        end_shard = end_shard * WAVE_GROWTH_FACTOR
    release(candidates_df, valid_queries_df)
    return top_k_df


def _with_score_threshold(
    queries_df: DataFrame, top_k_df: DataFrame, k: int, min_score: Column
) -> DataFrame:
    """Add each query's current k-th best result as its pruning threshold, or `min_score` if it has fewer than `k`."""
    thresholds_df = top_k_df.filter(F.col("rank") == k).toDF(
        "vec_id", "rank", "floor_id", "floor_score"
    )
    return queries_df.join(thresholds_df, "vec_id", "left").select(
        *queries_df.columns,
        F.coalesce("floor_score", min_score).alias("floor_score"),
        F.coalesce("floor_id", "vec_id").alias("floor_id"),
    )
