"""Test exact and approximate vector search against a brute-force score matrix."""

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    VECTORS_SCHEMA,
    brute_force_top_k,
    create_embeddings_df,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, assert_same_rows, create_df, collect_rows
from tillstar.llm import queries
from tillstar.llm.ball_tree import (
    QUERY_BATCH_SIZE,
    build_tree,
    search_tree,
    top_inner_products,
)
from tillstar.llm.neighbours import build_index, nearest_neighbours, recall
from tillstar.llm.router import partition_graph, find_nearest_rows, l2_normalize
from tillstar.llm.vectors import TopKCandidates, TileConfig

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, None),
    (2, [None, 1.0]),
    (3, [float("nan"), 1.0]),
    (4, [float("-inf"), 1.0]),
    (5, [0.0, 0.0]),
    (6, [3.0]),
    (7, []),
    (8, [-3.0, 4.0]),
    (None, [9.0, 9.0]),
]


def generate_clustered_vectors(count: int, num_clusters: int = 16) -> np.ndarray:
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(num_clusters, 12))
    return (
        centroids[np.arange(count) % num_clusters] + 0.1 * rng.normal(size=(count, 12))
    ).astype(np.float32)


def cosine_similarity_matrix(points: np.ndarray) -> np.ndarray:
    points = points.astype(float)
    norms = np.sqrt((points * points).sum(axis=1))
    return np.array([(points * point).sum(axis=1) for point in points]) / np.outer(
        norms, norms
    )


def test_sharded_exact_search_orders_ties_and_duplicates_by_id(spark):
    points = np.random.default_rng(2).integers(-2, 3, (600, 4)).astype(float)
    points[::3] = 2
    vectors_df = create_embeddings_df(spark, points)
    actual_df = top_inner_products(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        7,
        TileConfig(50, 25),
        leaf_rows=8,
    )
    assert_same_rows(
        actual_df, brute_force_top_k(points @ points.T, range(0, 600, 10), 7)
    )


def test_tree_search_prunes_and_shared_lower_bound_improves_pruning():
    points = generate_clustered_vectors(4096).astype(float)
    ids = np.arange(4096)
    tree = build_tree(points, ids, leaf_rows=32)
    top_k = TopKCandidates(ids[:50], 5)
    num_scored = search_tree(tree, points, ids, points[:50], top_k)
    assert top_k.ids.ravel().tolist() == [
        row[2] for row in brute_force_top_k(points[:50] @ points.T, range(50), 5)
    ]
    assert num_scored < 0.3 * 50 * 4096

    bounded_top_k = TopKCandidates(
        ids[:50], 5, floor=(2 * top_k.scores[:, 0], np.full(50, -1))
    )
    assert search_tree(tree, points, ids, points[:50], bounded_top_k) < num_scored / 10
    assert len(bounded_top_k.table()) == 0


def test_tree_search_handles_multiple_query_batches():
    ids = np.arange(2 * QUERY_BATCH_SIZE + 7)
    points = np.random.default_rng(3).integers(-9, 10, (len(ids), 4)).astype(float)
    top_k = TopKCandidates(ids, 3)
    search_tree(build_tree(points, ids, leaf_rows=64), points, ids, points, top_k)
    assert top_k.ids.ravel().tolist() == [
        row[2] for row in brute_force_top_k(points @ points.T, ids, 3)
    ]


def test_exact_search_handles_edge_cases_and_empty_input(spark):
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, EDGE_CASE_VECTORS)
    )
    actual_df = top_inner_products(vectors_df, vectors_df.filter("vec_id < 5"), 9)
    assert_same_rows(
        actual_df, [(0, 1, 6, 3.0), (0, 2, 5, 0.0), (0, 3, 7, 0.0), (0, 4, 8, -3.0)]
    )
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).count() == 0
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).count() == 0


def test_integer_scores_are_exact_beyond_double_precision(spark):
    large_int = 2**30 + 1
    rows = [
        (0, [large_int, 1]),
        (1, [large_int, 1]),
        (2, [large_int, 2]),
        (3, [2**40, 0]),
        (4, [-(2**40), 0]),
    ]
    vectors_df = create_df(spark, "vec_id bigint, embedding array<bigint>", rows)
    actual_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id = 0"), 4
    ).select("rank", "vec_id", "score")
    assert_same_rows(
        actual_df,
        [
            (1, 3, 2**63 - 2),
            (2, 2, large_int * large_int + 2),
            (3, 1, large_int * large_int + 1),
            (4, 4, 2 - 2**63),
        ],
    )


def test_exact_query_matches_reference_sql(spark, large_dir, tmp_path):
    embeddings = pq.read_table(
        f"{large_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    edge_cases = [
        None,
        *[[component] * 64 for component in (None, float("nan"), float("inf"), 0.0)],
    ]
    rows = [
        *zip(*embeddings.to_pydict().values()),
        *zip(range(-100, 0, 20), edge_cases),
    ]
    pq.write_table(
        create_arrow_table(create_df(spark, VECTORS_SCHEMA, []).schema, rows),
        tmp_path / "embeddings.parquet",
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet'"
        )
        expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert_same_rows(queries.exact_top_products(spark, str(tmp_path)), expected)


def test_graph_partitions_are_balanced_and_cut_few_edges():
    points = l2_normalize(generate_clustered_vectors(1027))
    graph = find_nearest_rows(points, points, 8)
    partition_ids = partition_graph(points, graph, levels=3)
    assert set(np.bincount(partition_ids)) == {128, 129}
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.1


def test_clustered_vectors_need_few_probes(spark):
    points = generate_clustered_vectors(3000)
    vectors_df = create_embeddings_df(spark, points)
    index = build_index(vectors_df, sample_rows=1000)
    exact_df = create_df(
        spark,
        RESULT_SCHEMA,
        brute_force_top_k(cosine_similarity_matrix(points), range(0, 3000, 25), 5),
    )
    assert (
        index.rows.count() == 3000
        and index.router.probes <= len(index.router.biases) / 4
    )
    assert (
        recall(
            nearest_neighbours(index, vectors_df.filter("vec_id % 25 = 0"), 5), exact_df
        )
        >= 0.9
    )


def test_probing_all_partitions_is_exact_on_skewed_data(spark):
    points = generate_clustered_vectors(600)
    points[::3] = points[0]
    vectors_df = create_embeddings_df(spark, points)
    actual_df = nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        1000,
        TileConfig(40, 20),
    )
    assert_same_rows(
        actual_df,
        brute_force_top_k(cosine_similarity_matrix(points), range(0, 600, 10), 5),
    )


def test_search_probes_more_partitions_until_it_has_k_candidates(spark):
    vectors_df = create_embeddings_df(spark, generate_clustered_vectors(400))
    assert (
        nearest_neighbours(
            build_index(vectors_df), vectors_df.filter("vec_id < 3"), 150, probes=1
        ).count()
        == 450
    )


def test_approximate_search_handles_edge_cases_and_empty_input(spark):
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, EDGE_CASE_VECTORS)
    )
    index = build_index(vectors_df)
    assert_same_rows(
        nearest_neighbours(index, vectors_df.filter("vec_id < 6"), 5),
        [(0, 1, 6, 1.0), (0, 2, 8, -0.6)],
    )
    assert nearest_neighbours(index, vectors_df.limit(0), 5).count() == 0
    assert (
        nearest_neighbours(build_index(vectors_df.limit(0)), vectors_df, 5).count() == 0
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_query_meets_recall_target_with_exact_scores(
    spark, data_root, scale
):
    embeddings = pq.read_table(data_root / scale / "embeddings.parquet").sort_by(
        "vec_id"
    )
    scores = cosine_similarity_matrix(np.array(embeddings["embedding"].to_pylist()))
    expected = brute_force_top_k(scores, range(0, len(scores), 50), 5)
    actual = collect_rows(
        queries.approximate_neighbours(spark, str(data_root / scale)).drop(
            "held_out_recall"
        )
    )
    assert len(actual) == len(expected)
    assert all(
        score == pytest.approx(scores[query_id, vec_id], abs=1e-14)
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
