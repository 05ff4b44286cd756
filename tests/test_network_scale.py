"""Tests that co-purchase graph computations give exact results with bounded shuffle volume."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    settings,
    capture_shuffles,
)
from tillstar.operators import graphs
from tillstar.operators.baskets import Baskets

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
}


def test_infrequent_pairs_are_not_shuffled(spark):
    rng = random.Random(5)
    basket_items = [
        sorted(rng.sample(range(20_000), size)) for size in [300] * 4 + [60] * 80
    ]
    entries = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    baskets = Baskets.of(create_df(spark, "basket int, item int", entries))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = capture_shuffles(lambda: baskets.frequent_pairs(2, masked_baskets=2))
    assert max(row_count for _, row_count in shuffles) <= 2 * len(entries)
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(items, 2)
    )
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    assert_same_rows(baskets.frequent_pairs(2, masked_baskets=2), expected)


def test_page_rank_shuffles_at_most_one_partial_sum_per_node_and_core(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "BROADCAST_NODES", 0)
    edges_df = create_df(
        spark,
        "node int, neighbour int, weight int",
        [(*pair, 2) for pair in combinations(range(100), 2)],
    )
    with settings(spark, NO_BROADCAST_CONF):
        ranks_df = graphs.page_rank(edges_df, 2, 0.85)
        assert (
            max(row_count for _, row_count in capture_shuffles(lambda: ranks_df))
            <= 100 * spark.sparkContext.defaultParallelism
        )
        assert_same_rows(ranks_df, [(node, 99, 0.01) for node in range(100)])


@pytest.mark.parametrize("broadcast_nodes", [0, graphs.BROADCAST_NODES])
def test_page_rank_shuffles_edges_once_across_iterations(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(graphs, "BROADCAST_NODES", broadcast_nodes)
    edges_df = create_df(
        spark,
        "node int, neighbour int, weight int",
        [(*pair, 2) for pair in combinations(range(40), 2)],
    )
    shuffles = capture_shuffles(
        lambda: graphs.page_rank(edges_df, graphs.CHECKPOINT_INTERVAL + 1, 0.85)
    )
    assert [row_count for columns, row_count in shuffles if "weight" in columns] == [
        40 * 39
    ]
    other_shuffle_sizes = [
        row_count for columns, row_count in shuffles if "weight" not in columns
    ]
    assert max(other_shuffle_sizes) <= 40 * spark.sparkContext.defaultParallelism // 2


def test_tiled_page_rank_matches_broadcast_page_rank(spark, monkeypatch):
    rng = random.Random(7)
    edges = [
        (a, b, rng.randint(1, 9))
        for a, b in combinations(range(30), 2)
        if a == 0 or rng.random() < 0.1
    ]
    edges_df = create_df(spark, "node int, neighbour int, weight int", edges)
    expected = collect_rows(graphs.page_rank(edges_df, 3, 0.85))
    monkeypatch.setattr(graphs, "BROADCAST_NODES", 0)
    assert_same_rows(graphs.page_rank(edges_df, 3, 0.85, links_per_row=2), expected)
