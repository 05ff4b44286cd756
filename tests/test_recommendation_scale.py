"""Tests that recommendations count co-occurrences and votes exactly without shuffling one row per pair."""

import random
from collections import Counter
from itertools import combinations

from tests.support import assert_same_rows, ts, create_df
from tillstar.operators import pairs

NOON = ts("2023-01-02 12:00")


def test_cooccurrence_counts_are_exact_for_common_and_rare_items(spark):
    rng = random.Random(3)
    items = range(pairs.COMMON_ITEMS - 10, pairs.COMMON_ITEMS + 10)
    basket_items = [sorted(rng.sample(items, rng.randint(0, 8))) for _ in range(80)]
    expected = Counter(
        pair for basket in basket_items for pair in combinations(basket, 2)
    )
    baskets_df = create_df(
        spark, "items array<int>", [(basket,) for basket in basket_items]
    )
    assert pairs.count_total_pairs(baskets_df) == expected.total()
    result = pairs.count_cooccurrences(
        pairs.build_partner_lists(baskets_df), expected.total()
    )
    assert_same_rows(result, [(*pair, count) for pair, count in expected.items()])
