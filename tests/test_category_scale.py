"""Test that product categorization shuffles few embeddings, since each is as large as many feature rows."""

import math
import random
from collections import Counter

from tests.support import assert_same_rows, ts, create_df, settings, capture_shuffles
from tillstar.models import categories
from tillstar.specs import ORDERS, STOCK


def test_edges_are_shuffled_once_and_only_feature_embeddings_are_exchanged(spark):
    rng = random.Random(6)
    noon = ts("2023-01-02 12:00")
    customer_ids = range(12)
    lines = [
        (str(customer_id), f"P{code}", 1, noon, customer_id)
        for code in range(500)
        for customer_id in rng.sample(customer_ids, 4)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = capture_shuffles(
            lambda: categories.categorize_products(
                create_df(spark, STOCK, []), create_df(spark, ORDERS, lines), 2, 1
            )
        )
    num_shuffled_embeddings = sum(
        row_count
        for columns, row_count in shuffles
        if len(columns) > len(categories.EMBEDDING_COLUMNS)
    )
    assert (
        0
        < num_shuffled_embeddings
        <= 2
        * categories.SMOOTHING_PASSES
        * len(customer_ids)
        * spark.sparkContext.defaultParallelism
    )
    assert [row_count for columns, row_count in shuffles if "weight" in columns] == [
        len(lines)
    ]


def test_features_are_idf_weighted_without_extra_shuffles(spark):
    rng = random.Random(8)
    words = [
        (f"P{code}", word)
        for code in range(300)
        for word in rng.sample(["red", "mug", "tin"], 2)
    ]
    sales = [
        (f"P{code}", customer_id)
        for code in range(300)
        for customer_id in rng.sample(range(12), 4)
    ]
    words_df = create_df(
        spark, "stock_code string, word string", [*words, ("P0", "unshared")]
    )
    sales_df = create_df(spark, "stock_code string, customer_id bigint", sales)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = capture_shuffles(
            lambda: categories._build_weighted_features(words_df, sales_df)
        )
    assert sorted(
        row_count for _, row_count in shuffles if row_count >= len(sales)
    ) == [len(sales), len(sales) + len(words) + 1]

    expected = []
    for edges, weight in ((words, categories.WORD_WEIGHT), (sales, 1)):
        idf = {
            feature: math.log1p(300 / count)
            for feature, count in Counter(feature for _, feature in edges).items()
        }
        totals = Counter()
        for code, feature in edges:
            totals[code] += idf[feature]
        expected += [
            (code, weight * idf[feature] / totals[code]) for code, feature in edges
        ]
    assert_same_rows(
        categories._build_weighted_features(words_df, sales_df.union(sales_df)).drop(
            "trait"
        ),
        expected,
    )
