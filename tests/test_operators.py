"""Tests comparing generic operators with brute force on skewed data (one key has at least a third of the rows)."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, create_df, collect_rows
from tillstar.operators import (
    baskets,
    bloom,
    checks,
    graphs,
    joins,
    keys,
    rows,
    scans,
    similarity,
)

SKEWED_KEYS = ["hot", "hot", "hot", "a", "b", "z", None]


@pytest.fixture
def rng():
    return random.Random(3)


def test_drop_missing_keeps_nan_and_empty_strings(spark):
    df = create_df(
        spark, "a string, b double", [("", float("nan")), (None, 1.0), ("x", None)]
    )
    assert_same_rows(rows.drop_missing(df, ["a", "b"]), [("", float("nan"))])


def test_rename_positional_rejects_column_count_mismatch(spark):
    with pytest.raises(ValueError, match="2 names for the 1 columns"):
        rows.rename_positional(spark.range(1), ["a", "b"])


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_does_not_depend_on_partitioning(spark, rng, partitions):
    data = [
        (rng.choice(SKEWED_KEYS), rng.choice([None, 1, 1, 2, 3])) for _ in range(200)
    ] + [("only_null", None)]
    df = create_df(spark, "key string, value int", data).repartition(partitions)
    min_by_key = {
        key: value
        for key, value in sorted(data, key=lambda row: row[1] or 9, reverse=True)
    }
    deduplicated_df = rows.first_per_key(df, ["key"], ["value"])
    assert_same_rows(
        rows.first_per_key(deduplicated_df, ["key"], ["value"]), min_by_key.items()
    )

    flagged_rows = collect_rows(rows.flag_repeats(df, ["key"], ["value"], "repeated"))
    assert_same_rows([row[:2] for row in flagged_rows], data)
    assert_same_rows(
        [row[:2] for row in flagged_rows if not row[2]], min_by_key.items()
    )


def test_flag_orphans_allows_null_keys_and_avoids_fanout_on_duplicate_parents(spark):
    child_df = create_df(spark, "key int", [(1,), (2,), (None,)])
    parent_df = create_df(spark, "key int", [(1,), (1,), (None,)])
    assert_same_rows(
        joins.flag_orphans(child_df, parent_df, "key", "orphan"),
        [(1, False), (2, True), (None, False)],
    )


def test_tiled_join_matches_inner_join(spark, rng):
    left = [(rng.choice(SKEWED_KEYS), index) for index in range(60)] + [
        ("left_only", 0)
    ] * 9
    right = [(rng.choice(SKEWED_KEYS), index % 20) for index in range(40)]
    joined_df = joins.tiled_join(
        create_df(spark, "k string, a int", left),
        create_df(spark, "k string, b int", right),
        ["k"],
        4,
    )
    assert_same_rows(
        joined_df,
        [
            (k, a, b)
            for k, a in left
            for right_key, b in right
            if k == right_key and k is not None
        ],
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_aggregates_span_range_partitions(spark, rng, group):
    data = [(rng.choice(SKEWED_KEYS), step, rng.randint(-9, 9)) for step in range(300)]
    ordered = scans.Ordered.of(
        create_df(spark, "key string, step int, value int", data), group, ["step"]
    )
    assert ordered.ranged.filter("key = 'hot'").select("_range").distinct().count() > 1
    result = ordered.running(
        total=scans.total("value"), place=scans.position()
    ).preceding(low=scans.min_aggregate("total"))

    rows_by_group, expected = defaultdict(list), []
    for row in data:
        rows_by_group[row[0] if group else None].append(row)
    for group_rows in rows_by_group.values():
        totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, totals[i], i + 1, min(totals[:i], default=None))
            for i, row in enumerate(group_rows)
        ]
    assert_same_rows(result.rows, expected)


def test_exact_quantiles_use_nearest_rank(spark, rng):
    data = [(rng.choice(SKEWED_KEYS), rng.randint(-50, 50)) for _ in range(400)] + [
        ("single", 4)
    ]
    quantiles = {"median": Fraction(1, 2), "p95": Fraction(95, 100)}
    histogram = checks.key_counts(
        create_df(spark, "key string, value int", data), ["key", "value"]
    )
    groups = {
        key: sorted(value for row_key, value in data if row_key == key)
        for key, _ in data
    }
    expected = [
        (key, len(v), *[v[ceil(len(v) * q) - 1] for q in quantiles.values()])
        for key, v in groups.items()
    ]
    assert_same_rows(
        scans.exact_quantiles(histogram, ["key"], "value", "row_count", quantiles),
        expected,
    )


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark, rng):
    times = [None, *range(12)]
    left = [
        (rng.choice(SKEWED_KEYS), rng.choice(times), index % 150)
        for index in range(300)
    ]
    right = [(rng.choice(SKEWED_KEYS), rng.choice(times), index) for index in range(40)]

    def find_latest_match(key, time):
        candidates = [
            row[1:]
            for row in right
            if None not in (key, time, row[1]) and row[0] == key and row[1] <= time
        ]
        return max(candidates, default=(None, None))

    input_dfs = create_df(spark, "key string, at int, line int", left), create_df(
        spark, "key string, since int, offer int", right
    )
    assert_same_rows(
        scans.asof_join(*input_dfs, ["key"], "at", "since"),
        [(*row, *find_latest_match(*row[:2])) for row in left],
    )


def test_surrogate_keys_are_unique_despite_hash_collisions(spark):
    data = [
        (name, number) for name in ("a", "b", "", None) for number in (1, 2, 3, None)
    ]
    members_df = create_df(spark, "name string, number int", data)
    # With only two hash bits, nearly every dimension member collides with another.
    dimension_df = keys.with_surrogate_key(members_df, "key", rank_bits=62)
    dimension_rows = collect_rows(dimension_df)
    assert len({key for *_, key in dimension_rows}) == len(data)
    assert_same_rows(
        keys.attach_surrogate_key(
            members_df.union(members_df), dimension_df, "key", rank_bits=62
        ),
        dimension_rows * 2,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = bloom.build_bloom_filter(spark.range(20_000), ["id"])
    flagged_df = bloom.might_contain(spark.range(60_000), bloom_filter, ["id"], "maybe")
    hits = dict(
        collect_rows(flagged_df.groupBy(F.col("id") < 20_000).agg(F.count_if("maybe")))
    )
    assert hits[True] == 20_000
    assert hits[False] < 0.01 * 40_000
    assert bloom_filter.count() * bloom.BLOCK_BITS < 20_000 * 13


def test_schema_differences_report_column_order_type_and_count(spark):
    expected = StructType.fromDDL("a int, b string")
    assert (
        checks.schema_differences(
            StructType.fromDDL("a int not null, b string"), expected
        )
        == []
    )
    assert (
        len(
            checks.schema_differences(
                StructType.fromDDL("a int not null, b string"), expected, True
            )
        )
        == 1
    )
    assert (
        len(checks.schema_differences(StructType.fromDDL("b string, a int"), expected))
        == 2
    )
    assert checks.schema_differences(StructType.fromDDL("a bigint"), expected) == [
        "column 1: expected a int, found a bigint",
        "column 2: expected b string, found nothing",
    ]


def create_baskets(spark, basket_items, block_items):
    entries = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in [*items, items[0]]
    ]
    return baskets.Baskets.of(
        create_df(spark, "basket int, item string", entries), block_items
    )


@pytest.mark.parametrize(
    ("min_count", "masked", "block_items"),
    [(1, 3, 5), (2, 3, 5), (5, 63, 5), (3, 63, 50)],
)
def test_frequent_pairs_are_exact_with_large_baskets(
    spark, rng, min_count, masked, block_items
):
    items = [f"i{index}" for index in range(40)]
    basket_items = [
        sorted(rng.sample(items, size))
        for size in [40, 33, 33, 20, *[rng.randint(1, 6) for _ in range(70)]]
    ]
    pair_counts = Counter(
        pair for basket in basket_items for pair in combinations(basket, 2)
    )
    result = create_baskets(spark, basket_items, block_items)
    assert result.count == len(basket_items)
    assert_same_rows(
        result.item_counts,
        Counter(item for basket in basket_items for item in basket).items(),
    )
    assert_same_rows(
        result.frequent_pairs(min_count, masked),
        [(*p, n) for p, n in pair_counts.items() if n >= min_count],
    )


def test_frequent_itemsets_of_every_size(spark, rng):
    basket_items = [
        sorted(rng.sample("abcdefgh|🎁", rng.randint(1, 8))) for _ in range(60)
    ]
    counts = Counter(
        itemset
        for basket in basket_items
        for size in range(1, 9)
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 6
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 5
    assert_same_rows(
        create_baskets(spark, basket_items, 5).frequent_itemsets(6), expected
    )


def test_connected_components_handle_long_chains_cycles_and_hubs(spark, rng):
    chain = rng.sample(range(300), 300)
    hub = range(300, 500)
    cycle = range(500, 520)
    edges = [
        *pairwise(chain),
        *[(499, node) for node in hub],
        *pairwise(cycle),
        (519, 500),
        (500, 501),
        (600, 600),
    ]
    expected = [
        (node, min(component))
        for component in (chain, hub, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        graphs.connected_components(create_df(spark, "node int, neighbour int", edges)),
        expected,
    )


def test_page_rank_matches_reference_power_iteration(spark, rng):
    edges = [
        (a, b, rng.randint(1, 9))
        for a, b in combinations(range(25), 2)
        if a == 0 or rng.random() < 0.1
    ]
    weights = defaultdict(dict)
    for a, b, weight in [*edges, (30, 31, 2)]:
        weights[a][b] = weights[b][a] = weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        contributions = {
            n: sum(
                scores[m] * w / sum(weights[m].values()) for m, w in weights[n].items()
            )
            for n in weights
        }
        scores = {
            node: 0.15 / len(weights) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    edges_df = create_df(
        spark, "node int, neighbour int, weight int", [*edges, (30, 31, 2)]
    )
    ranks_df = graphs.page_rank(edges_df, 7, 0.85, links_per_row=4)
    assert_same_rows(
        ranks_df, [(node, len(weights[node]), score) for node, score in scores.items()]
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2), Fraction(1)])
def test_similar_pairs_are_exact_for_small_and_large_sets(spark, rng, threshold):
    vocabulary = [f"w{index}" for index in range(60)]
    token_sets = [set()]
    for size in [*range(1, 16), 30, 50] * 2:
        base_tokens = rng.sample(vocabulary, size)
        token_sets += [
            set(
                base_tokens[rng.randint(0, size // 3) :]
                + rng.sample(vocabulary, rng.randint(0, 2))
            )
            for _ in range(6)
        ]
    expected = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
        if a & b and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    tokens_df = create_df(
        spark,
        "label int, tokens array<string>",
        [(i, sorted(tokens)) for i, tokens in enumerate(token_sets)],
    )
    assert expected
    assert_same_rows(similarity.find_similar_pairs(tokens_df, threshold), expected)
