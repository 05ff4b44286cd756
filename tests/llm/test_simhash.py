"""Test SimHash near-duplicate detection against a brute-force Python reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_rows,
    settings,
)
from tillstar.llm import queries
from tillstar.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@given(st.text("abABÉ \t\n\x0b\x1c\xa0", max_size=60))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"a " * 200_000, 4) == fingerprint(b"a a a a", 4)


@given(st.integers(0, 6), st.integers(1, 4), st.lists(st.integers(0, 63), max_size=6))
def test_close_pairs_share_blocking_key_and_pass_chain_filter(
    max_distance, key_length, bits
):
    ring = SegmentRing(max_distance)
    diff_mask = sum({1 << bit for bit in bits[:max_distance]})
    lengths = range(1, ring.segments + 1)
    assert any(
        not diff_mask & mask
        and all(
            (diff_mask & ring.chain_mask(start, length)).bit_count()
            <= ring.budget(length)
            for length in lengths
        )
        for start, mask in ring.key_masks(min(key_length, ring.segments))
    )


@pytest.mark.parametrize(
    "max_distance, plan",
    [(4, ()), (4, (16, 1)), (4, (40, 4)), (4, (8, 2, 4)), (3, (8, 2, 4)), (6, ())],
)
def test_connected_components_match_brute_force(spark, max_distance, plan):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(600):
        parent = values[0] if rng.random() < 0.4 else rng.choice(values)
        values.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 6)))
        )
    signed = {value - 2**63 for value in values}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        edges = collect_rows(
            link_fingerprints(
                create_df(spark, "fingerprint bigint", zip(signed)), max_distance, *plan
            )
        )
    close_pairs = [
        pair
        for pair in combinations(signed, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert find_component_roots(signed, edges) == find_component_roots(
        signed, close_pairs
    )


def test_dense_near_duplicate_cluster_produces_few_edges(spark):
    cluster = [(1 << i | 1 << j,) for i, j in combinations(range(63), 2)]
    edges = collect_rows(
        link_fingerprints(create_df(spark, "fingerprint bigint", cluster), 4)
    )
    assert len(edges) < 10 * len(cluster)
    assert set(
        find_component_roots([value for (value,) in cluster], edges).values()
    ) == {3}


def test_simhash_query_matches_brute_force(spark, medium_dir):
    texts = collect_rows(
        queries.read_corpus_table(spark, medium_dir, "documents").select(
            "doc_id", "text"
        )
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    roots = find_component_roots(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*map(fingerprints.get, pair)) <= 4
        ],
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_components(spark, medium_dir), expected)


def test_deduplication_keeps_lowest_id_per_group(spark):
    original = generate_text(1, 3000)
    docs_df = create_documents_df(
        spark,
        [
            generate_text(2),
            original,
            original.upper(),
            f"{original} more",
            generate_text(3),
        ],
    )
    assert sorted(collect_rows(drop_near_duplicates(docs_df).select("doc_id"))) == [
        (0,),
        (1,),
        (4,),
    ]


def test_deduplication_shuffles_texts_once(spark, small_dir):
    deduplicated_df = drop_near_duplicates(
        queries.read_corpus_table(spark, small_dir, "documents")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        # Expect one exchange for the texts and one for the keys to keep.
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\((?:cast\()?row_key",
                    get_executed_plan(deduplicated_df),
                )
            )
            == 2
        )


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = create_edge_case_documents_df(spark)
    components = [1, 1, 2, 2, 2, None, 2, 6, 7, 8, -9]
    expected = [
        (row[0], component)
        for row, component in zip(EDGE_CASE_ROWS, components, strict=True)
    ]
    assert_same_rows(
        near_duplicate_groups(docs_df).select("doc_id", "component_id"), expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "root"),
        [(doc_id, "own") for doc_id in set(components)],
    )
    assert near_duplicate_groups(docs_df.limit(0)).count() == 0
