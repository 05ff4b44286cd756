"""Tests for best-fit bin packing with conflict constraints."""

import random
from collections import defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df
from tillstar.llm import queries
from tillstar.llm.packing import BinConstraints, best_fit, pack_documents

ITEMS = "doc_id bigint, size bigint, source string, cluster string"
PIECES = st.tuples(
    st.integers(1, 10),
    st.sampled_from(["a", "b", "c", None]),
    st.sampled_from([1, 2, 3, None]),
)


def reference_best_fit(chunks, constraints):
    def get_remaining_capacity(bin_chunks):
        return constraints.capacity - sum(length for length, _, _ in bin_chunks)

    def is_valid_bin(bin_chunks):
        sources = {chunk[1] for chunk in bin_chunks}
        clusters = [chunk[2] for chunk in bin_chunks if chunk[2] is not None]
        has_incompatible_sources = any(
            set(pair) <= sources for pair in constraints.apart
        )
        has_conflict = (
            has_incompatible_sources
            or len(sources) > constraints.max_sources
            or len(set(clusters)) < len(clusters)
        )
        return get_remaining_capacity(bin_chunks) >= 0 and not has_conflict

    bins, placements = [], []
    for chunk in chunks:
        bins += [[]] * ([] not in bins)
        remaining, bin_id = min(
            (get_remaining_capacity(bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if is_valid_bin([*bin_chunks, chunk])
        )
        placements.append((bin_id, constraints.capacity - remaining))
        bins[bin_id].append(chunk)
    return placements


def assert_valid_bins(chunks, constraints):
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        *offsets, end = accumulate((chunk.length for chunk in bin_chunks), initial=0)
        assert [
            chunk.bin_offset for chunk in bin_chunks
        ] == offsets and end <= constraints.capacity
        assert len({chunk.cluster for chunk in bin_chunks}) == len(bin_chunks)
        assert len({chunk.source for chunk in bin_chunks}) <= constraints.max_sources
    return len(bins)


@given(st.lists(PIECES))
def test_assigns_each_chunk_to_tightest_compatible_bin(chunks):
    constraints = BinConstraints(
        10, max_sources=2, apart=[("a", None), ("b", "absent")]
    )
    assert best_fit(chunks, constraints) == reference_best_fit(chunks, constraints)


def test_best_fit_scales_to_many_duplicates():
    assert (
        len(set(best_fit([(1, "web", "same")] * 100_000, BinConstraints(10))))
        == 100_000
    )


def test_grouped_packing_places_each_chunk_once_with_little_waste(spark):
    rng = random.Random(4)
    constraints = BinConstraints(100, max_sources=3)
    items = [
        (doc_id, rng.randint(1, 160), f"s{doc_id % 7}", str(doc_id))
        for doc_id in range(2000)
    ]
    items += [(doc_id, 7, "hot", "copied") for doc_id in range(2000, 3000)]
    chunks = pack_documents(
        create_df(spark, ITEMS, items), constraints, group_pieces=1000
    ).collect()
    assert sorted((chunk.doc_id, chunk.start, chunk.length) for chunk in chunks) == [
        (doc_id, start, min(size - start, 100))
        for doc_id, size, _, _ in items
        for start in range(0, size, 100)
    ]
    # Each duplicate needs a separate bin, as does each chunk too large to share a bin with a duplicate.
    assert assert_valid_bins(chunks, constraints) <= 1.02 * (
        1000 + sum(chunk.length > 93 for chunk in chunks)
    )
    assert set(
        pack_documents(
            create_df(spark, ITEMS, items[::-1]).repartition(5), constraints, 1000
        ).collect()
    ) == set(chunks)


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [(1, 4, "web", "a"), (None, 3, None, None)] * 2 + [
        (2, None, "web", "b"),
        (3, -5, None, None),
    ]
    items_df = with_conflicting_columns(create_df(spark, ITEMS, rows))
    expected_placements = [
        (1, 0, 4, 0, 0),
        (1, 1, 4, 1, 0),
        (None, 0, 3, 0, 4),
        (None, 1, 3, 0, 7),
    ]
    assert_same_rows(
        pack_documents(items_df, BinConstraints(10)).select(
            "doc_id", "copy", "length", "bin_id", "bin_offset"
        ),
        [*expected_placements, (2, 0, 0, None, None), (3, 0, 0, None, None)],
    )
    assert pack_documents(items_df.limit(0), BinConstraints(10)).count() == 0


def test_packing_query_packs_all_documents_with_high_utilization(spark, medium_dir):
    chunks = queries.packed_sequences(spark, medium_dir).collect()
    constraints = queries.SEQUENCE_CONSTRAINTS
    assert (
        len({chunk.doc_id for chunk in chunks})
        == queries.read_corpus_table(spark, medium_dir, "documents").count()
    )
    assert sum(
        chunk.length for chunk in chunks
    ) >= 0.98 * constraints.capacity * assert_valid_bins(chunks, constraints)
