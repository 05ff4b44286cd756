"""Test tokenization, the keyed permutation, and round trips through binary shards."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import create_df, collect_rows
from tillstar.llm import queries
from tillstar.llm.feistel import Permutation
from tillstar.llm.token_shards import (
    read_layout,
    read_slots,
    read_token_shards,
    shard_name,
    write_token_shards,
)
from tillstar.llm.tokens import Vocabulary, count_tokens


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def reference_token_ids(vocabulary, text):
    return [*vocabulary.encoding.encode_ordinary(text or ""), vocabulary.end_of_text]


@given(st.integers(1, 3000), st.text(max_size=3))
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = Permutation(size, key)
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert (np.sort(slots) == indices).all() and (
        permutation.backward(slots) == indices
    ).all()


def test_different_keys_give_uncorrelated_permutations_on_large_domain():
    indices = np.arange(20_000)
    slots_a, slots_b = (Permutation(10**15, key).forward(indices) for key in "ab")
    assert (
        slots_a.max() < 10**15
        and np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text("ab's1.é漢  \n\t\x1c\x85\xa0\u2003\u3000", max_size=25),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_deduplicated_pieces_matches_full_text_encoding(vocabulary, texts):
    ids, end_offsets = vocabulary.encode([text.encode() for text in texts])
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, end_offsets[:-1])] == [
        reference_token_ids(vocabulary, text) for text in texts
    ]


def test_shards_store_each_edge_case_token_once_in_permuted_order(
    spark, vocabulary, tmp_path
):
    index = (
        write_token_shards(
            create_edge_case_documents_df(spark), vocabulary, str(tmp_path), 500, 64
        )
        .orderBy("slot")
        .collect()
    )
    layout = read_layout(tmp_path.as_uri())
    stream = [
        (row[0], token)
        for row in EDGE_CASE_ROWS
        for token in reference_token_ids(vocabulary, row[1])
    ]
    stored = np.array([ids for _, ids in read_slots(tmp_path.as_uri())])
    unshuffled = stored[layout.order.forward(np.arange(layout.sequences))].ravel()
    assert unshuffled[: layout.tokens].tolist() == [token for _, token in stream]
    assert set(unshuffled[layout.tokens :]) == {vocabulary.end_of_text}

    assert (
        [row.slot for row in index]
        == list(range(layout.sequences))
        != [row.sequence for row in index]
    )
    for row in index:
        content = (tmp_path / shard_name(row.shard)).read_bytes()[row.byte_offset :][
            : layout.stride
        ]
        sequence = stream[row.sequence * 500 :][:500]
        assert (zlib.crc32(content), row.tokens) == (row.crc32, len(sequence))
        assert row.doc_ids == [
            doc_id for doc_id, token in sequence[:-1] if token == vocabulary.end_of_text
        ] + [sequence[-1][0]]


def test_shards_are_independent_of_partitioning_and_readable_from_any_slot(
    spark, vocabulary, tmp_path
):
    part_dfs = [
        create_df(
            spark, DOCUMENTS_SCHEMA, [(doc_id, generate_text(doc_id, 90), None, None)]
        )
        for doc_id in range(3)
    ]
    partitioned_dir = tmp_path / "split"
    coalesced_dir = tmp_path / "whole"
    write_token_shards(
        part_dfs[0].union(part_dfs[1]).union(part_dfs[2]),
        vocabulary,
        str(partitioned_dir),
        16,
        5,
    )
    coalesced_df = create_documents_df(
        spark, [generate_text(doc_id, 90) for doc_id in range(3)]
    ).coalesce(1)
    write_token_shards(coalesced_df, vocabulary, str(coalesced_dir), 16, 5)
    for name in map(shard_name, range(read_layout(coalesced_dir.as_uri()).shards)):
        assert (partitioned_dir / name).read_bytes() == (
            coalesced_dir / name
        ).read_bytes()

    all_slots = [
        (slot, ids.tolist()) for slot, ids in read_slots(partitioned_dir.as_uri())
    ]
    assert [
        (slot, ids.tolist())
        for slot, ids in read_slots(partitioned_dir.as_uri(), 7, 18)
    ] == all_slots[7:18]
    assert (
        sorted(
            collect_rows(read_token_shards(spark, str(partitioned_dir), first_slot=13))
        )
        == all_slots[13:]
    )


def test_empty_input_writes_only_manifest_and_existing_output_is_rejected(
    spark, vocabulary, tmp_path
):
    assert (
        write_token_shards(
            create_documents_df(spark, []), vocabulary, str(tmp_path)
        ).count()
        == 0
    )
    assert list(read_slots(tmp_path.as_uri())) == []
    with pytest.raises(FileExistsError):
        write_token_shards(
            create_documents_df(spark, ["text"]), vocabulary, str(tmp_path)
        )


def test_training_shards_query_indexes_every_document_and_token(
    spark, vocabulary, small_dir
):
    docs_df = queries.read_corpus_table(spark, small_dir, "documents")
    token_counts = dict(
        collect_rows(count_tokens(docs_df, vocabulary).select("doc_id", "tokens"))
    )
    index = queries.training_shards(spark, small_dir).collect()
    assert sum(row.tokens for row in index) == sum(token_counts.values())
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(token_counts)
