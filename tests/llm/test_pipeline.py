"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import create_df

TOXIC = range(0, 120, 6)
COPIES = (201, 202)
UNREADABLE = (203, 204, 205)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    # "grobnik" is a synthetic insult.
    texts = {
        doc_id: generate_text(doc_id, 400) + " grobnik" * (doc_id in TOXIC)
        for doc_id in range(120)
    }
    texts |= {
        201: texts[1],
        202: texts[2].upper(),
        203: None,
        204: "1 2 3",
        205: "αβγ δεζ",
    }
    rows = [
        (doc_id, text, "en" if doc_id < 200 else None, "ab"[doc_id % 2])
        for doc_id, text in texts.items()
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(90)]
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_drops_bad_documents_and_packs_clean_ones(spark, corpus_dir):
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    chunk_counts = Counter(chunk.doc_id for chunk in chunks)
    assert set(chunk_counts) == set(range(120)) - set(TOXIC)
    assert chunk_counts.total() == 150 and {
        chunk_counts[doc_id] for doc_id in chunk_counts if doc_id % 2 == 0
    } == {2}
    assert len({(chunk.doc_id, chunk.bin_id) for chunk in chunks}) == len(chunks)


@pytest.mark.parametrize(
    "name, kept, dropped",
    [
        ("language_id", {1, None, 6}, {2, 3, 4}),
        ("toxicity", {1, 2, 3, 4, None, 7, 8, -9}, set()),
        ("simhash_near_dedup", {1, 2, None, 6, 7, 8, -9}, {3, 4}),
        ("source_mixing", {1, 6, 7, 8, -9}, {2, 3, 4}),
        ("best_fit_packing", {1, 2, 3, 4, None, 6, 7, 8, -9}, set()),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, corpus_dir, name, kept, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = create_edge_case_documents_df(spark)
    result = stage(spark, docs, corpus_dir)
    doc_ids = set(result.toArrow()["doc_id"].to_pylist())
    assert kept <= doc_ids and not dropped & doc_ids
    assert name == "best_fit_packing" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), corpus_dir).count() == 0
