"""Tests for hypergeometric splitting and source mixing."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, get_executed_plan, create_df, collect_rows
from tillstar.llm import queries
from tillstar.llm.documents import replicate_rows
from tillstar.llm.hypergeometric import hypergeometric, split_quotas
from tillstar.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
    get_mixed_documents,
)

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(
    sizes: dict, weights: dict, share: Fraction, max_epochs: int
) -> dict:
    targets, word_budget = {}, share * sum(sizes.values())
    while remaining_sources := [source for source in sizes if source not in targets]:
        words_per_weight = (word_budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        limits = {source: max_epochs * sizes[source] for source in remaining_sources}
        capped_targets = {
            source: limit
            for source, limit in limits.items()
            if words_per_weight * weights[source] > limit
        }
        targets |= capped_targets or {
            source: words_per_weight * weights[source] for source in remaining_sources
        }
    return targets


def sample_hypergeometric(spark, num_samples, *params):
    sample_col = hypergeometric(
        *[F.lit(param).cast("bigint") for param in params], F.col("id")
    )
    return spark.range(num_samples).select(sample_col).toArrow()[0].to_numpy()


def test_samples_follow_hypergeometric_distribution(spark):
    expected = [
        math.comb(9, successes) * math.comb(3, 7 - successes) / math.comb(12, 7)
        for successes in range(8)
    ]
    assert np.bincount(
        sample_hypergeometric(spark, 40_000, 12, 9, 7)
    ) / 40_000 == pytest.approx(expected, abs=0.008)
    samples = sample_hypergeometric(spark, 1000, 40_000, 10_000, 20_000)
    assert samples.mean() == pytest.approx(
        5000, abs=5
    ) and samples.std() == pytest.approx(math.sqrt(1875), rel=0.08)


def test_split_quotas_covers_each_quota_contiguously_and_balances_shards(spark):
    quotas = {1: 7000, 2: 1, 3: 0, 4: 3006}
    allocations = collect_rows(
        split_quotas(
            create_df(spark, "source_no int, blocks bigint", quotas.items()),
            10_007,
            200,
            seed=1,
        )
    )
    blocks_per_shard = Counter()
    blocks_per_source = Counter()
    for shard, source_no, first_block, count in sorted(allocations):
        assert first_block == blocks_per_source[source_no]
        blocks_per_source[source_no] += count
        blocks_per_shard[shard] += count
    assert (
        blocks_per_source == Counter(quotas)
        and [blocks_per_shard[shard] for shard in range(200)] == [51] * 7 + [50] * 193
    )
    # Expect the standard deviation of a full random shuffle; proportional rounding would give no spread.
    assert np.std(
        [count for _, source_no, _, count in allocations if source_no == 1]
    ) == pytest.approx(3.24, rel=0.2)


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["hot", "hot", "hot", "rare", None, "unwanted"]
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 31), "en", sources[doc_id % 6])
        for doc_id in range(300)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def test_placements_meet_word_targets_regardless_of_partitioning(spark, corpus):
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("hot", 1.0), ("rare", 50.0), (None, 0.5), (None, 0.5), ("absent", 9.0)],
    )
    config = MixConfig(share=1.0, max_epochs=2.5, block_words=40, shard_blocks=16)
    mix = mix_sources(compute_document_sizes(corpus), weights, config)
    sources = {row.source: row for row in mix.sources.collect()}
    placements = mix.placements.collect()
    remaining_words = (
        sum(row.source_size for row in sources.values())
        - 2.5 * sources["rare"].source_size
    )
    assert {source: row.target for source, row in sources.items()} == pytest.approx(
        {
            "rare": 2.5 * sources["rare"].source_size,
            "hot": remaining_words / 2,
            None: remaining_words / 2,
            "unwanted": 0,
        }
    )
    for source, row in sources.items():
        assert sum(
            placement.taken for placement in placements if placement.source == source
        ) == math.floor(row.target + 0.5)
    assert len(
        {(placement.row_key, placement.epoch) for placement in placements}
    ) == len(placements)
    shard_sizes = Counter(placement.shard for placement in placements)
    assert sorted(
        (placement.shard, placement.position) for placement in placements
    ) == [
        (shard, position)
        for shard in range(len(shard_sizes))
        for position in range(shard_sizes[shard])
    ]

    sizes = compute_document_sizes(corpus.repartition(7))
    assert set(mix_sources(sizes, weights, config).placements.collect()) == set(
        placements
    )
    assert set(
        mix_sources(sizes, weights, replace(config, seed=1)).placements.collect()
    ) != set(placements)


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = create_edge_case_documents_df(spark)
    config = MixConfig(share=2, max_epochs=2, whole_documents=True)
    sizes = compute_document_sizes(docs)
    mixed_df = get_mixed_documents(
        docs, mix_sources(sizes, assign_cyclic_weights(sizes, [1]), config)
    )
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        mixed_df.select("doc_id", "shard"),
        [(doc_id, "own") for doc_id in (1, 1, None, 6, 7, 8, -9) * 2],
    )
    for no_words_df in (sizes.limit(0), sizes.filter("size = 0")):
        assert (
            mix_sources(
                no_words_df, assign_cyclic_weights(no_words_df, [1]), config
            ).placements.count()
            == 0
        )


def test_source_mix_query_redistributes_excess_without_python_udfs(
    spark, medium_dir, tmp_path
):
    docs = queries.read_corpus_table(spark, medium_dir, "documents")
    docs = docs.selectExpr(
        "doc_id",
        "if(doc_id % 37 > 0, source, NULL) source",
        "if(doc_id % 41 > 0, text, NULL) text",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected_by_id = {
        doc_id: (source, len((text or "").encode().split()))
        for doc_id, source, text in collect_rows(docs)
    }
    sizes = defaultdict(int)
    for source, size in expected_by_id.values():
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, dict(zip(sorted_sources, (3, 1, 2) * len(sizes))), Fraction(3, 2), 2
    )

    result = queries.source_mix(spark, str(tmp_path))
    sampled_words = Counter()
    for row in result.collect():
        source, size = expected_by_id.pop(row.doc_id)
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert 0 <= row.taken <= 2 * size
        sampled_words[source] += row.taken
    assert not expected_by_id and all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert not any(
        keyword in get_executed_plan(result) for keyword in ("Python", "Arrow", "RDD")
    )


def test_replicate_rows_numbers_copies_sequentially_and_spreads_skew_across_partitions(
    spark,
):
    counts = {"hot": 100_001, None: 4096, "once": 1}
    replicated_df = replicate_rows(
        create_df(spark, "name string, count bigint", counts.items())
    )
    rows = (
        replicated_df.withColumn("task", F.spark_partition_id()).toArrow().to_pylist()
    )
    for name, count in counts.items():
        assert sorted(row["copy"] for row in rows if row["name"] == name) == list(
            range(count)
        )
    assert len({row["task"] for row in rows if row["name"] == "hot"}) > 1


def test_duplicate_rows_do_not_double_count_words(spark, tmp_path):
    rows = (
        [(1, generate_text(1, 10), "en", "web")] * 5
        + [(None, generate_text(2, 6), "en", "web")] * 3
        + [(3, None, None, "web")] * 2
    )
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.source_mix(spark, str(tmp_path)).collect()
    assert (
        len(result) == len(rows)
        and sum(row.taken for row in result) == result[0].target == 102
    )
    assert all(row.size <= row.taken <= 2 * row.size for row in result)
    placements = [placement for row in result for placement in row.places or []]
    assert len(placements) == len(set(placements))
