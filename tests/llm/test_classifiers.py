"""Tests for the FTRL learner and the toxicity and quality classifiers built on it."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from tillstar.llm import queries
from tillstar.llm.classifier import TrainingLimits
from tillstar.llm.ftrl import Ftrl
from tillstar.llm.quality import score_quality, train_quality
from tillstar.llm.toxicity import score_toxicity, train_toxicity

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def insulting(number: int) -> str:
    """Generate text that ends in a synthetic insult when `number % 4 < 2`, and in a near miss otherwise.

    An insult is either a single word or a skip-gram of two harmless words with any one word between them.
    """
    suffixes = [
        "grobnik",
        f"zorp w{number} blix",
        f"zorp w{number} v{number} blix",
        "blix zorp",
    ]
    return f"{generate_text(number)} {suffixes[number % 4]}"


def collect_predictions(scored_df) -> list[int]:
    return [
        predicted
        for _, predicted in sorted(
            collect_rows(scored_df.select("doc_id", "predicted"))
        )
    ]


@pytest.fixture(scope="module")
def training(spark):
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, None, int(doc_id % 4 < 2)) for doc_id in range(400)],
    )
    return create_documents_df(spark, map(insulting, range(400))), labels


@pytest.fixture(scope="module")
def toxicity(training):
    return train_toxicity(*training)


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(1)
    learner = Ftrl(alpha=0.3, l1=0.8, beta=1.0, l2=0.5, epochs=1)
    examples = [
        (rng.choice(6, 3, replace=False), rng.random(3), int(rng.random() < 0.7))
        for _ in range(80)
    ]
    z, n = [0.0] * 6, [0.0] * 6

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= 0.8
            else -(z[i] - math.copysign(0.8, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.3 + 0.5)
        )

    for indices, values, label in examples:
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * x for i, x in zip(indices, values)))
            )
            - label
        )
        for i, x in zip(indices, values):
            sigma = (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])) / 0.3
            z[i], n[i] = (
                z[i] + error * x - sigma * compute_weight(i),
                n[i] + (error * x) ** 2,
            )
    assert learner.fit(examples, 6) == pytest.approx(
        [compute_weight(i) for i in range(6)]
    )


def test_toxicity_learns_unigrams_and_skip_grams_with_sparse_weights(spark, toxicity):
    scored_df = score_toxicity(
        create_documents_df(spark, map(insulting, range(1000, 1100))), toxicity
    )
    assert collect_predictions(scored_df) == [1, 1, 0, 0] * 25
    assert 2 <= len(toxicity.weights) < 20


def test_detects_insult_at_end_of_long_text(toxicity):
    clean_score, toxic_score = toxicity.scores(
        [
            generate_text(7, 100_000).encode(),
            f"{generate_text(7, 100_000)} Grobnik!".encode(),
        ]
    )
    assert clean_score < 0.5 < toxic_score


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, training, toxicity
):
    docs, labels = training
    invalid_labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(None, 1, 1), (2, None, None), (3, 7, 7), (5000, 1, 1), (0, 0, 0)],
    )
    docs = docs.union(docs).repartition(5)
    labels = labels.union(labels).union(invalid_labels)
    retrained_model = train_toxicity(
        with_conflicting_columns(docs), with_conflicting_columns(labels)
    )
    assert (retrained_model.keys == toxicity.keys).all() and (
        retrained_model.weights == toxicity.weights
    ).all()


def test_downsampling_preserves_base_rate(spark):
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, None, int(doc_id % 10 == 0)) for doc_id in range(2000)],
    )
    limits = TrainingLimits(documents_per_label=300, bytes_per_label=1000)
    model = train_toxicity(
        create_documents_df(spark, ["same"] * 2000),
        labels,
        Ftrl(alpha=0.1, l1=0),
        limits,
    )
    assert model.scores([b"same"])[0] == pytest.approx(0.1, abs=0.02)


def test_quality_model_generalizes_to_unseen_corrupted_text(spark):
    def make_text(number: int) -> str:
        # Deliberately corrupted texts: symbols after every word, or a single document-specific word repeated.
        return [
            generate_text(number).replace(" ", "### "),
            f"w{number} " * 50,
            generate_text(number),
            generate_text(number, 5),
        ][number % 4]

    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 4 > 1), None) for doc_id in range(200)],
    )
    docs = create_documents_df(spark, map(make_text, range(300)))
    scored_df = score_quality(docs, train_quality(docs, labels))
    assert collect_predictions(scored_df) == [0, 0, 1, 1] * 75


@pytest.mark.parametrize(
    "train, score, prior",
    [(train_toxicity, score_toxicity, 0.05), (train_quality, score_quality, 0.8)],
)
def test_handles_edge_case_rows_and_empty_tables(spark, train, score, prior):
    docs = create_edge_case_documents_df(spark)
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, doc_id % 2, doc_id % 2) for doc_id in range(1, 9)],
    )
    scored = score(docs, train(docs, labels)).drop("text").toArrow()
    assert len(scored) == len(EDGE_CASE_ROWS) and set(
        scored["label"].to_pylist() + scored["a.b"].to_pylist()
    ) == {"own"}
    scores_by_id = dict(zip(scored["doc_id"].to_pylist(), scored["score"].to_pylist()))
    assert scores_by_id[2] == scores_by_id[3] == scores_by_id[4] and all(
        0 <= value <= 1 for value in scores_by_id.values()
    )

    untrained_model = train(docs.limit(0), labels.limit(0))
    assert untrained_model.scores([b"", b"anything"]) == pytest.approx([prior, prior])
    assert score(docs.limit(0), untrained_model).count() == 0


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.toxicity_scores, "toxic", 0.975),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_held_out_accuracy(spark, large_dir, query, label, least):
    scores = query(spark, large_dir).toPandas()
    assert (
        scores.held_out
        == [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id]
    ).all()
    labels = (
        queries.read_corpus_table(spark, large_dir, "labels")
        .where(F.col(label).isNotNull())
        .toPandas()
    )
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out[label]).mean() >= least
