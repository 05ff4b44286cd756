"""Tests for language identification."""

from itertools import pairwise, product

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
from tests.support import create_df
from tillstar.llm import queries
from tillstar.llm.language import (
    identify_languages,
    train_language_model,
    viterbi_spans,
)


@pytest.fixture(scope="module")
def model(spark):
    languages = ["en", "en", "de", "ru"] * 20
    rows = [
        (doc_id, generate_text(doc_id, lang=lang), lang, "web")
        for doc_id, lang in enumerate(languages)
    ]
    unlabelled_rows = [
        (100, generate_text(100), None, "web"),
        (101, generate_text(101), "und", "web"),
    ]
    return train_language_model(
        create_df(spark, DOCUMENTS_SCHEMA, rows + unlabelled_rows)
    )


def collect_language_predictions(spark, model, texts):
    return (
        identify_languages(create_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 6),
    st.integers(0, 1000),
)
def test_viterbi_path_score_matches_brute_force_optimum(lengths, penalty, seed):
    scores = (
        np.random.default_rng(seed)
        .integers(-5, 1, (sum(lengths), 3))
        .astype(np.float32)
    )
    bounds = np.cumsum([0, *lengths])
    span_starts, states = viterbi_spans(scores, bounds, penalty)
    viterbi_path = np.repeat(states, np.diff(span_starts, append=len(scores)))

    def score_path(start, path):
        return sum(
            scores[start + step, state] for step, state in enumerate(path)
        ) - penalty * sum(
            prev_state != next_state for prev_state, next_state in pairwise(path)
        )

    for start, end in pairwise(bounds):
        all_paths = product(range(3), repeat=end - start)
        assert score_path(start, viterbi_path[start:end]) == max(
            score_path(start, path) for path in all_paths
        )


def test_splits_mixed_text_into_spans_but_ignores_single_loanword(spark, model):
    english = generate_text(200, 40)
    german = generate_text(201, 20, "de")
    russian = generate_text(202, 1, "ru")
    mixed_row, loanword_row = collect_language_predictions(
        spark,
        model,
        [f"{english} {german}. {russian}", f"{english} schungkeit {english}"],
    )
    assert [
        (mixed_row.text[start:end], lang) for start, end, lang in mixed_row.spans
    ] == [
        (english, "en"),
        (german, "de"),
        (russian, "ru"),
    ]
    letter_counts = [len(part.replace(" ", "")) for part in (english, german, russian)]
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "en",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )
    assert [span.lang for span in loanword_row.spans] == ["en"]


def test_classifies_unseen_words_by_script(spark, model):
    cyrillic, greek = collect_language_predictions(spark, model, ["щъю", "αβγ δεζ"])
    assert model.languages == ("en", "de", "ru")
    assert (cyrillic.lang_pred, cyrillic.score) == ("ru", 1)
    assert (greek.lang_pred, greek.score, greek.spans[0].lang) == ("en", 0, "und")


def test_texts_without_letters_are_undetermined(spark, model):
    for row in collect_language_predictions(
        spark, model, [None, "", "12 + 3 = 15", "❤\ufe0f"]
    ):
        assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    docs = create_edge_case_documents_df(spark)
    rows = identify_languages(docs, train_language_model(docs)).drop("text").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.lot == "own" for row in rows
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert [rows_by_id[doc_id].lang_pred for doc_id in (1, 2, 6, -9)] == [
        "en",
        "und",
        "en",
        "de",
    ]
    assert rows_by_id[6].spans[-1].end == len(EDGE_CASE_ROWS[7][1])

    assert identify_languages(docs.limit(0), model).count() == 0
    assert [
        row.lang_pred
        for row in collect_language_predictions(
            spark, train_language_model(docs.limit(0)), ["the", None]
        )
    ] == ["und", "und"]


def test_held_out_accuracy(spark, medium_dir):
    labels = queries.read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out = (
        queries.language_spans(spark, medium_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() >= 0.98
