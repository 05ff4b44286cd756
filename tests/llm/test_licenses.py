"""Tests for patience alignment and license scanning. License notices are embedded in synthetic text."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_edge_case_documents_df,
    generate_text,
)
from tillstar.llm import queries
from tillstar.llm.license_templates import HEADERS, TEMPLATES, LicenseTemplate
from tillstar.llm.licenses import LicenseScanner, scan_licenses
from tillstar.llm.patience import align, longest_increasing_subsequence

MIT = next(template.text for template in HEADERS if template.license == "MIT")


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner(TEMPLATES, 0.8)
    return lambda *texts: scanner.scan([text.encode() for text in texts])


@given(st.lists(st.integers(0, 20), max_size=9, unique=True))
def test_longest_increasing_subsequence_has_maximum_length(values):
    pairs = list(enumerate(values))
    subsequences = [
        seq for size in range(len(pairs) + 1) for seq in combinations(pairs, size)
    ]
    increasing = [
        seq
        for seq in subsequences
        if all(prev[1] < curr[1] for prev, curr in pairwise(seq))
    ]
    result = tuple(longest_increasing_subsequence(pairs))
    assert result in increasing and len(result) == len(increasing[-1])


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )


def test_aligns_repeated_words_within_gaps():
    assert align("A-t-B-t-Cxx", "A+t+B+t+Cxx") == [
        (0, 0),
        (2, 2),
        (4, 4),
        (6, 6),
        (8, 8),
        (9, 9),
        (10, 10),
    ]


def test_each_template_fully_matches_only_its_own_license(scan):
    texts = [
        f"{generate_text(1)}\n{template.text.upper()}\n{generate_text(2)}"
        for template in TEMPLATES
    ]
    for template, text, matches in zip(TEMPLATES, texts, scan(*texts)):
        ((license_id, start, end, coverage),) = matches
        assert (license_id, text[start:end], coverage) == (
            template.license,
            template.text.upper().rstrip("."),
            1,
        )


def test_edited_and_rewrapped_header_matches_with_partial_coverage(scan):
    edited_header = MIT.replace("free of charge, ", "").replace(
        "any person", "any natural or legal person"
    )
    edited_header = edited_header.replace(", ", ",\n# ")
    ((license_id, _, _, coverage),) = scan(
        f"{generate_text(1, 50_000)} {edited_header}"
    )[0]
    assert license_id == "MIT" and coverage == pytest.approx(
        1 - 3 / len(MIT.replace("/", " ").split())
    )


def test_finds_all_repeated_and_adjacent_notices(scan):
    (matches,) = scan(
        "All rights reserved. " * 3
        + "Released under the MIT License. " * 3
        + f"{MIT} {MIT}"
    )
    assert [match[0] for match in matches] == ["LicenseRef-All-Rights-Reserved"] * 3 + [
        "MIT"
    ] * 5


def test_near_misses_do_not_match(scan):
    near_misses = [
        "Released under the Acme License.",
        " ".join(reversed(MIT.split())),
        MIT[:200],
        "All rights",
        "reserved.",
    ]
    assert scan(*near_misses) == [[]] * len(near_misses)


def test_handles_edge_case_rows_empty_tables_and_custom_templates(spark):
    docs = create_edge_case_documents_df(spark)
    suffix = " ".join(EDGE_CASE_ROWS[7][1].split()[-12:])
    rows = scan_licenses(docs, [LicenseTemplate("own", suffix)]).drop("text").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.score for row in rows} == {"own"}
    assert [(row.doc_id, row.licenses) for row in rows if row.matches != []] == [
        (6, ["own"])
    ]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_license_query_finds_all_notices_without_false_positives(spark, large_dir):
    phrases = {
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "GPL-3.0": "licensed under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    keywords = {
        "Apache-2.0": "apache",
        "CC-BY-NC-4.0": "by-nc",
        "GPL-3.0": "public",
        "MIT": "mit",
    }
    docs = queries.read_corpus_table(spark, large_dir, "documents")
    for row in (
        queries.license_matches(spark, large_dir)
        .join(docs, "doc_id")
        .toArrow()
        .to_pylist()
    ):
        text = row["text"].lower()
        assert {
            license_id
            for license_id, phrase in phrases.items()
            if f"\n{phrase}." in f"\n{text}"
        } <= set(row["licenses"])
        assert all(
            keywords.get(license_id, "reserved") in text
            for license_id in row["licenses"]
        )
