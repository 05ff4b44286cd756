"""Test word tokenization, hashing, and sparse n-gram feature vectors."""

import math
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tillstar.llm.documents import slice_texts
from tillstar.llm.grams import NGramFeaturizer
from tillstar.llm.words import LETTERS, LETTERS_AND_DIGITS, find_keys, tokenize_texts

TEXTS = st.lists(st.text("abAB1é漢 .\n\x00", max_size=30), min_size=1, max_size=5)


@given(TEXTS)
def test_word_offsets_are_correct_and_hashes_identify_lowercased_words(texts):
    words = tokenize_texts([text.encode() for text in texts], LETTERS_AND_DIGITS)
    text_offsets = words.origins[words.owners]
    spans = zip(words.owners, words.starts - text_offsets, words.ends - text_offsets)
    actual = [texts[text_index][start:end] for text_index, start, end in spans]
    assert actual == [word for text in texts for word in re.findall(r"\w+", text)]
    lowercased = [word.lower() for word in actual]
    assert (
        len(set(zip(lowercased, words.hashes)))
        == len(set(lowercased))
        == len(set(words.hashes))
    )


def test_combining_mark_extends_word_but_does_not_start_one():
    words = tokenize_texts(
        ["e\u0301a".encode(), "❤\ufe0f".encode(), b"\xff\xfe"], LETTERS
    )
    assert words.bounds.tolist() == [0, 1, 1, 1]
    assert (words.ends - words.starts).tolist() == [3]


@given(TEXTS)
def test_vectors_count_ngrams_per_text(texts):
    featurizer = NGramFeaturizer(((0,), (0, 1), (0, 2)), by_frequency=True)
    encoded = [text.encode() for text in texts]
    distinct_ngrams = featurizer.distinct(encoded)
    rows, _, values = featurizer.vectors(
        encoded, np.unique(np.concatenate(distinct_ngrams).view(np.uint64))
    )
    for row, text in enumerate(texts):
        words = re.findall(r"\w+", text.lower())
        counts = Counter(
            [*words, *zip(words, words[1:]), *zip(words, "_" * len(words), words[2:])]
        )
        assert len(distinct_ngrams[row]) == len(counts)
        assert sorted(values[rows == row]) == sorted(
            math.sqrt(count / len(words)) for count in counts.values()
        )


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_find_keys_matches_set_lookup(known_keys, extra_keys):
    sorted_keys = np.array(sorted(known_keys), np.uint64)
    keys = np.array([*extra_keys, *known_keys], np.uint64)
    matched_rows, positions = find_keys(sorted_keys, keys)
    assert matched_rows.tolist() == [
        row for row, key in enumerate(keys.tolist()) if key in known_keys
    ]
    assert (sorted_keys[positions] == keys[matched_rows]).all()


@given(st.lists(st.binary(max_size=20)))
def test_slice_texts_preserves_texts_and_order(texts):
    assert [text for batch in slice_texts(texts, 16) for text in batch] == texts
