"""Featurize texts as sparse vectors of hashed word n-grams and skip-grams."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from tillstar.llm.words import (
    LETTERS_AND_DIGITS,
    WITH_PUNCTUATION,
    TokenizedTexts,
    find_keys,
    tokenize_texts,
)

_REPEAT_MARKER_HASH = np.uint64(0xD1770D1770D1770D)


@dataclass(frozen=True)
class NGramFeaturizer:
    """Extracts hashed n-gram features. Hashes keep all 64 bits to avoid collisions with model features in long texts.

    Each entry in `shapes` lists token offsets: (0,) is a unigram, (0, 1) a bigram and (0, 2) a skip-gram. With `style`,
    punctuation runs count as tokens, and a token equal to the previous one is replaced by a repeat marker. Feature
    values are 1, or with `by_frequency`, sqrt(occurrences / number of tokens in the text).
    """

    shapes: tuple[tuple[int, ...], ...]
    style: bool = False
    by_frequency: bool = False

    def distinct(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the distinct feature hashes of each text, as signed integers to match Spark's bigint."""
        _, rows, keys = self._occurrences(texts)
        ends = np.cumsum(np.bincount(rows, minlength=len(texts)))
        hashes_by_text = map(
            np.sort,
            np.split(keys[np.argsort(rows, kind="stable")].view(np.int64), ends[:-1]),
        )
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in hashes_by_text
        ]

    def vectors(
        self, texts: Sequence[bytes], vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-zero entries as (text index, index in sorted `vocabulary`, value) arrays, ordered by text."""
        tokens, rows, keys = self._occurrences(texts)
        matched, vocab_indices = find_keys(vocabulary, keys)
        flat_indices, counts = np.unique(
            rows[matched] * len(vocabulary) + vocab_indices, return_counts=True
        )
        rows, vocab_indices = np.divmod(flat_indices, max(len(vocabulary), 1))
        values = (
            np.sqrt(counts / np.diff(tokens.bounds)[rows])
            if self.by_frequency
            else np.ones(len(flat_indices))
        )
        return rows, vocab_indices, values

    def _occurrences(
        self, texts: Sequence[bytes]
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        tokens = tokenize_texts(
            texts, WITH_PUNCTUATION if self.style else LETTERS_AND_DIGITS
        )
        if self.style:
            hashes = tokens.hashes.copy()
            hashes[1:][
                (hashes[1:] == hashes[:-1]) & (tokens.owners[1:] == tokens.owners[:-1])
            ] = _REPEAT_MARKER_HASH
            tokens = replace(tokens, hashes=hashes)
        starts, keys = zip(*map(tokens.grams, self.shapes))
        return tokens, tokens.owners[np.concatenate(starts)], np.concatenate(keys)
