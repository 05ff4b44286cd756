"""Vectorized word tokenization and hashing, for one slice of texts at a time."""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# A word is a maximal run of characters whose Unicode major categories map to the same class id.
# A combining mark inherits the class of its base character.
LETTERS = {"L": 1}
LETTERS_AND_DIGITS = {"L": 1, "N": 1}
WITH_PUNCTUATION = {"L": 1, "N": 1, "P": 2, "S": 2}
_COMBINING_MARK = 255

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of concatenated texts. Offsets are measured in code points.

    `points` holds the lowercase code points, with 0 between words. Text i starts at `origins[i]` and contains the
    words from `bounds[i]` to `bounds[i + 1]` (exclusive); `owners` maps each word to its text index.
    """

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's first word index and hash. Offsets (0, 1) give bigrams, and (0, 2) skip one word."""
        max_offset = offsets[-1]
        count = max(len(self.hashes) - max_offset, 0)
        gram_hashes = self.hashes[:count]
        for offset in offsets[1:]:
            gram_hashes = (
                gram_hashes * np.uint64(GOLDEN_RATIO_64 + 2 * offset)
                + self.hashes[offset : offset + count]
            )
        gram_starts = np.flatnonzero(
            self.owners[:count] == self.owners[max_offset : max_offset + count]
        )
        return gram_starts, gram_hashes[gram_starts]


def tokenize_texts(
    texts: Sequence[bytes], category_classes: Mapping[str, int]
) -> TokenizedTexts:
    """Split UTF-8 `texts` into words and hash them, ignoring case."""
    decoded = [text.decode(errors="replace") for text in texts]
    raw_code_points = np.frombuffer(
        "\n".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    occurrences = np.bincount(raw_code_points)
    class_lookup = np.zeros(len(occurrences), np.uint8)
    lowercase_lookup = np.zeros(len(occurrences), np.uint64)
    for code_point in np.flatnonzero(occurrences).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if char_class := (
            _COMBINING_MARK if category == "M" else category_classes.get(category)
        ):
            class_lookup[code_point], lowercase_lookup[code_point] = char_class, ord(
                chr(code_point).lower()[0]
            )
    char_classes = class_lookup[raw_code_points]
    code_points = lowercase_lookup[raw_code_points]
    if _COMBINING_MARK in class_lookup:
        char_classes = char_classes[
            np.maximum.accumulate(
                np.where(
                    char_classes == _COMBINING_MARK, 0, np.arange(len(char_classes))
                )
            )
        ]
        code_points[char_classes == 0] = 0

    transitions = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
    start_indices = np.flatnonzero(char_classes[transitions])
    starts = transitions[start_indices]
    ends = transitions[start_indices + 1]
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in decoded)])
    bounds = np.searchsorted(starts, text_offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return TokenizedTexts(
        code_points,
        starts,
        ends,
        _hash_words(code_points, starts),
        text_offsets,
        bounds,
        text_indices,
    )


def _hash_words(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute each word's polynomial hash, dividing by the power at its start to make it position-independent."""
    powers = np.cumprod(np.broadcast_to(np.uint64(GOLDEN_RATIO_64), len(code_points)))
    inverse_powers = np.cumprod(
        np.broadcast_to(np.uint64(pow(GOLDEN_RATIO_64, -1, 1 << 64)), len(code_points))
    )
    return mix64(np.add.reduceat(code_points * powers, starts) * inverse_powers[starts])


def find_keys(
    sorted_hashes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` found in `sorted_hashes`, and their positions in that array.

    Most lookups miss, so a bitmap of hash prefixes prefilters the keys before the binary search.
    """
    prefix_bits = min(len(sorted_hashes).bit_length() + 6, 22)
    shift = np.uint64(64 - prefix_bits)
    has_prefix = np.zeros(1 << prefix_bits, bool)
    has_prefix[(sorted_hashes >> shift).view(np.int64)] = True
    candidates = np.flatnonzero(has_prefix[(keys >> shift).view(np.int64)])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, keys[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == keys[candidates]
    return candidates[is_match], positions[is_match]
