"""License detection by aligning texts to license templates with the patience diff algorithm.

Few words are unique in a long text, so alignment runs on windows of roughly the template's length. A single
vectorized pass selects candidate windows in which enough of the template's bigrams occur close together.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.documents import annotate
from tillstar.llm.license_templates import TEMPLATES, LicenseTemplate
from tillstar.llm.patience import Pair, align
from tillstar.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    find_keys,
    tokenize_texts,
)

# Maximum number of inserted words in a match, such as names and dates, as a fraction of the template length.
INSERTED_SHARE = 0.25

MATCHES_SCHEMA = "matches array<struct<license: string, start: bigint, end: bigint, coverage: double>>"


@dataclass(frozen=True)
class _Match:
    first: int
    last: int
    aligned: int
    pattern: "_Pattern"

    @property
    def merit(self) -> int:
        """The alignment score: aligned words minus deletions and insertions."""
        return 3 * self.aligned - len(self.pattern.words) - (self.last - self.first + 1)


class _Pattern:
    """A template compiled to token hashes, with its match thresholds."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        tokens = tokenize_texts([template.text.encode()], LETTERS_AND_DIGITS)
        if len(tokens.hashes) < 2:
            raise ValueError(
                f"A template of {template.license} has fewer than two words."
            )
        self.license = template.license
        self.words = tokens.hashes.tolist()
        self.bigrams = tokens.grams((0, 1))[1]
        self.required = set(
            tokenize_texts(
                [template.required.encode()], LETTERS_AND_DIGITS
            ).hashes.tolist()
        )
        self.missing = math.floor(len(self.words) * (1 - min_coverage) + 1e-9)
        self.inserted = math.floor(len(self.words) * INSERTED_SHARE)
        # A deletion breaks at most two of the template's bigrams, and an insertion at most one.
        self.least_bigrams = max(
            len(self.bigrams) - 2 * self.missing - self.inserted, 1
        )

    def matches(
        self, tokens: TokenizedTexts, seeds: np.ndarray, seed_keys: np.ndarray
    ) -> Iterator[_Match]:
        """Yield matches by aligning around dense clusters of `seeds`, the positions where template bigrams start."""
        num_windows = max(len(seeds) - self.least_bigrams + 1, 0)
        dense = np.flatnonzero(
            seeds[self.least_bigrams - 1 :] - seeds[:num_windows]
            < len(self.words) + self.inserted
        )
        last_matched, visited = -1, set()
        for seed, key in zip(seeds[dense].tolist(), seed_keys[dense]):
            text_index = int(tokens.owners[seed])
            for template_start in (seed - np.flatnonzero(self.bigrams == key)).tolist():
                if seed > last_matched and (text_index, template_start) not in visited:
                    visited.add((text_index, template_start))
                    start = max(
                        template_start - self.inserted,
                        int(tokens.bounds[text_index]),
                        last_matched + 1,
                    )
                    end = min(
                        template_start + len(self.words) + self.inserted,
                        int(tokens.bounds[text_index + 1]),
                    )
                    if pairs := self._align(tokens.hashes[start:end].tolist()):
                        last_matched = start + pairs[-1][0]
                        yield _Match(
                            start + pairs[0][0], last_matched, len(pairs), self
                        )

    def _align(self, window: list[int]) -> list[Pair]:
        """Return the longest aligned segment within the insertion limit.

        The result is empty if that segment is below the minimum coverage or lacks a required word.
        """
        if not self.required.issubset(window):
            return []
        pairs, best, first = align(window, self.words), [], 0
        for last, (position, _) in enumerate(pairs):
            while position - pairs[first][0] - (last - first) > self.inserted:
                first += 1
            if last - first >= len(best):
                best = pairs[first : last + 1]
        meets_coverage = len(best) >= len(self.words) - self.missing
        return (
            best
            if meets_coverage
            and self.required.issubset(window[position] for position, _ in best)
            else []
        )


class LicenseScanner:
    """Matches a slice of texts against a set of license templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        if not 0 < min_coverage <= 1:
            raise ValueError("The coverage must be above 0 and at most 1.")
        self.patterns = [_Pattern(template, min_coverage) for template in templates]
        self.bigrams = np.unique(
            np.concatenate(
                [np.zeros(0, np.uint64), *(p.bigrams for p in self.patterns)]
            )
        )
        self.holds = np.zeros((len(self.patterns), len(self.bigrams)), bool)
        for bigram_mask, pattern in zip(self.holds, self.patterns):
            bigram_mask[np.searchsorted(self.bigrams, pattern.bigrams)] = True

    def scan(self, texts: Sequence[bytes]) -> list[list[tuple[str, int, int, float]]]:
        """Return each text's (license, start, end, coverage) matches in order, resolving overlaps by highest score."""
        tokens = tokenize_texts(texts, LETTERS_AND_DIGITS)
        starts, keys = tokens.grams((0, 1))
        hits, bigram_indices = find_keys(self.bigrams, keys)
        candidates = []
        for pattern, bigram_mask in zip(self.patterns, self.holds):
            if (
                len(pattern_hits := hits[bigram_mask[bigram_indices]])
                >= pattern.least_bigrams
            ):
                candidates += pattern.matches(
                    tokens, starts[pattern_hits], keys[pattern_hits]
                )

        is_matched = np.zeros(len(tokens.hashes), bool)
        results = [[] for _ in texts]
        for match in sorted(
            candidates,
            key=lambda match: (-match.merit, match.pattern.license, match.first),
        ):
            if not is_matched[match.first : match.last + 1].any():
                is_matched[match.first : match.last + 1] = True
                text_index = tokens.owners[match.first]
                start, end = (
                    np.array([tokens.starts[match.first], tokens.ends[match.last]])
                    - tokens.origins[text_index]
                )
                coverage = match.aligned / len(match.pattern.words)
                results[text_index].append(
                    (match.pattern.license, int(start), int(end), coverage)
                )
        return [sorted(matches, key=lambda match: match[1]) for matches in results]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add `matches`, listing every template match in the full text, and `licenses`, their distinct license IDs.

    Each match is (license, start, end, coverage), with zero-based code point offsets and an exclusive `end`. Coverage
    is the fraction of template words that are aligned, at least two of which must be adjacent. Case, punctuation and
    line breaks are ignored. Overlaps are resolved by highest alignment score, then by license ID in ascending order.

    Null or empty texts get two empty arrays. All rows are preserved, including duplicates. Existing columns are kept
    unless an output column of the same name replaces them.
    """
    scanner = LicenseScanner(templates, min_coverage)
    scanned = annotate(
        docs.drop("licenses"), lambda texts: [scanner.scan(texts)], MATCHES_SCHEMA
    )
    return scanned.withColumn(
        "licenses", F.array_sort(F.array_distinct("matches.license"))
    )
