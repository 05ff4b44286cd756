"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Words that occur exactly once in each sequence are candidate anchors, of which the longest increasing
    subsequence is kept. Each anchor is extended over adjacent matching words. The process then repeats within each
    gap, where more words are unique.
    """
    matches: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, end, template_start, template_end = gaps.pop()
        # Extend only from anchors: the outer ends of the sequences have none, so matches there are not meaningful.
        while (
            0 < start < end
            and template_start < template_end
            and text[start] == template[template_start]
        ):
            matches.append((start, template_start))
            start = start + 1
            template_start = template_start + 1
        while (
            start < end < len(text)
            and template_start < template_end
            and text[end - 1] == template[template_end - 1]
        ):
            end, template_end = end - 1, template_end - 1
            matches.append((end, template_end))

        text_positions, template_positions = _find_unique_word_positions(
            text, start, end
        ), _find_unique_word_positions(template, template_start, template_end)
        anchors = longest_increasing_subsequence(
            [
                (position, template_positions[word])
                for word, position in text_positions.items()
                if word in template_positions
            ]
        )
        if anchors:
            matches += anchors
            lower_bounds, upper_bounds = [(start - 1, template_start - 1), *anchors], [
                *anchors,
                (end, template_end),
            ]
            gaps += [
                (low[0] + 1, high[0], low[1] + 1, high[1])
                for low, high in zip(lower_bounds, upper_bounds)
            ]
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence whose second elements strictly increase, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_unique_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in `words[start:end]` to its index in `words`, in order."""
    positions: dict[Hashable, int] = {}
    for position in range(start, end):
        positions[words[position]] = -1 if words[position] in positions else position
    return {word: position for word, position in positions.items() if position >= 0}
