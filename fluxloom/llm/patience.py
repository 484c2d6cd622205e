"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(left: Sequence[str], right: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matched words, in increasing order on both sides.

    Words that occur exactly once on each side are anchors, and their longest common subsequence is
    matched. Each gap between matches is then aligned the same way, since more words are unique
    within a gap. In a gap with no anchors, only the common prefix and suffix are matched.
    """
    matches: list[Pair] = []
    gaps = [((-1, -1), (len(left), len(right)))]
    while gaps:
        before, after = gaps.pop()
        if gap_matches := _find_anchors(left, right, before, after) or _ends(
            left, right, before, after
        ):
            matches += gap_matches
            gaps += pairwise([before, *gap_matches, after])
    return sorted(matches)


def longest_increasing_subsequence(values: Sequence[int]) -> list[int]:
    """Return the indices of a longest strictly increasing subsequence, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int] = []
    for index, value in enumerate(values):
        pile = bisect_left(pile_tops, value, key=values.__getitem__)
        predecessors.append(pile_tops[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1] = [index]
    indices = pile_tops[-1:]
    while indices and predecessors[indices[-1]] >= 0:
        indices.append(predecessors[indices[-1]])
    return indices[::-1]


def _find_anchors(
    left: Sequence[str], right: Sequence[str], before: Pair, after: Pair
) -> list[Pair]:
    left_positions = _unique_word_positions(left, range(before[0] + 1, after[0]))
    right_positions = _unique_word_positions(right, range(before[1] + 1, after[1]))
    anchors = [
        (pos, right_positions[word])
        for word, pos in left_positions.items()
        if word in right_positions
    ]
    return [
        anchors[index]
        for index in longest_increasing_subsequence([pos for _, pos in anchors])
    ]


def _unique_word_positions(words: Sequence[str], span: range) -> dict[str, int]:
    positions: dict[str, int] = {}
    for pos in span:
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}


def _ends(
    left: Sequence[str], right: Sequence[str], before: Pair, after: Pair
) -> list[Pair]:
    max_matches = min(after[0] - before[0], after[1] - before[1]) - 1
    matches: list[Pair] = []
    for (i, j), step in ((before, 1), (after, -1)):
        while len(matches) < max_matches and left[i + step] == right[j + step]:
            i, j = i + step, j + step
            matches.append((i, j))
    return sorted(matches)
