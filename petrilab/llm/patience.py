"""Patience diff: align two sequences by matching their unique elements first."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching elements, in increasing order on both sides.

    The common prefix and suffix are matched first, then the longest increasing subsequence of the
    anchors between them. The gaps between those anchors are aligned in the same way.
    """
    matches: list[Match] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        anchors = _longest_increasing_subsequence(
            _find_anchors(
                _index_positions(left, i, i_end), _index_positions(right, j, j_end)
            )
        )
        if anchors:
            matches += anchors
            gap_bounds = pairwise([(i - 1, j - 1), *anchors, (i_end, j_end)])
            gaps += [
                (a + 1, c, b + 1, d)
                for (a, b), (c, d) in gap_bounds
                if c - a > 1 and d - b > 1
            ]
    return sorted(matches)


def _index_positions(
    elements: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for i in range(start, stop):
        positions[elements[i]].append(i)
    return positions


def _find_anchors(
    left: dict[Hashable, list[int]], right: dict[Hashable, list[int]]
) -> list[Match]:
    """Match elements that occur once on each side, or if there are none, pair occurrences in order."""
    common = [
        (positions, right[element])
        for element, positions in left.items()
        if element in right
    ]
    unique = [
        (left_pos, right_pos)
        for left_pos, right_pos in common
        if len(left_pos) == len(right_pos) == 1
    ]
    return sorted(
        match
        for left_pos, right_pos in unique or common
        for match in zip(left_pos, right_pos)
    )


def _longest_increasing_subsequence(anchors: list[Match]) -> list[Match]:
    """Return the longest subsequence whose right indices also increase, using patience sorting."""
    pile_tops: list[Match] = []
    previous: dict[Match, Match | None] = {}
    for anchor in anchors:
        pile = bisect_left(pile_tops, anchor[1], key=lambda top: top[1])
        previous[anchor] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [anchor]
    subsequence = pile_tops[-1:]
    while subsequence and previous[subsequence[-1]]:
        subsequence.append(previous[subsequence[-1]])
    return subsequence[::-1]
