"""Enhanced suffix arrays (Abouelhoda, Kurtz and Ohlebusch, 2004) over a single task's passages."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_WORD_BITS = 63


class Repeat(NamedTuple):
    """A maximal repeat whose occurrences are the suffix array interval ``[first, stop)``.

    ``copies`` lists the suffixes for which this is the longest repeat that also occurs in an
    earlier document.
    """

    length: int
    first: int
    stop: int
    copies: list[int]


class EnhancedSuffixArray:
    """A suffix array and longest common prefix (LCP) array over a set of passages.

    Only suffixes that can start a maximal repeat of at least ``min_length`` bytes are retained.
    Suffix ``i`` starts at ``offsets[i]`` in passage ``passages[i]``. ``doc_ids`` defines the
    document order of the passages.
    """

    def __init__(self, texts: Sequence[bytes], doc_ids: np.ndarray, min_length: int):
        sizes = np.array([len(text) + 1 for text in texts])
        ends = np.cumsum(sizes)
        symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int32)
        # End each passage with a unique sentinel so that no match can cross or include a boundary.
        symbols[ends - 1] = 256 + np.arange(len(texts))

        suffixes, prefix_ranks = _build_suffix_array(symbols)
        bwt_changes = np.diff(symbols[suffixes - 1], append=-1) != 0
        lcp = _compute_lcp_array(suffixes, prefix_ranks, bwt_changes)
        lcp[lcp < min_length] = 0
        bwt_changes &= lcp > 0
        subtree_ids = np.cumsum(np.roll(lcp, 1) == 0)
        keep_mask = np.bincount(subtree_ids, bwt_changes)[subtree_ids] > 0

        self.passages = np.repeat(np.arange(len(texts)), sizes)[suffixes[keep_mask]]
        self.offsets = suffixes[keep_mask] - (ends - sizes)[self.passages]
        self._docs = doc_ids[self.passages]
        self._depths = lcp[keep_mask]
        self._turns_before = np.cumsum(bwt_changes[keep_mask]) - bwt_changes[keep_mask]

    def maximal_repeats(self) -> Iterator[Repeat]:
        """Yield the maximal repeats by traversing the LCP interval tree bottom-up with a stack.

        An interval contains all occurrences of a right-maximal string. That string is a maximal
        repeat if the symbols preceding its occurrences are not all the same.
        """
        bwt_changes_before = memoryview(self._turns_before)
        # Each open interval is (length, first suffix, children so far). Each child is (earliest
        # document, that document's suffixes), which have no known match in an earlier document yet.
        stack: list[tuple[int, int, list[tuple[int, list[int]]]]] = [(0, 0, [])]
        for i, (doc_id, lcp) in enumerate(
            zip(memoryview(self._docs), memoryview(self._depths))
        ):
            first, child = i, (doc_id, [i])
            while lcp < stack[-1][0]:
                length, first, children = stack.pop()
                children.append(child)
                child, duplicates = _merge_children(children)
                if bwt_changes_before[i] > bwt_changes_before[first]:
                    yield Repeat(length, first, i + 1, duplicates)
            if lcp > stack[-1][0]:
                stack.append((lcp, first, [child]))
            elif lcp:
                stack[-1][2].append(child)


def _merge_children(
    children: list[tuple[int, list[int]]],
) -> tuple[tuple[int, list[int]], list[int]]:
    """Return the merged child and the suffixes newly matched to an earlier document."""
    earliest_doc_id = min(children)[0]
    originals: list[int] = []
    duplicates: list[int] = []
    for doc_id, suffixes in children:
        if doc_id > earliest_doc_id:
            duplicates += suffixes
        else:
            if len(suffixes) > len(originals):
                originals, suffixes = suffixes, originals
            originals += suffixes
    return (earliest_doc_id, originals), duplicates


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, with the ranks for prefix lengths 1, 2, 4, ..."""
    prefix_ranks = [symbols]
    while True:
        ranks = prefix_ranks[-1]
        prefix_length = 2 ** (len(prefix_ranks) - 1)
        rank_bits = int(ranks.max()).bit_length()
        rank_pairs = np.left_shift(ranks, rank_bits, dtype=np.int64)
        rank_pairs[:-prefix_length] |= ranks[prefix_length:]
        suffixes = _sort_in_place(rank_pairs, 2 * rank_bits)
        is_new_rank = rank_pairs[1:] != rank_pairs[:-1]
        if is_new_rank.all():
            return suffixes, prefix_ranks
        next_ranks = np.zeros_like(ranks)
        next_ranks[suffixes[1:]] = np.cumsum(is_new_rank, dtype=np.int32)
        prefix_ranks.append(next_ranks)


def _sort_in_place(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """Sort ``keys`` in place and return their original indices.

    A direct sort is several times faster than ``argsort``, so the indices are packed into the keys'
    spare bits when they fit.
    """
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > _WORD_BITS:
        indices = np.argsort(keys)
        keys[:] = keys[indices]
        return indices
    indices = np.arange(len(keys))
    keys <<= index_bits
    keys |= indices
    keys.sort()
    np.bitwise_and(keys, 2**index_bits - 1, out=indices)
    keys >>= index_bits
    return indices


def _compute_lcp_array(
    suffixes: np.ndarray, prefix_ranks: list[np.ndarray], bwt_changes: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each suffix with the next, using binary lifting.

    Only irreducible values are computed directly: those at ``bwt_changes``, where adjacent suffixes
    have different preceding (Burrows-Wheeler) symbols. Any other match ends at the same position as
    the match starting one symbol earlier (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    irreducible = np.flatnonzero(bwt_changes[:-1])
    left_pos = suffixes[irreducible]
    right_pos = suffixes[irreducible + 1]
    for level, ranks in reversed(list(enumerate(prefix_ranks))):
        steps = (ranks[left_pos] == ranks[right_pos]) * 2**level
        left_pos += steps
        right_pos += steps
    match_ends = np.arange(len(suffixes))
    match_ends[suffixes[irreducible]] = left_pos
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes
