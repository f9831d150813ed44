"""Bin packing within one task: a best-fit heuristic and a lower bound for checking optimality."""

from bisect import bisect_left, insort

import numpy as np

_DUAL_FEASIBLE_PARAMS = range(1, 17)


def pack_best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, in input order, to the fullest bin with enough remaining capacity.

    Returns each item's bin ID, which is the index of the first item placed in that bin.
    """
    open_bins: list[tuple[int, int]] = []
    bin_ids = []
    for i, length in enumerate(lengths.tolist()):
        best_idx = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(best_idx) if best_idx < len(open_bins) else (capacity, i)
        )
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
        bin_ids.append(bin_id)
    return np.array(bin_ids, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms sizes so that items that fit in one bin still do, so the sum
    of the transformed sizes bounds the bin count. The functions are from Fekete and Schepers
    (2001): the identity and staircase functions, each also applied after dropping items below a
    threshold and counting items that leave less free space than the threshold as full bins.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    thresholds = np.append(sizes[2 * sizes <= capacity], (capacity + 1) // 2)
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, side="right")
    n_large = counts.sum() - _prefix_sums(counts)[large_start]

    def lower_bound(weights: np.ndarray, bin_weight: int) -> int:
        cum_weights = _prefix_sums(weights * counts)
        totals = (
            cum_weights[large_start] - cum_weights[small_end] + n_large * bin_weight
        )
        return -(-int(totals.max()) // bin_weight)

    def staircase(k: int) -> np.ndarray:
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainder == 0, sizes * k, steps * capacity)

    return max(
        lower_bound(sizes, capacity),
        *(lower_bound(staircase(k), k * capacity) for k in _DUAL_FEASIBLE_PARAMS)
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))
