"""T-occurrence search: find the sets in an inverted index that contain at least T query elements.

Implements DivideSkip (Li, Lu and Lu, 2008). The query's short posting lists are merged on a heap,
skipping sets that cannot reach the threshold, and the remaining candidates are probed in the long
lists by binary search. Near duplicates make most lists identical, so lists are deduplicated and
weighted. They also make lists dense, so each list is run-length encoded as the *edges* of its runs
of consecutive set ids: the first run's start, its exclusive end, the second run's start, and so on.
"""

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np

from tallyward.llm.arrays import parent_indices, positions, run_offsets, sorted_distinct
from tallyward.llm.words import splitmix64

# The paper's coefficient: the cost of a binary search probe relative to a heap operation. It is low
# here because all probes for a query run as one vectorised operation.
PROBE_COST = 0.002


def _skip_ahead(
    heap: list,
    posting_lists: Sequence[Sequence[int]],
    weights: Sequence[int],
    threshold: int,
) -> None:
    """Advance the leading lists whose total weight is below the threshold to the next list's head."""
    popped_ids = []
    while heap and weights[heap[0][1]] < threshold:
        popped_ids.append(heapq.heappop(heap)[1])
        threshold -= weights[popped_ids[-1]]
    target = heap[0][0] if heap else math.inf
    for list_id in popped_ids:
        edges = posting_lists[list_id]
        if edges[-1] > target:
            run_idx = bisect_right(edges, target) // 2
            heapq.heappush(
                heap, (max(edges[2 * run_idx], target), list_id, 2 * run_idx)
            )


def merge_skip(
    posting_lists: Sequence[Sequence[int]], weights: Sequence[int], threshold: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, weight) for each run of sets whose total weight reaches the threshold."""
    heap = [
        (edges[0], list_id, 0) for list_id, edges in enumerate(posting_lists) if edges
    ]
    heapq.heapify(heap)
    _skip_ahead(heap, posting_lists, weights, threshold)
    total_weight = 0
    while heap:
        start = heap[0][0]
        while heap and heap[0][0] == start:
            _, list_id, edge_idx = heap[0]
            total_weight += -weights[list_id] if edge_idx % 2 else weights[list_id]
            if edge_idx + 1 < len(posting_lists[list_id]):
                heapq.heapreplace(
                    heap, (posting_lists[list_id][edge_idx + 1], list_id, edge_idx + 1)
                )
            else:
                heapq.heappop(heap)
        if total_weight >= threshold:
            yield start, heap[0][0], total_weight
        elif total_weight == 0:
            _skip_ahead(heap, posting_lists, weights, threshold)


class InvertedIndex:
    """Maps each element to the sets containing it. Input sets are concatenated; ids start at 0."""

    def __init__(self, elements: np.ndarray, set_sizes: np.ndarray) -> None:
        set_ids = parent_indices(set_sizes)
        self._sets = len(set_sizes)
        self._elements, slots = np.unique(elements, return_inverse=True)
        list_hashes = np.zeros(len(self._elements), np.uint64)
        np.add.at(list_hashes, slots, splitmix64(set_ids + 1))
        _, self._list_of = np.unique(list_hashes, return_inverse=True)
        # All posting lists share one sorted array, with a gap after each so no run spans two lists.
        self._entries = sorted_distinct(
            self._list_of[slots] * (self._sets + 1) + set_ids
        )
        run_bounds = run_offsets(self._entries - np.arange(len(self._entries)))
        run_starts = self._entries[run_bounds[:-1]]
        self._edges = np.stack(
            [run_starts, run_starts + np.diff(run_bounds)], axis=1
        ).ravel()

    def _edges_below(self, bases: np.ndarray, id_limit: int) -> list[list[int]]:
        """Return the run edges of the given posting lists, truncated at ``id_limit``."""
        starts, ends = np.searchsorted(self._edges, [bases, bases + id_limit])
        return [
            np.minimum(self._edges[start:end] - base, id_limit).tolist()
            for base, start, end in zip(bases, starts, ends + ends % 2)
        ]

    def search(
        self, query: np.ndarray, threshold: int, id_limit: int
    ) -> tuple[np.ndarray, ...]:
        """Return the set ids below ``id_limit`` that reach the threshold, with exact overlaps."""
        slots, is_indexed = _binary_search(self._elements, query)
        list_ids, weights = np.unique(
            self._list_of[slots[is_indexed]], return_counts=True
        )
        bases = list_ids * (self._sets + 1)
        id_limit = min(id_limit, self._sets)
        starts, ends = np.searchsorted(self._entries, [bases, bases + id_limit])
        if weights[ends > starts].sum() < threshold:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)

        longest_first = np.argsort(starts - ends)
        long_fraction = 1 / (PROBE_COST * math.log2((ends - starts).max()) + 1)
        is_long = np.cumsum(weights[longest_first]) <= min(
            threshold - 1, long_fraction * threshold
        )
        long_lists = longest_first[is_long]
        short_lists = longest_first[~is_long]

        merged_runs = merge_skip(
            self._edges_below(bases[short_lists], id_limit),
            weights[short_lists].tolist(),
            threshold - int(weights[long_lists].sum()),
        )
        run_starts, run_ends, overlaps = (
            np.array(list(merged_runs), np.int64).reshape(-1, 3).T
        )
        run_lengths = run_ends - run_starts
        candidates = np.repeat(run_starts, run_lengths) + positions(run_lengths)
        in_long_list = (
            np.searchsorted(
                self._edges, bases[long_lists, None] + candidates, side="right"
            )
            & 1
        )
        overlaps = np.repeat(overlaps, run_lengths) + weights[long_lists] @ in_long_list
        return candidates[overlaps >= threshold], overlaps[overlaps >= threshold]


def _binary_search(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's index in ``sorted_values`` and a mask of the targets that were found."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
