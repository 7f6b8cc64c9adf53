"""T-occurrence search: find the IDs that occur in at least T of a query's sorted inverted lists.

Implements DivideSkip (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate
string searches", 2008) with weighted lists: a list of weight N counts as N identical lists.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heappop, heappush
from math import log2

WeightedList = tuple[Sequence[int], int]

# The paper's estimated cost of a binary search probe relative to a merge step.
_PROBE_COST = 0.0085


def divide_skip(
    lists: Iterable[WeightedList],
    threshold: int,
    id_range: range,
    min_weight: Callable[[int], float],
) -> Iterator[int]:
    """Yield IDs in ``id_range``, ascending, whose total list weight is at least ``min_weight(id)``.

    Requires ``1 <= threshold <= min_weight(id)`` for every ID. The longest lists, with a combined
    weight below ``threshold``, are excluded from the merge. Any match must then occur in the short
    lists, so these are merged to generate candidates, which are looked up in the long lists.
    """
    short_lists = sorted(lists, key=lambda entry: len(entry[0]))
    long_lists = []
    long_weight = 0
    max_length = len(short_lists[-1][0]) if short_lists else 0
    max_long_weight = min(
        threshold - 1, threshold / (_PROBE_COST * log2(max_length + 1) + 1)
    )
    while short_lists and long_weight + short_lists[-1][1] <= max_long_weight:
        long_weight += short_lists[-1][1]
        long_lists.append(short_lists.pop())

    for candidate, weight in merge_skip(short_lists, threshold - long_weight, id_range):
        slack = weight + long_weight - min_weight(candidate)
        for ids, list_weight in reversed(long_lists):
            if slack < 0:
                break
            position = bisect_left(ids, candidate)
            if position == len(ids) or ids[position] != candidate:
                slack -= list_weight
        if slack >= 0:
            yield candidate


def merge_skip(
    lists: Sequence[WeightedList], threshold: int, id_range: range
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, weight)`` for IDs in ``id_range`` whose total weight reaches ``threshold``."""
    heap = []

    def advance(list_indices: Iterable[int], min_id: int) -> None:
        for list_index in list_indices:
            ids = lists[list_index][0]
            position = bisect_left(ids, min_id)
            if position < len(ids) and ids[position] < id_range.stop:
                heappush(heap, (ids[position], list_index))

    advance(range(len(lists)), id_range.start)
    while heap:
        current_id, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == current_id:
            popped.append(heappop(heap)[1])
            weight += lists[popped[-1]][1]
        if weight >= threshold:
            yield current_id, weight
            advance(popped, current_id + 1)
            continue
        # IDs below the heap minimum occur only in popped lists. While their combined weight is
        # below the threshold, no such ID can qualify, so they can all skip to the heap minimum.
        while heap and weight + lists[heap[0][1]][1] < threshold:
            popped.append(heappop(heap)[1])
            weight += lists[popped[-1]][1]
        if heap:
            advance(popped, heap[0][0])
