"""Union and difference of posting lists (unique ids in ascending order).

Merges use galloping search to find each run of ids that comes from a single list, then copy the run in bulk. The cost
is therefore linear in the number of alternations between lists and only logarithmic in the run lengths.
"""

import heapq
from bisect import bisect_left
from collections.abc import Sequence


def galloping_search(ids: Sequence[int], target: int, start: int) -> int:
    """Return the first index at or after ``start`` whose id is at least ``target``, using exponential search."""
    stride, end = 1, len(ids)
    while start + stride <= end and ids[start + stride - 1] < target:
        start, stride = start + stride, 2 * stride
    return bisect_left(ids, target, start, min(start + stride - 1, end))


def union(posting_lists: Sequence[Sequence[int]]) -> list[int]:
    """Return the sorted union of the posting lists using a k-way merge."""
    heap = sorted(
        (ids[0], list_index, 0) for list_index, ids in enumerate(posting_lists) if ids
    )
    merged = []
    while heap:
        _, list_index, start = heapq.heappop(heap)
        ids = posting_lists[list_index]
        end = galloping_search(ids, heap[0][0], start) if heap else len(ids)
        merged += ids[start:end]
        # If nothing was copied, skip the duplicate: another list is at the same id and will emit it.
        end = max(end, start + 1)
        if end < len(ids):
            heapq.heappush(heap, (ids[end], list_index, end))
    return merged


def difference(ids: Sequence[int], excluded: Sequence[int]) -> list[int]:
    """Return the ids that are not in ``excluded``."""
    result, pos, excluded_pos = [], 0, 0
    while pos < len(ids):
        excluded_pos = galloping_search(excluded, ids[pos], excluded_pos)
        end = (
            galloping_search(ids, excluded[excluded_pos], pos)
            if excluded_pos < len(excluded)
            else len(ids)
        )
        result += ids[pos:end]
        pos = max(end, pos + 1)
    return result
