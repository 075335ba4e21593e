"""Sorting suffixes by hash comparison, to find strings that occur more than once.

Two suffixes are compared without reading them byte by byte: prefix sums of polynomial hashes tell
whether their first n bytes are equal, and a binary search over n finds where they part. A merge sort on
that comparison brings equal beginnings together. All comparisons of a merge step run at once on arrays,
and all matches are verified on the bytes themselves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from panelcast.llm.anchors import MATCH, powers

ITEMS = 400_000  # suffixes sorted at a time


class Segments(NamedTuple):
    """Byte segments in one buffer, grouped by the anchor string that each of them holds."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray  # place of the anchor in the buffer
    group: np.ndarray  # ascending


class Comparer:
    """Common extensions of places at equal distance from their anchors."""

    def __init__(self, segments: Segments, base: int):
        self.data = segments.data
        lengths = segments.end - segments.start
        distance = np.arange(len(self.data)) - np.repeat(segments.anchor, lengths) + 4 * MATCH
        codes = (self.data.astype(np.uint64) + np.uint64(1)) * powers(base, 8 * MATCH)[distance]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes)))

    def common(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, way: int) -> np.ndarray:
        """Equal bytes from ``a`` and ``b`` on: to the right (``way`` 1) or to the left (-1)."""
        low, high = np.zeros_like(limit), limit.copy()
        at_a, at_b = self.sums[a], self.sums[b]
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self.sums[a + way * middle] - at_a == self.sums[b + way * middle] - at_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, room_a: np.ndarray, room_b: np.ndarray, way: int) -> np.ndarray:
        """Whether the suffix at ``a`` sorts before that at ``b``; one that ends sorts before its longer ones."""
        limit = np.minimum(room_a, room_b)
        same = self.common(a, b, limit, way)
        step = np.where(same < limit, same, 0) * way - (way < 0)
        last = len(self.data) - 1
        return np.where(same < limit, self.data[np.clip(a + step, 0, last)] < self.data[np.clip(b + step, 0, last)], room_a < room_b)


def merge_sort(compare: Comparer, place: np.ndarray, room: np.ndarray, group: np.ndarray, way: int) -> np.ndarray:
    """Order of the suffixes at ``place``, each ``room`` bytes long, within their ascending groups."""
    order = np.arange(len(place))
    sizes = np.bincount(group)
    first = (np.cumsum(sizes) - sizes)[group]
    size = sizes[group]
    inside = np.arange(len(place)) - first
    width = 1
    while width < sizes.max(initial=0):
        block = inside // (2 * width) * (2 * width)
        active = np.flatnonzero(size - block > width)  # blocks that have a second run
        in_second = inside[active] - block[active] >= width
        mine = order[active]
        other = first[active] + block[active] + np.where(in_second, 0, width)
        low = np.zeros(len(active), np.int64)
        high = np.where(in_second, width, np.minimum(width, size[active] - block[active] - width))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            x, y = mine[open_], order[other[open_] + middle]
            # The second run's equals stay behind the first run's.
            second = in_second[open_]
            a, b = np.where(second, x, y), np.where(second, y, x)
            less = compare.before(place[a], place[b], room[a], room[b], way)
            goes_on = np.where(second, ~less, less)
            low[open_] = np.where(goes_on, middle + 1, low[open_])
            high[open_] = np.where(goes_on, high[open_], middle)
        run = inside[active] - block[active] - np.where(in_second, width, 0)
        merged = order.copy()
        merged[first[active] + block[active] + run + low] = mine
        order, width = merged, 2 * width
    return order


def _neighbours(compare: Comparer, place, room, group, order, way) -> np.ndarray:
    """Equal bytes of each sorted suffix and the one before it; 0 at the start of a group."""
    a, b = order[:-1], order[1:]
    same = compare.common(place[a], place[b], np.where(group[a] == group[b], np.minimum(room[a], room[b]), 0), way)
    return np.concatenate(([0], same))


def _verified(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> bool:
    for at in range(0, len(a), 20_000):
        x, y, n = a[at : at + 20_000], b[at : at + 20_000], length[at : at + 20_000]
        steps = np.arange(n.max())
        inside = np.minimum(steps, n[:, None] - 1)
        if not np.array_equal(data[x[:, None] + inside], data[y[:, None] + inside]):
            return False
    return True


def repeated_spans(segments: Segments, base: int = 0xBF58476D1CE4E5B9) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans covered by strings of at least ``MATCH`` bytes that another segment of the group has too.

    Returns the segment's number, start and end in the buffer. A repeated string can only begin where a
    pair of segments begins to agree, going left from the anchor. So the segments are first sorted by what
    stands before the anchor; the places where neighbours part are the only ones at which suffixes are then
    sorted. A hash collision shows when the bytes are verified, and everything is done again with another base.
    """
    compare = Comparer(segments, base)
    lead = segments.anchor - segments.start
    order = merge_sort(compare, segments.anchor, lead, segments.group, -1)
    agree = _neighbours(compare, segments.anchor, lead, segments.group, order, -1)
    inner = np.concatenate(([False], segments.group[1:] == segments.group[:-1])) if len(order) else np.zeros(0, bool)
    begin = np.unique(np.stack((segments.group[inner], agree[inner])), axis=1)
    sizes = np.bincount(segments.group, minlength=1)
    firsts = np.cumsum(sizes) - sizes
    found = []
    members = np.cumsum(sizes[begin[0]])
    parts = np.searchsorted(members, np.arange(ITEMS, members[-1] + ITEMS, ITEMS)) + 1 if len(members) else []
    at = 0
    for upto in np.unique(np.minimum(parts, begin.shape[1])) if len(members) else []:
        group, back = begin[:, at:upto]
        at = upto
        count = sizes[group]
        task = np.repeat(np.arange(len(group)), count)
        number = np.arange(len(task)) - np.repeat(np.cumsum(count) - count, count) + firsts[group][task]
        place = segments.anchor[number] - back[task]
        room = segments.end[number] - place
        usable = (place >= segments.start[number]) & (room >= MATCH)
        task, number, place, room = task[usable], number[usable], place[usable], room[usable]
        if not len(task):
            continue
        task = np.unique(task, return_inverse=True)[1]
        order = merge_sort(compare, place, room, task, 1)
        same = _neighbours(compare, place, room, task, order, 1)
        hits = np.flatnonzero(same >= MATCH)
        if not _verified(segments.data, place[order[hits - 1]], place[order[hits]], same[hits]):
            return repeated_spans(segments, base * 3 + 2 & (1 << 64) - 1)
        longest = np.maximum(same, np.append(same[1:], 0))
        match = np.flatnonzero(longest >= MATCH)
        found.append((number[order[match]], place[order[match]], place[order[match]] + longest[match]))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(column) for column in zip(*found))
