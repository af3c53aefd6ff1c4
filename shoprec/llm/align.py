"""Alignment of two sequences."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def shared_start(a: Sequence[Hashable], b: Sequence[Hashable]) -> int:
    """How many items both sequences begin with alike; halving compares whole slices at a time."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def common_length(a: Sequence[Hashable], b: Sequence[Hashable]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming between equal ends."""
    start = shared_start(a, b)
    a, b = a[start:], b[start:]
    end = shared_start(a[::-1], b[::-1])
    return start + end + _common_between(a[:len(a) - end], b[:len(b) - end])


def _common_between(a: Sequence[Hashable], b: Sequence[Hashable]) -> int:
    where: dict[Hashable, int] = {}
    for i, item in enumerate(a):
        where[item] = where.get(item, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for item in b:
        hit = row & where.get(item, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def edit_similarity(a: Sequence[Hashable], b: Sequence[Hashable]) -> float:
    """Share of both sequences that stays when one is edited into the other by insertions and deletions."""
    return 2 * common_length(a, b) / (len(a) + len(b)) if a or b else 1.0
