"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes.

The Lyndon prefix of a suffix reaches up to the next smaller suffix to its right.
Groups of suffixes start out as those of one first symbol and are taken in descending
order; each member hands its group's prefix on to the nearest suffix on its left that
is in a lower group, and suffixes that received it equally often form a new group just
above their old one.  Afterwards a suffix's place in its group depends only on the next
smaller suffix, so one ascending pass emits the array, without renaming and recursion.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of integers, in ascending order.

    A suffix that begins another one comes first.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    counts = np.diff(np.append(new, n))
    place, first = np.empty(n, np.int64), np.empty(n, np.int64)
    place[order], first[order] = np.arange(n), np.repeat(new, counts)
    members, at, group = order.tolist(), place.tolist(), first.tolist()  # group: where a suffix's group begins in members
    size, length, lower = [0] * n, [1] * n, [-1] * n
    for start, count in zip(new.tolist(), counts.tolist()):
        size[start] = count

    end = n
    while end:
        start = group[members[end - 1]]
        received: dict[int, int] = {}
        for i in sorted(members[start:end]) if end - start > 1 else (members[start],):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                received[j] = received.get(j, 0) + 1
        end = start
        if not received:
            continue
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in received.items():
            key = (-times, group[j])
            if key in moved:
                moved[key].append(j)
            else:
                moved[key] = [j]
        for key in sorted(moved) if len(moved) > 1 else moved:
            suffixes, old = moved[key], key[1]
            k = old + size[old]
            size[old] -= len(suffixes)
            for j in suffixes:
                k -= 1
                other, hole = members[k], at[j]
                members[hole], at[other] = other, hole
                members[k], at[j] = j, k
            for j in suffixes:
                group[j] = k
            size[k] = len(suffixes)
            length[k] = length[old] - key[0] * length[start]

    follows: list[list[int] | None] = [None] * (n + 1)  # the suffixes whose next smaller suffix is this one
    for j, g in enumerate(group):
        k = j + length[g]
        if follows[k] is None:
            follows[k] = [j]
        else:
            follows[k].append(j)
    result, k = members, -1  # every group's places are filled from its start
    free = list(range(n))
    s = n
    while True:
        if follows[s] is not None:
            for j in follows[s]:
                g = group[j]
                result[free[g]] = j
                free[g] += 1
        k += 1
        if k == n:
            return np.array(result)
        s = result[k]
