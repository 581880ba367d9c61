"""Suffix sorting in linear time by grouping Lyndon prefixes.

Suffixes start in groups by their first symbol.  The groups are taken from the
largest to the smallest.  For each suffix of a group, the nearest position to its
left that lies in a smaller group (its previous smaller suffix) begins with its own
prefix followed by this group's, as often as this group points to it; such
positions move to new groups just above the ones they leave.  When all groups are
done, each holds the suffixes with one longest Lyndon prefix, and the groups are in
order.  A last pass from the smallest suffix up follows the same pointers and
settles the order inside the groups.  No text is renamed, and nothing recurses.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (non-negative integers) in order."""
    text = [*symbols.tolist(), -1]  # the end is smaller than every symbol
    n = len(text)
    kinds = sorted(set(text))
    number = {c: g for g, c in enumerate(kinds)}
    group = [number[c] for c in text]
    members: list[list[int]] = [[] for _ in kinds]
    for i, g in enumerate(group):
        members[g].append(i)
    under = list(range(-1, len(kinds) - 1))  # the group next below, and next above
    over = list(range(1, len(kinds) + 1))
    over[-1] = -1
    left = list(range(-1, n - 1))  # a position to the left, with only taken ones between
    taken, previous = bytearray(n), [-1] * n

    order, now = [], len(kinds) - 1
    while now >= 0:
        own = members[now] = [s for s in members[now] if group[s] == now]
        if own:
            order.append(now)
        for s in own:
            taken[s] = 1
        times: dict[int, int] = {}
        for s in own:
            p = left[s]
            if p >= 0 and taken[p]:
                way = [s]
                while p >= 0 and taken[p]:
                    way.append(p)
                    p = left[p]
                for q in way:
                    left[q] = p
            previous[s] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        levels: dict[int, list[int]] = {}
        for p, k in times.items():
            levels.setdefault(k, []).append(p)
        for k in sorted(levels, reverse=True):
            new: dict[int, int] = {}
            for p in levels[k]:
                g = group[p]
                to = new.get(g)
                if to is None:
                    to = new[g] = len(members)
                    members.append([])
                    under.append(g)
                    over.append(over[g])
                    under[over[g]] = to  # a smaller group always has one above: the current one at last
                    over[g] = to
                members[to].append(p)
                group[p] = to
        now = under[now]

    free, at = {}, 0
    for g in reversed(order):
        free[g] = at
        at += len(members[g])
    out, placed = [0] * n, bytearray(n)
    out[0] = n - 1
    placed[n - 1] = 1
    for i in range(n):
        p = out[i] - 1
        while p >= 0 and not placed[p]:
            g = group[p]
            out[free[g]] = p
            free[g] += 1
            placed[p] = 1
            p = previous[p]
    return np.array(out[1:], np.int64)
