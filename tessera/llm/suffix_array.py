"""Linear grouping construction of suffix arrays.

First, suffixes are grouped by their Lyndon prefix. Groups are taken from the
highest to the lowest. Each suffix of a group points to the nearest earlier
suffix of a lower group; that one's prefix grows by the group's prefix, once
for every pointer it gets, which moves it to a higher place within its own
group. Then one pass over the array from its start puts every suffix into the
next free place of its group. No order is named twice.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (whole numbers, 0 or more) in order."""
    n = len(symbols)
    if not n:
        return np.empty(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    values = symbols[order]
    heads = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    sizes = np.diff(np.append(heads, n))
    group_of = np.empty(n, np.int64)
    group_of[order] = np.repeat(heads, sizes)
    group = group_of.tolist()
    members = dict(zip(heads.tolist(), np.split(order, heads[1:])))
    members = {head: own.tolist() for head, own in members.items()}
    top = dict(zip(heads.tolist(), (heads + sizes).tolist()))   # end of each group's places
    head_at = {end: head for head, end in top.items()}          # and the group that ends there
    lower = [-1] * n                                            # the pointers

    end = n
    while end:
        head = head_at[end]
        own = members.pop(head)
        if len(own) > 1:
            own = sorted([s for s in own if group[s] == head])
        pointed: dict[int, int] = {}
        for s in own:
            p = s - 1
            while p >= 0 and group[p] >= head:
                p = lower[p]
            lower[s] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        if len(pointed) == 1:
            (p, times), = pointed.items()
            moves = {(group[p], times): [p]}
        else:
            moves = {}
            for p, times in pointed.items():
                key = (group[p], times)
                if key in moves:
                    moves[key].append(p)
                else:
                    moves[key] = [p]
        # More repeats of a higher prefix sort later: they take the last places.
        for key in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            old, moved = key[0], moves[key]
            stop = top[old]
            new = stop - len(moved)
            if new == old:
                continue  # the whole group moved on together
            top[old], top[new] = new, stop
            head_at[stop], head_at[new] = new, old
            members[new] = moved
            for p in moved:
                group[p] = new
        end = head

    result = [0] * n
    free = group[:]  # next free place, held at each group's head
    placed = bytearray(n)
    fill = dict.fromkeys(set(group), 0)
    # The end of the text is the smallest suffix: start with what it decides.
    s, i = n, -1
    while True:
        s -= 1
        while s >= 0 and not placed[s]:
            head = group[s]
            result[head + fill[head]] = s
            fill[head] += 1
            placed[s] = 1
            s = lower[s]
        i += 1
        if i == n:
            return np.array(result)
        s = result[i]
