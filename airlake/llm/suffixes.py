"""Suffix sorting in linear time by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order.

    First, groups of suffixes are handled from the greatest to the least. Each suffix of a group
    lengthens the prefix of the nearest earlier suffix in a lesser group, which by that moves to a
    new, greater group. In the end a group holds the suffixes of one longest Lyndon prefix. What
    follows that prefix is a lesser suffix, so one ascending pass then puts every group in order;
    nothing is renamed or sorted again.
    """
    n = len(text)
    rank = {symbol: i for i, symbol in enumerate(sorted(set(text)))}
    group = [rank[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in rank]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above = list(range(-1, len(rank) - 1)), list(range(1, len(rank) + 1))
    if rank:
        above[-1] = -1
    smaller = [-1] * n  # nearest earlier suffix of a lesser group
    follows = list(range(1, n + 1))  # where the known Lyndon prefix ends
    finished = bytearray(n)
    ordered: list[list[int]] = []

    current = len(rank) - 1
    while current >= 0:
        own = sorted(i for i in members[current] if group[i] == current)
        if own:
            ordered.append(own)
            added: dict[int, int] = {}
            for i in own:
                j = i - 1
                while j >= 0 and finished[j]:
                    j = smaller[j]
                smaller[i] = j
                finished[i] = 1
                if j >= 0:
                    added[j] = added.get(j, 0) + 1
                    follows[j] = follows[i]
            # More copies of this group's prefix behind an equal start make a greater suffix.
            moved: dict[tuple[int, int], list[int]] = {}
            for j, copies in added.items():
                moved.setdefault((group[j], copies), []).append(j)
            under, last = -1, -1
            for old, copies in sorted(moved):
                under, last = (old, old) if old != last else (under, last)
                new, over = len(members), above[under]
                members.append(moved[old, copies])
                below.append(under)
                above.append(over)
                above[under] = new
                if over >= 0:
                    below[over] = new
                under = new
                for j in members[new]:
                    group[j] = new
        current = below[current]

    free, position = [0] * len(members), 0
    for own in reversed(ordered):
        free[group[own[0]]] = position
        position += len(own)
    waiting: list[list[int] | None] = [None] * (n + 1)
    for j, end in enumerate(follows):
        if waiting[end] is None:
            waiting[end] = [j]
        else:
            waiting[end].append(j)
    result = [0] * n
    for at in range(-1, n):
        for j in waiting[result[at] if at >= 0 else n] or ():
            result[free[group[j]]] = j
            free[group[j]] += 1
    return result


def repeated_starts(
    middles: list[int], before: list[Sequence[int]], after: list[Sequence[int]], width: int, alphabet: int
) -> np.ndarray:
    """For strings around middles, a bit for each start whose window another place has too.

    A middle is one symbol, all others are below ``alphabet``. A window is ``width`` symbols that
    include the middle. In suffix order, equal windows are neighbours.
    """
    places = {middle: alphabet + i for i, middle in enumerate(dict.fromkeys(middles))}
    symbols: list[int] = []
    firsts, counts = [], []
    end_mark = alphabet + len(places)
    for i, (middle, left, right) in enumerate(zip(middles, before, after, strict=True)):
        firsts.append(len(symbols))
        counts.append(len(left) + len(right) + 2 - width)
        symbols.extend(left)
        symbols.append(places[middle])
        symbols.extend(right)
        symbols.append(end_mark + i)
    order = np.array(suffix_array(symbols), np.int64)
    padded = np.array(symbols + [-1] * width, np.int32)
    same = np.ones(max(0, len(order) - 1), bool)
    for i in range(width):
        live = np.flatnonzero(same)
        same[live] = padded[order[live] + i] == padded[order[live + 1] + i]
    repeated = np.zeros(len(symbols) + 1, bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    masks = [
        sum(1 << i for i in np.flatnonzero(repeated[first : first + n]).tolist())
        for first, n in zip(firsts, counts, strict=True)
    ]
    return np.array(masks, np.uint64).view(np.int64)
