"""Suffix sorting by grouping in linear time (Baier, 2016), and the repeats that sorted suffixes show.

Suffixes that begin with the same longest Lyndon word form a group. Groups are completed from the
greatest down: each suffix of a finished group extends the nearest smaller suffix before it. Then the
order inside all groups follows in one ascending pass, without renaming or recursion.
"""

from __future__ import annotations

import numpy as np

#: Bytes that count as one symbol when strings are sorted.
BLOCK = 128


def suffix_order(symbols: np.ndarray) -> list[int]:
    """Starts of all suffixes in ascending order; the last symbol must be smaller than all others.

    A group is named by the first place that its suffixes take in the result.
    """
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    begins = np.flatnonzero(np.diff(symbols[by_symbol], prepend=-1))
    sizes = np.diff(begins, append=n)
    first = np.empty(n, np.int64)
    first[by_symbol] = np.repeat(begins, sizes)
    at_begin = np.zeros(n, np.int64)
    at_begin[begins] = sizes
    group, size, listed, listed_size = first.tolist(), at_begin.tolist(), by_symbol.tolist(), at_begin.tolist()
    renewed: dict[int, list[int]] = {}

    smaller = [-1] * n
    for name in range(n - 1, -1, -1):
        if not size[name]:
            continue
        extended: dict[int, int] = {}
        for i in renewed.pop(name, None) or listed[name:name + listed_size[name]]:
            if group[i] != name:
                continue
            j = i - 1
            while j >= 0 and group[j] >= name:
                j = smaller[j]
            smaller[i] = j
            if j >= 0 and size[group[j]] > 1:
                extended[j] = extended.get(j, 0) + 1
        if not extended:
            continue
        split: dict[tuple[int, int], list[int]] = {}
        for j, times in extended.items():
            split.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(split, reverse=True):
            moved = split[times, old]
            size[old] -= len(moved)
            new = old + size[old]
            size[new], renewed[new] = len(moved), moved
            for j in moved:
                group[j] = new

    order, free, placed = [0] * n, list(range(n)), [False] * n
    order[0], placed[n - 1] = n - 1, True
    for k in range(n):
        j = order[k] - 1
        while j >= 0 and not placed[j]:
            name = group[j]
            order[free[name]] = j
            free[name] += 1
            placed[j] = True
            j = smaller[j]
    return order


def sort_strings(strings: list[bytes], block: int = BLOCK) -> np.ndarray:
    """Places of the strings in ascending order, from the suffixes of all of them, block by block."""
    blocks = [[s[k:k + block] for k in range(0, len(s), block)] for s in strings]
    rank = {b: k for k, b in enumerate(sorted({b for own in blocks for b in own}), start=2)}
    symbols = [x for own in blocks for x in (*map(rank.__getitem__, own), 1)]
    starts = np.cumsum([0] + [len(own) + 1 for own in blocks[:-1]])
    owner = np.full(len(symbols) + 1, -1)
    owner[starts] = np.arange(len(strings))
    found = owner[suffix_order(np.array([*symbols, 0]))]
    return found[found >= 0]


def _common(strings: list[bytes], order: np.ndarray, reach: int) -> np.ndarray:
    """Bytes, up to ``reach``, that each string shares at its start with the one before it in order."""
    width = reach + 1
    table = np.frombuffer(b"".join([strings[k][:reach].ljust(width, b"\0") for k in order.tolist()]), np.uint8).reshape(-1, width)
    lengths = np.minimum(np.array([len(strings[k]) for k in order.tolist()]), reach)
    differs = table[1:] != table[:-1]
    differs[:, -1] = True
    return np.concatenate(([0], np.minimum(differs.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))))


def repeated_windows(pieces: list[bytes], anchors: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and place of each window of ``window`` bytes that also occurs in another piece.

    Equal windows must hold their piece's anchor at the same place. The text from the anchor on and
    the text before it, read backwards, are sorted; strings that share a prefix are neighbours then,
    so a window is repeated if two pieces share both its parts.
    """
    right = [p[a:] for p, a in zip(pieces, anchors.tolist())]
    left = [p[:a][::-1] for p, a in zip(pieces, anchors.tolist())]
    order = sort_strings(right + left)
    ahead, back = order[order < len(pieces)], order[order >= len(pieces)] - len(pieces)
    common_ahead, common_back = _common(right, ahead, window), _common(left, back, window)
    after = np.array([len(s) for s in right])
    same_ahead, same_back = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
    rows, places = [], []
    for before in range(min(window, int(anchors.max(initial=0)) + 1)):
        same_ahead[ahead] = np.cumsum(common_ahead < window - before)
        same_back[back] = np.cumsum(common_back < before)
        whole = np.flatnonzero((anchors >= before) & (after >= window - before))
        both = same_ahead[whole] * (len(pieces) + 1) + same_back[whole]
        by_parts = np.argsort(both)
        equal = np.diff(both[by_parts]) == 0
        found = whole[by_parts[np.concatenate((equal, [False])) | np.concatenate(([False], equal))]] if len(whole) else whole
        rows.append(found)
        places.append(anchors[found] - before)
    return np.concatenate(rows), np.concatenate(places)
