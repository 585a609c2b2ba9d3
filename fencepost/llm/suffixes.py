"""Suffix arrays and common prefixes of one shard, in whole-array steps.

``suffix_array`` is induced sorting.  Suffixes are classified as smaller (S) or
larger (L) than the next one.  The leftmost S ones cut the text into substrings,
which are sorted by inducing, named, and ordered recursively where names
repeat.  From their order the order of all suffixes is induced in linear time,
one bucket of equal first symbols after another; within a bucket, whole arrays
move at once.
"""

from __future__ import annotations

import numpy as np


def ranked_by_doubling(names: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a text over any alphabet; a shorter suffix comes first."""
    n = len(names)
    rank = np.unique(names, return_inverse=True)[1].astype(np.int64) + 1
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:]
        key = rank << 32 | after
        order = np.argsort(key)
        key = key[order]
        new = np.ones(n, np.int64)
        new[1:] += np.cumsum(key[1:] != key[:-1])
        rank[order] = new
        if n == 0 or new[-1] == n or step >= n:
            return order
        step *= 2


def _dealt(found: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``found`` in stable order of symbol, with each one's place within its symbol, and the counts."""
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=256)
    within = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    return found[order], within, counts


def _induced(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost S ones in (bucket) order."""
    n = len(text)
    sizes = np.bincount(text, minlength=256)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    large = np.bincount(text[~small], minlength=256)
    out = np.full(n, -1, np.int64)
    head = starts[:-1].copy()
    given = np.split(leftmost, np.cumsum(np.bincount(text[leftmost], minlength=256))[:-1])
    out[head[text[n - 1]]] = n - 1
    head[text[n - 1]] += 1

    def place_large(from_: np.ndarray) -> None:
        before = from_[from_ > 0] - 1
        before = before[~small[before]]
        if len(before):
            symbols = text[before]
            found, within, counts = _dealt(before, symbols)
            out[np.repeat(head, counts) + within] = found
            head[:] += counts

    for c in np.flatnonzero(sizes):
        done = starts[c]
        while done < head[c]:
            upto = head[c]
            place_large(out[done:upto])
            done = upto
        place_large(given[c])

    tail = starts[1:].copy()

    def place_small(from_: np.ndarray) -> None:
        before = from_[from_ > 0] - 1
        before = before[small[before]]
        if len(before):
            symbols = text[before]
            found, within, counts = _dealt(before, symbols)
            out[np.repeat(tail, counts) - 1 - within] = found
            tail[:] -= counts

    for c in np.flatnonzero(sizes)[::-1]:
        done = starts[c + 1]
        while done > tail[c]:
            upto = tail[c]
            place_small(out[upto:done][::-1])
            done = upto
        place_small(out[starts[c] : starts[c] + large[c]][::-1])
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (bytes) in order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    small = np.repeat(rises, np.diff(ends, prepend=-1))
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        marked = np.zeros(n, bool)
        marked[leftmost] = True
        order = _induced(text, small, leftmost[np.argsort(text[leftmost], kind="stable")])
        order = order[marked[order]]
        number = np.zeros(n, np.int64)
        number[leftmost] = np.arange(len(leftmost))
        stops = np.append(leftmost[1:], n)
        length = (stops - leftmost)[number[order]]
        a, b = order[:-1], order[1:]
        differ = length[1:] != length[:-1]
        open_, k = np.flatnonzero(~differ), 0
        while len(open_):
            x, y = a[open_] + k, b[open_] + k
            ended = (y >= n) | (x >= n)
            unequal = ended | (text[np.minimum(x, n - 1)] != text[np.minimum(y, n - 1)])
            differ[open_[unequal]] = True
            open_ = open_[~unequal & (k < length[1:][open_])]
            k += 1
        names = np.concatenate([[0], np.cumsum(differ)])
        if names[-1] + 1 < len(names):
            reduced = np.zeros(len(names), np.int64)
            reduced[number[order]] = names
            order = leftmost[ranked_by_doubling(reduced)]
        leftmost = order[np.argsort(text[order], kind="stable")]
    return _induced(text, small, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, by position in the text, the length it shares with the one before it in order.

    Only where the preceding symbols differ is the text compared; elsewhere
    the value is one less than the value of the position before.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    at = np.arange(n)
    apart = (at == 0) | (before <= 0)
    apart[~apart] = text[at[~apart] - 1] != text[before[~apart] - 1]
    found = np.flatnonzero(apart)
    shared = np.zeros(len(found), np.int64)
    open_ = np.flatnonzero(before[found] >= 0)
    eight = np.lib.stride_tricks.sliding_window_view(np.concatenate([text, np.zeros(8, text.dtype)]), 8)
    while len(open_):
        i, j = found[open_] + shared[open_], before[found[open_]] + shared[open_]
        room = n - np.maximum(i, j)
        equal = eight[np.minimum(i, n)] == eight[np.minimum(j, n)]
        run = np.minimum(np.where(equal.all(axis=1), 8, equal.argmin(axis=1)), np.maximum(room, 0))
        shared[open_] += run
        open_ = open_[(run == 8)]
    value = np.zeros(n, np.int64)
    value[found] = shared + found
    return np.maximum.accumulate(value) - at
