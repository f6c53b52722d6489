"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are larger (L) or smaller (S) than their right neighbour. The leftmost S suffix
of each run is sorted first, as a shorter string over names of the substrings between
such positions; all others follow from their right neighbour's place. One symbol's bucket
at a time is a single array step, since what it induces lands in later buckets or, for
runs of one symbol, in waves of the same bucket.
"""

from __future__ import annotations

import numpy as np

_WIDE = 2048
#: Strings that are sorted plainly, mostly at the end of the recursion.
_SHORT = 2048


def _types(t: np.ndarray) -> np.ndarray:
    """True for S suffixes. A run of equal symbols takes the type of its end."""
    n = len(t)
    change = np.flatnonzero(t[1:] != t[:-1])
    rises = np.append(t[change] < t[change + 1], False)
    return np.repeat(rises, np.diff(np.concatenate(([-1], change, [n - 1]))))


def _place(array: np.ndarray, at: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray, step: int) -> None:
    """Append suffixes, in order, to their symbols' buckets and move the bucket ends."""
    order = np.argsort(symbols, kind="stable")
    symbols = symbols[order]
    count = np.bincount(symbols, minlength=len(at))
    rank = np.arange(len(symbols)) - (np.cumsum(count) - count)[symbols]
    array[at[symbols] + step * rank] = suffixes[order]
    at += step * count


def _induce(t: np.ndarray, small: np.ndarray, lms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The order of all suffixes, given the LMS suffixes in order (or, to sort only the
    substrings between them, in any order)."""
    n, used = len(t), np.flatnonzero(np.diff(bounds))
    array = np.full(n, -1, np.int32)
    head, first = bounds[:-1].copy(), np.searchsorted(t[lms], np.arange(len(bounds)))
    array[head[t[n - 1]]] = n - 1
    head[t[n - 1]] += 1
    for c in used:
        start = bounds[c]
        while start < head[c]:
            wave = array[start:head[c]] - 1
            start = head[c]
            wave = wave[wave >= 0]
            wave = wave[t[wave] == c]
            array[start:start + len(wave)] = wave
            head[c] += len(wave)
        seen = np.concatenate((array[bounds[c]:head[c]], lms[first[c]:first[c + 1]])) - 1
        seen = seen[seen >= 0]
        symbols = t[seen]
        later = symbols > c
        _place(array, head, symbols[later], seen[later], 1)
    tail = bounds[1:] - 1
    for c in used[::-1]:
        start = bounds[c + 1] - 1
        while start > tail[c]:
            wave = array[tail[c] + 1:start + 1][::-1] - 1
            start = tail[c]
            wave = wave[wave >= 0]
            wave = wave[t[wave] == c]
            array[start - len(wave) + 1:start + 1] = wave[::-1]
            tail[c] -= len(wave)
        seen = array[bounds[c]:bounds[c + 1]][::-1] - 1
        seen = seen[seen >= 0]
        symbols = t[seen]
        earlier = (symbols < c) & small[seen]
        _place(array, tail, symbols[earlier], seen[earlier], -1)
    return array


def _names(t: np.ndarray, lms: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Rank of each LMS substring, in text order; equal substrings share a rank."""
    length = np.empty(len(t), np.int32)
    length[lms] = np.diff(lms, append=len(t) - 1) + 1
    left, right = ordered[:-1], ordered[1:]
    differs = length[left] != length[right]
    differs |= (left == lms[-1]) | (right == lms[-1])
    open_, offset = np.flatnonzero(~differs), 0
    while len(open_):
        unequal = t[left[open_] + offset] != t[right[open_] + offset]
        differs[open_[unequal]] = True
        offset += 1
        open_ = open_[~unequal]
        open_ = open_[length[left[open_]] > offset]
    rank = np.empty(len(t), np.int64)
    rank[ordered] = np.concatenate(([0], np.cumsum(differs)))
    return rank[lms]


def suffix_array(t: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``t`` (small non-negative integers) in order; a
    suffix that another one continues comes first."""
    n = len(t)
    if n <= _SHORT:
        width = t.dtype.itemsize
        plain = t.astype(t.dtype.newbyteorder(">")).tobytes()
        return np.array(sorted(range(n), key=lambda i: plain[i * width:]), np.int32)
    small = _types(t)
    lms = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    bounds = np.concatenate(([0], np.cumsum(np.bincount(t))))
    by_symbol = lms[np.argsort(t[lms], kind="stable")]
    array = _induce(t, small, by_symbol, bounds)
    if len(lms) < 2:
        return array
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    names = _names(t, lms, array[is_lms[array]])
    top = int(names.max()) + 1
    if top == len(lms):
        order = np.empty(len(lms), np.int64)
        order[names] = np.arange(len(lms))
    elif top <= _WIDE:
        order = suffix_array(names.astype(np.uint16))
    else:  # two symbols for each name keep the buckets few; a name's suffix starts at an even place
        base = int(np.ceil(np.sqrt(top)))
        pairs = np.column_stack((names // base, names % base)).astype(np.uint16 if base < 65536 else np.int64).ravel()
        order = suffix_array(pairs)
        order = order[order % 2 == 0] // 2
    return _induce(t, small, lms[order], bounds)


def repeats_previous(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Permuted common prefixes, as a test: true at position i if the suffix there shares
    its first ``length`` bytes with the one before it in ``order``. Every position in
    ``order`` has that many bytes."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray((len(data),), np.uint64, padded, 0, (1,)).copy()
    previous = np.full(len(data), -1, np.int32)
    previous[order[1:]] = order[:-1]
    at = np.flatnonzero(previous >= 0)
    for offset in [*range(0, length - 8, 8), length - 8]:
        at = at[words[at + offset] == words[previous[at] + offset]]
    out = np.zeros(len(data), bool)
    out[at] = True
    return out
