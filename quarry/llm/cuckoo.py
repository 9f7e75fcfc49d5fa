"""Cuckoo filters over 64-bit keys, as NumPy arrays.

A key leaves a 16-bit fingerprint in one of two buckets, so it can be deleted
again. A lookup never misses a stored key; other keys pass by mistake about
once in 8,000 lookups.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Share of the slots that a new filter fills.
LOAD = 0.8


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _places(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint (never 0) and both buckets of each key."""
    mixed = _mix(keys.astype(np.int64).view(np.uint64))
    marks = (mixed >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    first = (mixed & np.uint64(len(table) - 1)).astype(np.int64)
    return marks, first, _other(table, first, marks)


def _other(table: np.ndarray, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return bucket ^ (_mix(marks.astype(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64)


def empty(n_keys: int) -> np.ndarray:
    """A filter with room for ``n_keys``; its buckets are a power of two."""
    return np.zeros((1 << max(1, int(np.ceil(np.log2(max(1, n_keys) / LOAD / SLOTS)))), SLOTS), np.uint16)


def insert(table: np.ndarray, keys: np.ndarray) -> bool:
    """Add distinct keys in place; False when the filter is too full to take them all.

    All waiting fingerprints try one bucket at a time. Where a bucket is full,
    one of them takes the place of a stored one, which then waits for its other
    bucket.
    """
    marks, bucket, second = _places(table, keys)
    random = np.random.default_rng(0)
    for turn in range(500):
        order = np.argsort(bucket, kind="stable")
        marks, bucket, second = marks[order], bucket[order], second[order]
        place = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
        free = SLOTS - (table[bucket] != 0).sum(axis=1)
        fits = place < free
        # The n-th newcomer takes the n-th free slot of its bucket.
        slot = np.argsort(table[bucket[fits]] != 0, axis=1, kind="stable")[np.arange(fits.sum()), place[fits]]
        table[bucket[fits], slot] = marks[fits]
        marks, bucket, second, place = marks[~fits], bucket[~fits], second[~fits], place[~fits]
        if not len(marks):
            return True
        if turn == 0:
            bucket, second = second, bucket
            continue
        head = np.append(True, bucket[1:] != bucket[:-1])
        out = random.integers(0, SLOTS, head.sum())
        at = bucket[head]
        pushed = table[at, out]
        table[at, out] = marks[head]
        marks[head], bucket[head] = pushed, _other(table, at, pushed)
    return False


def contains(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be stored."""
    marks, first, second = _places(table, keys)
    return ((table[first] == marks[:, None]) | (table[second] == marks[:, None])).any(axis=1)


def delete(table: np.ndarray, keys: np.ndarray) -> None:
    """Remove stored keys in place. Deleting a key that was never stored may lose another one."""
    for mark, first, second in zip(*_places(table, keys)):
        bucket = first if mark in table[first] else second
        table[bucket, int(np.argmax(table[bucket] == mark))] = 0
