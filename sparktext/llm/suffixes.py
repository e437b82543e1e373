"""Suffix sorting in two stages, on NumPy arrays."""

from __future__ import annotations

import numpy as np


def packed_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(7, np.uint8)])
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i:i + len(text)]
    return words


def _sort_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by their first ``depth`` bytes or more, eight at a time; only ties are sorted on."""
    def word(positions: np.ndarray, offset: int) -> np.ndarray:
        inside = positions + offset < len(words)
        return np.where(inside, words[np.minimum(positions + offset, len(words) - 1)], np.uint64(0))

    keys = words[at]
    order = np.argsort(keys, kind="stable")
    at, keys = at[order], keys[order]
    group = np.cumsum(np.r_[False, keys[1:] != keys[:-1]]) if len(at) else at
    for offset in range(8, depth, 8):
        sizes = np.bincount(group) if len(group) else group
        tied = np.flatnonzero(sizes[group] > 1)
        if not len(tied):
            break
        keys = word(at[tied], offset)
        order = np.lexsort((keys, group[tied]))
        at[tied], keys, own = at[tied][order], keys[order], group[tied]
        # Group numbers need only differ and rise: each new group starts at its first place.
        fresh = np.r_[True, (keys[1:] != keys[:-1]) | (own[1:] != own[:-1])]
        new_group = np.arange(len(group))
        new_group[tied] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        group = new_group
    return at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text``, ordered by at least the first ``depth`` bytes of their suffixes.

    Only suffixes smaller than their successors are sorted directly. A scan of
    the buckets by first byte places the others: each lies in its bucket in the
    order of its successor, which the scan has passed by then."""
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    step = np.sign(np.diff(text.astype(np.int16), append=np.int16(-1)))
    change = np.where(step != 0, np.arange(n), n)
    following = np.minimum.accumulate(change[::-1])[::-1]  # the next place where the byte changes
    smaller = step[following] > 0
    direct = _sort_directly(np.flatnonzero(smaller), packed_words(text), depth)
    counts = np.bincount(text[direct], minlength=256)
    ends = np.cumsum(counts)
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    result = []
    for byte in np.flatnonzero(np.bincount(text, minlength=256)).tolist():
        bucket = []
        layer = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        while len(layer):  # runs of one byte: a suffix places its predecessor in its own bucket
            bucket.append(layer)
            before = layer[layer > 0] - 1
            layer = before[text[before] == byte]
        bucket.append(direct[ends[byte] - counts[byte]:ends[byte]])
        placed = np.concatenate(bucket)
        result.append(placed)
        before = placed[placed > 0] - 1
        before = before[text[before] > byte]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        first = text[before]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[text[part[0]]].append(part)
    return np.concatenate(result)


def equal_prefixes(order: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` has the first ``length`` bytes (8 or more) in common with the one before it."""
    same = np.r_[False, np.ones(max(0, len(order) - 1), bool)]
    for offset in [*range(0, length - 8, 8), length - 8]:
        own = words[order + offset]
        same[1:] &= own[1:] == own[:-1]
    return same
