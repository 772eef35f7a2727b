"""Suffix arrays and common prefixes of byte texts in numpy."""

from __future__ import annotations

import numpy as np

PLACE_BITS = 21
LONGEST = (1 << PLACE_BITS) - 1


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the text."""
    n = len(text)
    padded = np.zeros(n + 16, np.uint8)
    padded[:n] = text
    words = np.empty((n + 7) // 8 * 8, np.uint64)
    for shift in range(8):
        words[shift::8] = padded[shift:shift + len(words)].view(">u8")
    return words[:n]


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order, given :func:`words_at` of a text of up to ``LONGEST`` bytes.

    Larsson and Sadakane's refinement: suffixes are first sorted by five bytes.  Then only groups that
    are still equal are sorted again, by the group of the suffix that follows the bytes compared
    so far, so that each step compares twice as many.  Sort keys hold the suffix itself in their last bits,
    because numpy sorts plain numbers many times faster than it orders indices.
    """
    n = len(words)
    if n > LONGEST:
        raise ValueError(f"suffix_array takes up to {LONGEST} bytes, not {n}")
    bits, low = np.uint64(PLACE_BITS), np.uint64(LONGEST)
    keys = np.sort(words >> np.uint64(24) << bits | np.arange(n, dtype=np.uint64))
    order = (keys & low).astype(np.int64)
    first = np.ones(n + 1, bool)
    first[1:n] = keys[1:] >> bits != keys[:-1] >> bits
    # Groups are numbered by their first place, from 1; a suffix that starts behind the text sorts first, as group 0.
    group = np.zeros(n + 1, np.uint64)
    group[order] = np.maximum.accumulate(np.where(first[:n], np.arange(1, n + 1), 0)).astype(np.uint64)
    compared = 5
    places = np.flatnonzero(~(first[:n] & first[1:]))
    while len(places):
        suffixes = order[places]
        keys = group[suffixes] << bits | group[np.minimum(suffixes + compared, n)]
        keys = np.sort(keys << bits | suffixes.astype(np.uint64))
        order[places] = suffixes = (keys & low).astype(np.int64)
        first = np.ones(len(keys) + 1, bool)
        first[1:-1] = keys[1:] >> bits != keys[:-1] >> bits
        group[suffixes] = np.maximum.accumulate(np.where(first[:-1], places + 1, 0)).astype(np.uint64)
        places = places[~(first[:-1] & first[1:])]
        compared *= 2
    return order


def common_prefixes(text: np.ndarray, words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in ``order``, how many bytes it shares with the one before it (0 for the first).

    Kasai's observation: a suffix shares at least one byte less with its neighbour than the suffix
    one position earlier does with its own.  It is exactly one less if the bytes before the pair are equal, so only the other
    pairs are compared.
    """
    n = len(order)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    compare = np.ones(n, bool)
    compare[1:] = (before[1:] <= 0) | (text[:-1] != text[before[1:] - 1])
    at = np.flatnonzero(compare)
    shared = np.zeros(n, np.int64)
    active = at[before[at] >= 0]
    while len(active):
        one, other = active + shared[active], before[active] + shared[active]
        inside = np.maximum(one, other) < n
        active, one, other = active[inside], one[inside], other[inside]
        differ = words[one] ^ words[other]
        equal = differ == 0
        shared[active] += np.where(equal, 8, sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8)))
        active = active[equal]
    source = np.maximum.accumulate(np.where(compare, np.arange(n), 0))
    return (shared[source] - (np.arange(n) - source))[order]
