"""Parity sketches of token sets, in cells that a pigeonhole join can use.

A set's sketch is a row of 64-bit cells. Every token belongs to one cell and is XORed
into it, so tokens that two sets share cancel out of their difference and the number of
unequal cells never exceeds the size of the sets' symmetric difference. Sets that link
at a Jaccard similarity of s have at most (1 - s) / (1 + s) * (|A| + |B|) different
tokens. When a set has more filled cells than that, some filled cell must be equal in
both, and an equi-join on cells finds the pair.

How many cells there are depends on a size band. A set takes part in its own band, and
in the next one if a partner there can still be similar enough.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from ledgerloom.llm.shingles import mix

#: Each size band reaches to this multiple of the band before.
BAND_RATIO = Fraction(3, 2)


def size_bands(largest: int) -> np.ndarray:
    """Upper ends of the size bands up to the one after that of ``largest``."""
    ends = [4]
    while ends[-1] < largest:
        ends.append(int(ends[-1] * BAND_RATIO))
    return np.array([*ends, int(ends[-1] * BAND_RATIO)], dtype=np.int64)


def most_different(size_a, size_b, percent: int):
    """The largest symmetric difference that sets of these sizes may have and still link."""
    return (100 - percent) * (size_a + size_b) // (100 + percent)


def cell_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join keys of every set's filled cells: the set's position, the key, the band's number, and
    how many keys of that band the set shares at least with any set that it links to.

    A set with too few filled cells for the pigeonhole argument also gets keys for its
    empty cells. Two such sets then meet there; any other pair meets in a filled cell.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    ends = size_bands(int(sizes.max(initial=1)))
    band = np.searchsorted(ends, sizes)
    rows, keys, bands, least = [], [], [], []
    for step in (0, 1):
        scheme = band + step
        top = ends[scheme]
        partner = np.minimum(top, 100 * sizes // percent)
        taking = np.flatnonzero((sizes > 0) & (partner > (ends[scheme - 1] if step else 0)))
        if not len(taking):
            continue
        need = most_different(sizes, partner, percent)
        bound = most_different(top, top, percent) + 1
        cells = bound + bound // 4 + 1
        tokens = np.concatenate([sets[i] for i in taking])
        owner = np.repeat(taking, sizes[taking])
        cell = ((tokens >> np.uint64(32)) * cells[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        begins = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (cell[1:] != cell[:-1]))))
        who, which, value = owner[begins], cell[begins], np.bitwise_xor.reduceat(tokens, begins)
        filled = np.bincount(who, minlength=len(sets))
        for i in taking[filled[taking] <= need[taking]]:
            empty = np.setdiff1d(np.arange(cells[i]), which[who == i])
            who = np.concatenate((who, np.full(len(empty), i)))
            which = np.concatenate((which, empty))
            value = np.concatenate((value, np.zeros(len(empty), dtype=np.uint64)))
        place = scheme[who].astype(np.uint64) << np.uint64(40) | which.astype(np.uint64)
        rows.append(who)
        keys.append(mix(value + mix(place + np.uint64(1))))
        bands.append(scheme[who])
        least.append(np.maximum(1, filled - need)[who])
    if not rows:
        none = np.empty(0, dtype=np.int64)
        return none, none.astype(np.uint64), none, none
    return tuple(map(np.concatenate, (rows, keys, bands, least)))
