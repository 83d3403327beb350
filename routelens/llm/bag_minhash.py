"""BagMinHash signatures: minwise hashing of multisets.

Every element owns a Poisson process of marks over time for each unit of its
weight, drawn from hashes of the element alone.  Each mark falls into one of the
signature's places, and a place keeps its first mark.  Two bags agree in a place
with the chance of their weighted Jaccard similarity, the size of the overlap
over that of the union, both with multiplicity.

Units are not drawn one by one.  They form intervals 0-1, 1-2, 2-4, 4-8, ... with
one process each, and a mark in the last, partly used interval counts if the unit it
names is used.  Marks are drawn up to a time by which most places are filled;
only bags with an empty place go on to a later one.
"""

from __future__ import annotations

import numpy as np

from .words import mix

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 53 bits."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1) / 2**53


def signatures(bags: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_bags: int, places: int) -> np.ndarray:
    """One row of `places` hashes per bag.

    `bags` numbers the bag of each element, `elements` are its 64-bit hashes and
    `weights` how often it occurs there, 1 or more.  Bags without elements get zeros.
    """
    total = np.bincount(bags, weights, n_bags)
    # an interval for the first unit, and one for each doubling of the weight behind it
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    which = np.repeat(np.arange(len(bags)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    first = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    length = np.maximum(first, 1)
    bag, weight = bags[which], weights[which]
    state = mix(elements[which] + level.astype(np.uint64) * _GOLDEN)
    time = -np.log(_uniform(mix(state))) / length

    earliest = np.full(n_bags * places, np.inf)
    marks = np.zeros(n_bags * places, np.uint64)
    until = places * (np.log(places) + 3) / np.maximum(total, 1)
    waiting = total > 0
    while waiting.any():
        active = np.flatnonzero(waiting[bag] & (time <= until[bag]))
        while len(active):
            mark = mix(state[active] ^ _GOLDEN)
            unit = first[active] + (mark >> np.uint64(32)).astype(np.int64) % length[active]
            used = unit < weight[active]
            place = bag[active] * places + (mark & np.uint64(0xFFFFFFFF)).astype(np.int64) % places
            place, at, mark = place[used], time[active][used], mark[used]
            before = earliest[place]
            np.minimum.at(earliest, place, at)
            won = (at == earliest[place]) & (at < before)
            marks[place[won]] = mark[won]
            state[active] = mix(state[active] + _GOLDEN)
            time[active] -= np.log(_uniform(mix(state[active]))) / length[active]
            active = active[time[active] <= until[bag[active]]]
        waiting = waiting & np.isinf(earliest).reshape(n_bags, places).any(axis=1)
        until = np.where(waiting, 2 * until, until)
    return marks.reshape(n_bags, places)
