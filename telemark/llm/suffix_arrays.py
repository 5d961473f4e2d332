"""Suffix order of gathered passages, up to a bounded depth, in NumPy."""

from __future__ import annotations

import numpy as np


def dense(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and their ranks from 1 on; equal keys share one."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - bits):
        order = np.argsort(keys)
    else:  # plain numbers sort much faster than positions by key
        order = np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & ((1 << bits) - 1)
    ranked = keys[order]
    new = np.ones(len(keys), np.int64)
    new[1:] = ranked[1:] != ranked[:-1]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(new)
    return order, rank


def suffix_ranks(keys: np.ndarray, width: int, depth: int, room: np.ndarray | None = None) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Sort suffixes by their first ``depth`` units or more, by prefix doubling.

    ``keys`` order the first ``width`` units from each position on. Gives the suffix
    array, and for each width the ranks of all prefixes of that width. With ``room``, the
    units up to the end of each position's text, suffixes end there, before all others.
    """
    order, rank = dense(keys)
    ranks = {width: rank}
    while width < depth:
        further = np.zeros(len(rank), np.int64)
        further[:-width] = rank[width:]
        if room is not None:
            further[room <= width] = 0
        order, rank = dense(rank * (int(rank.max(initial=0)) + 1) + further)
        width *= 2
        ranks[width] = rank
    return order, ranks
