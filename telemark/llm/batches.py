"""Arrow batches of a sorted partition, put together so that no key is cut."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def give_back() -> None:
    """Return freed memory to the system; Python workers live on and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidy(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """The same function of a partition, which gives its memory back at the end."""
    def tidied(batches: Batches) -> Batches:
        try:
            yield from run(batches)
        finally:
            give_back()
    return tidied


def whole_keys(batches: Iterator[pa.RecordBatch], key: str, most: int) -> Iterator[pa.Table]:
    """Tables of about ``most`` bytes from batches sorted by a whole-number key.

    A table ends only where the key changes, so rows with one key stay together.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = np.flatnonzero(np.diff(keys)) + 1
        if held and keys[0] != held[-1].column(key)[-1].as_py():
            cuts = np.append(0, cuts)
        each, done = batch.nbytes / batch.num_rows, 0
        for cut in cuts.tolist():
            if size + (cut - done) * each >= most:
                yield pa.Table.from_batches([*held, batch.slice(done, cut - done)])
                held, size, done = [], 0, cut
        held.append(batch.slice(done))
        size += (batch.num_rows - done) * each
    if held:
        yield pa.Table.from_batches(held)
