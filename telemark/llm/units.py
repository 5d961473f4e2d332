"""Words, bytes and rolling fingerprints of whole Arrow text columns, in NumPy.

Texts are looked at as UTF-8 bytes. A block holds whole texts one after another,
so each step below is a few array operations over millions of bytes, whatever the
number of texts. Fingerprints have 64 bits and do not depend on where a text lies.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are looked at together; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but the six ASCII white-space characters.
NOT_SPACE = ~_byte_set((0x09, 0x0D), (0x20, 0x20))
#: ASCII letters and digits, and all characters beyond ASCII.
LETTERS = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@functools.cache
def _byte_codes(fold: bool) -> np.ndarray:
    """A random odd number for each byte; A to Z take those of a to z when folded."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up, down = np.full(size, _ODD), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread fingerprints evenly, so that their order and their low bits look random."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@dataclass
class Block:
    """Consecutive texts: their bytes, and where each begins (one more at the end)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text or binary column into blocks of whole texts; null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """The words of a block: byte range, text and fingerprint of each; where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    offsets: np.ndarray


def words(block: Block, inside: np.ndarray, fold: bool = False) -> Words:
    """Runs of the bytes that ``inside`` marks; words never cross texts."""
    mask = inside[block.data]
    begin, finish = mask.copy(), mask.copy()
    begin[1:] &= ~mask[:-1]
    finish[:-1] &= ~mask[1:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(mask))]
    begin[edges] = mask[edges]
    finish[edges - 1] = mask[edges - 1]
    start, end = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    up, down = _powers(1 << max(19, int(len(mask)).bit_length()))
    total = np.zeros(len(mask) + 1, np.uint64)
    np.cumsum(_byte_codes(fold)[block.data] * up[: len(mask)], out=total[1:])
    code = mix((total[end] - total[start]) * down[start])
    return Words(start, end, code, np.searchsorted(start, block.offsets))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """Each byte as a unit with a fingerprint."""
    return _byte_codes(False)[data]


def grams(code: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of ``size`` units from each position on (none for the last ``size - 1``)."""
    if len(code) < size:
        return np.zeros(0, np.uint64)
    out, have, done, base = None, code, 1, np.array([_ODD])
    used, left = 0, size
    while left:
        if left & 1:
            part = have[used : used + len(code) - size + 1]
            out = part.copy() if out is None else out * base + part
            used += done
        left >>= 1
        if left:
            have = have[:-done] * base + have[done:]
            done, base = done * 2, base * base
    return mix(out)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after another."""
    counts = np.asarray(counts, np.int64)
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(np.asarray(starts, np.int64) - before, counts)


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the ranges."""
    edge = np.bincount(start, minlength=size + 1)[: size + 1] - np.bincount(end, minlength=size + 1)[: size + 1]
    return np.cumsum(edge)[:size] > 0
