"""Repeated byte strings, as maximal repeats in enhanced suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.llm.passages import Kind, spans, with_repeats
from telemark.llm.suffix_arrays import suffix_ranks
from telemark.llm.units import blocks, covered, spread

#: Bytes that a repeated string has at least.
LEAST_BYTES = 100
GRAM_BYTES = 24


def _packed(data: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Seven bytes from each position on, and how many of them its text has, as numbers that sort like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]).view(">u8").ravel().astype(np.uint64)
    held = np.minimum(room, 7).astype(np.uint64)
    beyond = np.uint64(64) - np.uint64(8) * held  # bytes of the next text don't count
    return keys >> beyond << beyond | held


def _common(a: np.ndarray, b: np.ndarray, room: np.ndarray, packed: np.ndarray, ranks: dict[int, np.ndarray]) -> np.ndarray:
    """Length of the common prefix of suffix pairs, ``room`` at most."""
    size, length = len(packed), np.zeros(len(a), np.int64)
    for width in sorted(ranks, reverse=True):
        rank = ranks[width]
        x, y = a + length, b + length
        same = (x < size) & (y < size)
        same[same] = rank[x[same]] == rank[y[same]]
        length[same] += width
    for width in (4, 2, 1):
        shift = np.uint64(64 - 8 * width)
        x, y = np.minimum(a + length, size - 1), np.minimum(b + length, size - 1)
        length += np.where(packed[x] >> shift == packed[y] >> shift, width, 0)
    return np.minimum(length, room)


def _intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Nodes of the common-prefix interval tree: length, first and last suffix.

    ``common[k]`` is the common prefix of suffixes k - 1 and k; one scan with a stack.
    """
    stack = [(0, 0)]
    for k in range(1, len(common) + 1):
        now = common[k] if k < len(common) else 0
        first = k - 1
        while stack[-1][0] > now:
            length, first = stack.pop()
            yield length, first, k - 1
        if stack[-1][0] < now:
            stack.append((now, first))


def maximal_repeats(data: np.ndarray, offsets: np.ndarray, least: int = LEAST_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of equal strings of ``least`` bytes or more that can't be extended.

    Strings lie inside the texts that begin at ``offsets``. A group is an interval of the
    common-prefix tree whose suffixes differ in the byte before them (a text's start
    counts as different), so extending all its members on either side would lose
    some. Gives the length and the number of members of each group, and the positions
    of all members, group after group.
    """
    none = (np.zeros(0, np.int64),) * 3
    if len(data) < least:
        return none
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    room = offsets[1:][text] - np.arange(len(data))
    packed = _packed(data, room)
    order, ranks = suffix_ranks(packed, 7, int(room.max()), room)
    order = order[room[order] >= least]
    if len(order) < 2:
        return none
    common = np.zeros(len(order), np.int64)
    common[1:] = _common(order[:-1], order[1:], np.minimum(room[order[:-1]], room[order[1:]]), packed, ranks)
    before = np.where(order == offsets[text[order]], -1 - order, data[order - 1].astype(np.int64))
    joined = common >= least
    differs = np.zeros(len(order), np.int64)
    differs[1:] = joined[1:] & (before[1:] != before[:-1])
    differs = np.cumsum(differs)
    first = np.flatnonzero(~joined)
    last = np.append(first[1:], len(order)) - 1
    keep = differs[last] > differs[first]  # the others have no member of the tree with different bytes before it
    first, last = first[keep], last[keep]
    # Where all neighbours share the same length, the run is one node; the others are scanned.
    edges, padded = np.column_stack([first + 1, last + 1]).ravel(), np.append(common, 0)
    high, low = np.maximum.reduceat(padded, edges)[::2], np.minimum.reduceat(padded, edges)[::2]
    flat = high == low
    nodes = [np.column_stack([high[flat], first[flat], last[flat]])]
    scanned = [(length, a + begin, a + end) for a, b in zip(first[~flat].tolist(), last[~flat].tolist())
               for length, begin, end in _intervals([0, *common[a + 1 : b + 1].tolist()])]
    if scanned:
        tree = np.array(scanned)
        nodes.append(tree[differs[tree[:, 2]] > differs[tree[:, 1]]])
    length, begin, end = np.concatenate(nodes).T
    return length, end - begin + 1, order[spread(begin, end - begin + 1)]


def _repeats_earlier(data: np.ndarray, offsets: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which windows lie in a member of a repeat group that is not its first."""
    length, members, place = maximal_repeats(data, offsets)
    if not len(length):
        return np.zeros(len(data), bool)
    first = np.minimum.reduceat(place, np.cumsum(members) - members)
    later = place != np.repeat(first, members)
    start = place[later]
    return covered(len(data), start, start + np.repeat(length, members)[later] - LEAST_BYTES + 1)


def repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", out_col: str = "repeats") -> DataFrame:
    """Add the byte ranges of each text that repeat an earlier string of 100 bytes or more.

    A range is covered by strings that also start earlier, in a document of smaller id or
    before in the same one. Rows with a null id come first; a null text is empty.
    """
    return with_repeats(docs, Kind(False, LEAST_BYTES, GRAM_BYTES), _repeats_earlier, id_col=id_col, text_col=text_col, out_col=out_col)


def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    owner, start, end = spans(ranges)
    at, out = np.searchsorted(owner, np.arange(len(texts) + 1)), []
    for block in blocks(texts):
        for row in range(block.rows):
            text = block.data[block.offsets[row] : block.offsets[row + 1]].tobytes()
            mine = slice(*at[block.first_row + row : block.first_row + row + 2])
            kept = [text[a:b].decode("utf-8", "ignore") for a, b in zip([0, *end[mine].tolist()], [*start[mine].tolist(), len(text)])]
            out.append("".join(kept) if texts[block.first_row + row].is_valid else None)
    return pa.array(out, pa.string())


def without_ranges(text: Column | str, ranges: Column | str) -> Column:
    """A text without ranges of bytes; a character that a range cuts goes with it. Null stays null."""
    return F.arrow_udf(_cut, "string")(text, ranges)
