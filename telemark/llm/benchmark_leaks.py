"""Benchmark passages inside documents, found in suffix arrays of the documents' words."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm.units import LETTERS, Words, blocks, covered, spread, words

#: Words that a passage must share with a document; shorter items must occur whole.
WINDOW = 10
#: Item text sent to all executors at once; more items take further passes over the documents.
ITEM_BYTES = 16 << 20

HITS = "array<struct<start: bigint, length: bigint, item: string>>"
MATCHES = f"struct<n_words: bigint, n_hit: bigint, hits: {HITS}>"


class Items:
    """All item suffixes that start a window, as fixed-width keys of word numbers.

    Words get numbers from 1 on; 0 stands for any word that no item has.
    """

    def __init__(self, ids: list[str | None], texts: list[str], window: int) -> None:
        self.ids = pa.array(ids, pa.string())
        found = [(block.first_row, words(block, LETTERS, fold=True)) for block in blocks(pa.array(texts, pa.string()))]
        codes = np.concatenate([w.code for _, w in found] or [np.zeros(0, np.uint64)])
        sizes = np.concatenate([np.diff(w.offsets) for _, w in found] or [np.zeros(0, np.int64)])
        self.window = window
        self.vocabulary, number = np.unique(codes, return_inverse=True)
        self.kind = np.dtype(">u2") if len(self.vocabulary) < 1 << 16 else np.dtype(">u4")
        begin = np.cumsum(sizes) - sizes
        suffixes = np.where(sizes >= window, sizes - window + 1, np.minimum(sizes, 1))
        start = spread(begin, suffixes)
        self.item = np.repeat(np.arange(len(sizes)), suffixes)
        self.place = start - begin[self.item]
        self.length = np.minimum(sizes, window)[self.item]
        self.keys = suffix_keys(number + 1, start, self.length, window, self.kind)
        self.shortest = int(self.length.min()) if len(start) else 0


def suffix_keys(numbers: np.ndarray, start: np.ndarray, length: np.ndarray | int, window: int, kind: np.dtype) -> np.ndarray:
    """The first words from each start on, as byte strings that sort like the word numbers."""
    padded = np.concatenate([numbers, np.zeros(window, numbers.dtype)]).astype(kind)
    rows = np.lib.stride_tricks.sliding_window_view(padded, window)[start]
    rows = np.where(np.arange(window) < np.reshape(length, (-1, 1)), rows, 0).astype(kind) if len(start) else rows
    return np.ascontiguousarray(rows).view(f"S{window * kind.itemsize}").ravel()


def _find(found: Words, rows: int, items: Items) -> Iterator[tuple[np.ndarray, ...]]:
    """Every place of a window: text, first word in the text, item and window in the item."""
    at = np.searchsorted(items.vocabulary, found.code)
    at[at == len(items.vocabulary)] = 0
    number = np.where(items.vocabulary[at] == found.code, at + 1, 0)
    text = np.repeat(np.arange(rows), np.diff(found.offsets))
    last = found.offsets[1:][text]
    # A match starts where the shortest window's worth of words is all known to some item.
    unknown = np.concatenate([[0], np.cumsum(number == 0)])
    starts = np.arange(len(number))
    ends = starts + items.shortest
    starts = starts[(ends <= last) & (unknown[np.minimum(ends, len(number))] == unknown[starts])]
    room = np.minimum(last[starts] - starts, items.window)
    keys = suffix_keys(number, starts, room, items.window, items.kind)
    order = np.argsort(keys, kind="stable")  # the suffix array of this block of texts
    keys, starts = keys[order], starts[order]
    for length in np.unique(items.length):
        mine, width = np.flatnonzero(items.length == length), int(length) * items.kind.itemsize
        view, wanted = keys.astype(f"S{width}"), items.keys[mine].astype(f"S{width}")
        first, end = np.searchsorted(view, wanted, "left"), np.searchsorted(view, wanted, "right")
        place = starts[spread(first, end - first)]
        which = np.repeat(mine, end - first)
        yield text[place], place, items.item[which], items.place[which], items.length[which]


def _matches(texts: pa.Array, earlier: pa.Array, items: Items) -> pa.Array:
    """Per text: words, words inside matches, and the longest matches, after those found earlier."""
    n_words, n_hit = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    hits = earlier.flatten()
    start, length = (hits.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("start", "length"))
    owner = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(earlier), 0).to_numpy(zero_copy_only=False))
    owners, starts, lengths, names = [owner], [start], [length], [hits.field("item")]
    for block in blocks(texts):
        found = words(block, LETTERS, fold=True)
        rows = slice(block.first_row, block.first_row + block.rows)
        n_words[rows] = np.diff(found.offsets)
        mine = slice(*np.searchsorted(owner, [rows.start, rows.stop]))
        begin = found.offsets[owner[mine] - block.first_row] + start[mine]
        end = begin + length[mine]
        if items.shortest and len(found.code):
            text, place, item, inside, size = map(np.concatenate, zip(*_find(found, block.rows, items)))
            # Windows that go on from one word to the next in document and item alike are one match.
            order = np.lexsort((place, place - inside, item, text))
            text, place, item, inside, size = (x[order] for x in (text, place, item, inside, size))
            new = np.ones(len(text), bool)
            new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(place) != 1) | (np.diff(inside) != 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(text))[: len(first)] - 1
            stop = place[last] + size[last]
            owners.append(text[first] + block.first_row)
            starts.append(place[first] - found.offsets[text[first]])
            lengths.append(stop - place[first])
            names.append(items.ids.take(pa.array(item[first])))
            begin, end = np.concatenate([begin, place[first]]), np.concatenate([end, stop])
        hit = covered(len(found.code), begin, end)
        n_hit[rows] = np.diff(np.concatenate([[0], np.cumsum(hit)])[found.offsets])
    owner = np.concatenate(owners)
    order = np.lexsort((np.concatenate(starts), owner))
    hits = pa.StructArray.from_arrays(
        [pa.array(np.concatenate(starts)[order]), pa.array(np.concatenate(lengths)[order]), pa.concat_arrays(names).take(pa.array(order))],
        ["start", "length", "item"],
    )
    offsets = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_hit), pa.ListArray.from_arrays(pa.array(offsets), hits)], ["n_words", "n_hit", "hits"])


def _finder(spark: SparkSession, rows: list, window: int) -> Callable[[Column, Column], Column]:
    sent = spark.sparkContext.broadcast(Items([row.id for row in rows], [row.text for row in rows], window))

    @F.arrow_udf(MATCHES)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return _matches(texts, earlier, sent.value)

    return find


def benchmark_matches(docs: DataFrame, items: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW, out_col: str = "matches") -> DataFrame:
    """Add to each document its longest verbatim matches with benchmark items.

    ``out_col`` is a struct: ``n_words``; ``n_hit``, the words inside matches; and
    ``hits``, an array of (start, length, item), with the first word and the number
    of words in the document. Words are letters and digits, without case. A null text
    has no words; an item without words matches nothing; an item without id still
    marks words, with a null item. A column of the name ``out_col`` is replaced.

    Items are sent to the executors in parts of about ``ITEM_BYTES``, each a further
    pass over the same rows, so that memory stays bounded however many items there are.
    """
    known = items.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / ITEM_BYTES) or 1
    found = F.lit(None).cast(HITS)
    for part in range(parts):
        rows = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("id", "text").collect()
        matches = _finder(docs.sparkSession, rows, window)(F.col(text_col), found)
        found = matches["hits"]
    return docs.withColumn(out_col, matches)
