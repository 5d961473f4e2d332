"""Finding passages that repeat anywhere in a corpus: the part that all index methods share.

A window is a run of ``length`` units (bytes or words) of one text. Each window
picks the unit group ("gram") with the smallest fingerprint inside it as its anchor,
so equal windows have equal anchors wherever they stand. Anchors that occur once
rule out their windows. What is left is cut into short passages, gathered by anchor,
and each gathered block gets an index that says which windows are the first of their
kind. All other windows repeat earlier text.

Copies of a passage are put together before the shuffle, a portion of each task at a
time, and once more after it, so a passage that a third of all documents share reaches
its index once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.llm.batches import tidy, whole_keys
from telemark.llm.units import NOT_SPACE, Block, blocks, byte_codes, covered, grams, spread, words
from telemark.session import Scratch

#: Bytes of gathered passages that get one index.
INDEX_BYTES = 1 << 20
#: Bytes of cut passages among which a task puts copies together before the shuffle.
PORTION_BYTES = 1 << 25

SPANS = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Kind:
    """What windows are made of: ``length`` words or bytes, anchored at groups of ``gram`` units."""

    words: bool
    length: int
    gram: int

    def units(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray | None]:
        """Bytes or fingerprints of words, where each text's units begin, and the bytes of each word."""
        if self.words:
            found = words(block, NOT_SPACE)
            return found.code, found.offsets, found.start, found.end
        return block.data, block.offsets, None, None


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size, done = len(values) - width + 1, 1
    while done * 2 <= width:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    return np.minimum(values[:size], values[width - done : width - done + size])


def anchors(code: np.ndarray, offsets: np.ndarray, kind: Kind) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, number of windows and anchor."""
    none = (np.zeros(0, np.int64),) * 4
    if len(code) < kind.length:
        return none
    gram = grams(code if kind.words else byte_codes(code), kind.gram)
    place = np.uint64((1 << 24) - 1)
    best = _least((gram & ~place) | (np.arange(len(gram), dtype=np.uint64) & place), kind.length - kind.gram + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(best)]
    inside = np.arange(len(best)) + kind.length <= offsets[1:][text]
    new = inside.copy()
    new[1:] &= (best[1:] != best[:-1]) | (text[1:] != text[:-1])
    stop = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside) + 1
    start = np.flatnonzero(new)
    middle = (((best[start] & place).astype(np.int64) - start) & int(place)) + start
    return text[start], start - offsets[text[start]], stop - start, gram[middle].view(np.int64)


def _list(owner: np.ndarray, rows: int, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Ranges of texts as one array a text; ``owner`` is sorted."""
    spans = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)), spans)


def spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and end of all ranges in a column of them; null holds none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    count = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    flat = column.flatten()
    return (np.repeat(np.arange(len(column)), count),
            *(flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("start", "end")))


def within(block: Block, offsets: np.ndarray, ranges: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Those ranges that belong to the texts of a block, as positions in the block."""
    owner, start, end = ranges
    mine = slice(*np.searchsorted(owner, [block.first_row, block.first_row + block.rows]))
    shift = offsets[owner[mine] - block.first_row]
    return start[mine] + shift, end[mine] + shift


def _anchor_rows(kind: Kind) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                code, offsets, _, _ = kind.units(block)
                text, start, count, anchor = anchors(code, offsets, kind)
                at = pa.array(text + block.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(at), batch.column("version").take(at), pa.array(start.astype(np.int32)),
                     pa.array((start + count).astype(np.int32)), pa.array(anchor)], ["doc", "version", "start", "end", "anchor"])
    return find


def _without_copies(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each passage: its first in the order of the corpus."""
    table = pa.Table.from_batches(batches)
    order = np.lexsort([table.column(c).to_numpy() for c in ("start", "version", "doc")])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    first = table.select(["anchor", "passage"]).append_column("place", pa.array(place)).group_by(["anchor", "passage"]).aggregate([("place", "min")])
    at = pa.array(order[first.column("place_min").to_numpy()])
    rest = [table.column(c).take(at) for c in ("doc", "version", "start")]
    yield from pa.table([first.column("anchor"), first.column("passage"), *rest], names=["anchor", "passage", "doc", "version", "start"]).to_batches()


def _portions(cut: Callable) -> Callable:
    """Put copies of passages together in portions of bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in cut(batches):
            held.append(batch)
            size += batch.nbytes
            if size >= PORTION_BYTES:
                yield from _without_copies(held)
                held, size = [], 0
        if held:
            yield from _without_copies(held)
    return run


def _passage_rows(kind: Kind, text_col: str) -> Callable:
    """Cut out the windows that may repeat, with the units around them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = spans(batch.column("maybe"))
            for block in blocks(batch.column("row").field(text_col)):
                code, offsets, begin, finish = kind.units(block)
                text, start, count, anchor = anchors(code, offsets, kind)
                first, end = within(block, offsets, ranges)
                chosen = np.zeros(len(code) + 1, bool)
                chosen[first] = True
                at = start + offsets[text]
                keep = chosen[at]
                text, start, at, stop, anchor = text[keep], start[keep], at[keep], (at + count + kind.length - 1)[keep], anchor[keep]
                if kind.words:
                    at, stop = begin[at], finish[stop - 1]
                edge = np.append(0, np.cumsum(stop - at)).astype(np.int32)
                data = block.data[spread(at, stop - at)]
                passage = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(edge), pa.py_buffer(data)])
                row = pa.array(text + block.first_row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), passage, batch.column("doc").take(row), batch.column("version").take(row), pa.array(start.astype(np.int32))],
                    ["anchor", "passage", "doc", "version", "start"])
    return _portions(cut)


#: Takes passages (all units, where each passage begins, which windows are whole) in the
#: order of the corpus; tells for each position whether its window occurs at an earlier one.
Index = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _indexed(kind: Kind, index: Index) -> Callable:
    """Index gathered passages block by block, and give the windows that are first of their kind."""
    def one(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("doc", "ascending"), ("version", "ascending"), ("start", "ascending")])
        passage = table.column("passage").combine_chunks()
        whole = next(blocks(passage, 1 << 62))
        unit, offsets, _, _ = kind.units(whole)
        owner = np.repeat(np.arange(whole.rows), np.diff(offsets))
        valid = np.arange(len(unit)) + kind.length <= offsets[1:][owner]
        fresh = valid & ~index(unit, offsets, valid)
        first = fresh.copy()
        first[1:] &= ~fresh[:-1] | (owner[1:] != owner[:-1])
        last = fresh.copy()
        last[:-1] &= ~fresh[1:] | (owner[1:] != owner[:-1])
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        owner = owner[start]
        shift = table.column("start").to_numpy()[owner] - offsets[owner]
        at = pa.array(owner)
        return pa.RecordBatch.from_arrays(
            [pc.take(table.column("doc").combine_chunks(), at), pc.take(table.column("version").combine_chunks(), at),
             pa.array((start + shift).astype(np.int32)), pa.array((end + shift).astype(np.int32))], ["doc", "version", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Equal windows have equal anchors, so they always share an index.
        return map(one, whole_keys(batches, "anchor", INDEX_BYTES))
    return run


def _repeats(kind: Kind):
    """Units inside windows that may repeat and are not the first of their kind."""
    @F.arrow_udf(SPANS)
    def find(texts: pa.Array, maybe: pa.Array, fresh: pa.Array) -> pa.Array:
        maybe, fresh = spans(maybe), spans(fresh)
        found = []
        for block in blocks(texts):
            _, offsets, _, _ = kind.units(block)
            size = int(offsets[-1])
            again = np.flatnonzero(covered(size, *within(block, offsets, maybe)) & ~covered(size, *within(block, offsets, fresh)))
            gone = covered(size, again, again + kind.length)
            text = np.repeat(np.arange(block.rows), np.diff(offsets))
            change = text[1:] != text[:-1]
            first, last = gone.copy(), gone.copy()
            first[1:] &= ~gone[:-1] | change
            last[:-1] &= ~gone[1:] | change
            start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
            owner = text[start]
            found.append((owner + block.first_row, start - offsets[owner], end - offsets[owner]))
        owner, start, end = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return _list(owner, len(texts), start, end)
    return find


def with_repeats(docs: DataFrame, kind: Kind, index: Index, *, id_col: str, text_col: str, out_col: str) -> DataFrame:
    """Add the ranges of units that repeat an earlier window, as an array of (start, end).

    Documents are ordered by id (null first), then by a hash of the text where ids
    repeat; rows with equal id and text count as one document. A null text is empty.
    A column of the name ``out_col`` is replaced.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    doc, key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))), ["doc", "version"]
    unique = docs.groupBy(doc).count().where("count > 1").isEmpty()
    version = F.lit(0).cast("long") if unique else F.xxhash64(text_col)
    every = scratch.table(
        docs.select(doc.alias("doc"), version.alias("version"), F.col(text_col).alias("text"))
        .mapInArrow(tidy(_anchor_rows(kind)), "doc long, version long, start int, end int, anchor long")
    )
    listed = scratch.last
    every = every.repartition("anchor")  # counting anchors and picking the repeated ones read one exchange
    again = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    maybe = scratch.table(
        every.join(again, "anchor", "left_semi").groupBy(key).agg(F.collect_list(F.struct("start", "end")).alias("maybe"))
    )
    scratch.discard(listed)
    # Documents are shuffled once: cutting passages and marking repeats read the same exchange.
    joined = docs.select(F.struct("*").alias("row"), doc.alias("doc"), version.alias("version")).join(maybe.hint("shuffle_hash"), key, "left")
    passages = (
        joined.mapInArrow(tidy(_passage_rows(kind, text_col)), "anchor long, passage binary, doc long, version long, start int")
        .repartition("anchor")  # serves the grouping and the index alike
        .groupBy("anchor", "passage").agg(F.min(F.struct("doc", "version", "start")).alias("first"))
        .select("anchor", "passage", "first.*")
    )
    fresh = (
        passages.sortWithinPartitions("anchor")
        .mapInArrow(tidy(_indexed(kind, index)), "doc long, version long, start int, end int")
        .groupBy(key).agg(F.collect_list(F.struct("start", "end")).alias("fresh"))
    )
    columns = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() != out_col.lower()]
    return joined.join(fresh.hint("shuffle_hash"), key, "left").select(*columns, _repeats(kind)(F.col(f"row.`{text_col}`"), "maybe", "fresh").alias(out_col))
