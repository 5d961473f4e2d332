"""Near copies by the Jaccard similarity of word shingles: an exact join in Spark.

Shingles are ordered from rare to frequent. Documents of similarity t must share one of
their first shingles, whose number follows from t and the document's size (its prefix).

1. A scan sends each document's shingles, packed, to be counted. A document whose prefix
   holds only shingles that nobody else has can't have a partner and is done.
2. The others are linked wherever prefixes meet, which parts the corpus into small islands.
3. Inside an island, each document's prefix grows as long as checking its candidates would
   cost more than looking further; a longer prefix asks for as many more shared shingles.
   Candidates that are already connected aren't checked again, so a large group of near
   copies takes no check of all its pairs.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.llm.batches import tidy, whole_keys
from telemark.llm.components import components
from telemark.llm.units import NOT_SPACE, Block, blocks, grams, mix, spread, words
from telemark.session import Scratch

#: Documents of an island that are joined in one task; larger islands are joined in pairs of parts.
ISLAND_DOCUMENTS = 4_000
#: Most additional shingles by which a prefix is lengthened.
MOST_MATCHES = 8
CELL_BYTES = 16 << 20


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, and where each text's begin.

    A text of fewer words is one shingle; without words it has none.
    """
    found = words(block, NOT_SPACE, fold=True)
    count = np.diff(found.offsets)
    gram = grams(found.code, size)
    whole = np.maximum(count - size + 1, 0)
    text, code = np.repeat(np.arange(block.rows), whole), gram[spread(found.offsets[:-1], whole)]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        single = [mix(grams(found.code[found.offsets[k] : found.offsets[k + 1]], int(count[k])) + np.uint64(count[k])) for k in short]
        text, code = np.concatenate([text, short]), np.concatenate([code, *single])
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (code[1:] != code[:-1])
    return code[new], np.searchsorted(text[new], np.arange(block.rows + 1))


def _needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a partner must share at least."""
    return -(-percent * size // 100)


def _pack(size: int, parts: int) -> Callable:
    """Rows of documents (part -1), and their shingles by part, both a block at a time."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                code, offsets = shingles(block, size)
                count = np.diff(offsets)
                # Two sums of fingerprints tell sets apart, whatever the order.
                sums = [np.append(np.uint64(0), np.cumsum(x, dtype=np.uint64))[offsets] for x in (code, mix(code))]
                one, two = (mix(x[1:] - x[:-1] + count.astype(np.uint64)) for x in sums)
                rows = slice(block.first_row, block.first_row + block.rows)
                doc, version = (batch.column(k).to_numpy()[rows] for k in ("doc", "version"))
                block_id = int(mix(one + two * np.uint64(3) + doc.view(np.uint64)).sum(dtype=np.uint64).astype(np.int64))
                part = (code >> np.uint64(32)) % np.uint64(parts)
                text = np.repeat(np.arange(block.rows), count)
                order = np.argsort(part, kind="stable")
                low = (code & np.uint64(0xFFFFFFFF)).astype(np.uint32)[order]
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                out = [(-1, b"", np.column_stack([doc, version.astype(np.int64), count, one.view(np.int64), two.view(np.int64)]).tobytes())]
                for k in np.flatnonzero(np.diff(edges)):
                    mine = slice(edges[k], edges[k + 1])
                    each = np.bincount(text[order[mine]], minlength=block.rows).astype(np.uint32)
                    out.append((int(k), low[mine].tobytes(), np.concatenate([each, one.astype(np.uint32)]).tobytes()))
                part, low, texts = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array([block_id] * len(out), pa.int64()), pa.array(part, pa.int32()), pa.array(low, pa.binary()), pa.array(texts, pa.binary())],
                                                 ["block", "part", "codes", "texts"])
    return pack


def _lonely(table: pa.Table) -> pa.Table:
    """Count for each document of each block the shingles that no other set of shingles has."""
    code = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("codes")])
    texts = [np.frombuffer(x.as_buffer(), np.uint32).reshape(2, -1) for x in table.column("texts")]
    each, kind = np.concatenate([x[0] for x in texts]), np.concatenate([x[1] for x in texts])
    owner = np.repeat(np.arange(len(each), dtype=np.int64), each)
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    sets = kind[owner]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1])) if len(code) else np.zeros(0, np.int64)
    alone = np.minimum.reduceat(sets, first) == np.maximum.reduceat(sets, first)
    alone = np.repeat(alone, np.diff(np.append(first, len(code))))
    lonely = np.bincount(owner[alone], minlength=len(each)).astype(np.uint32)
    edges = np.cumsum([x.shape[1] for x in texts])
    found = [x.tobytes() for x in np.split(lonely, edges[:-1])]
    return pa.table({"block": table.column("block"), "part": pa.array([0] * len(found), pa.int32()), "texts": pa.array(found, pa.binary())})


def _sizes(percent: int) -> Callable:
    """Put the counts of a block's documents together."""
    def join(table: pa.Table) -> pa.Table:
        part = table.column("part").to_numpy()
        texts = table.column("texts")
        # Equal blocks (repeated rows) have the same counts in each copy.
        rows = [np.frombuffer(texts[int(k)].as_buffer(), np.int64).reshape(-1, 5) for k in np.flatnonzero(part < 0)]
        lonely = sum((np.frombuffer(texts[int(k)].as_buffer(), np.uint32).astype(np.int64) for k in np.flatnonzero(part >= 0)), np.zeros(len(rows[0]), np.int64)) // len(rows)
        doc, version, count, one, two = np.concatenate(rows).T
        maybe = np.tile(lonely, len(rows)) <= count - _needed(count, percent)
        return pa.table({"doc": doc, "version": version.astype(np.int32), "n": count, "one": one, "two": two, "maybe": maybe & (count > 0)})
    return join


def _sets(size: int) -> Callable:
    @F.arrow_udf("array<bigint>")
    def find(texts: pa.Array) -> pa.Array:
        code, edges = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for block in blocks(texts):
            found, offsets = shingles(block, size)
            edges.append(offsets[1:] + edges[-1][-1])
            code.append(found)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(edges).astype(np.int32)), pa.array(np.concatenate(code).view(np.int64)))
    return find


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all sets whose similarity is ``percent`` or more.

    Only as many pairs as connecting takes are given, each of them checked exactly.
    """
    size = np.array([len(x) for x in sets], np.int64)
    edges = np.concatenate([[0], np.cumsum(size)])
    _, rank, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Rare shingles first; the order is the same for all sets.
    place = np.empty(len(count), np.int64)
    place[np.argsort(count, kind="stable")] = np.arange(len(count))
    token = place[rank]
    token = token[np.lexsort((token, np.repeat(np.arange(len(sets)), size)))]
    group = np.arange(len(sets))
    # Per number of matches: the sets that have a shingle in a prefix only from then on.
    postings: list[dict[int, array]] = [defaultdict(lambda: array("q")) for _ in range(MOST_MATCHES + 1)]
    mark, pairs = np.zeros(len(count), bool), []
    for mine in np.argsort(size, kind="stable").tolist():
        own = token[edges[mine] : edges[mine + 1]]
        need = int(_needed(len(own), percent))
        base = len(own) - need
        reach = own[: base + min(need, MOST_MATCHES)].tolist()
        shared, looked, other = np.zeros(len(sets), np.int64), 0, np.zeros(0, np.int64)
        for matches in range(1, min(need, MOST_MATCHES) + 1):
            prefix = reach[: base + matches]
            new = [postings[matches].get(t) for t in (prefix if matches == 1 else prefix[:-1])]
            if matches > 1:
                new += [postings[k].get(prefix[-1]) for k in range(1, matches + 1)]
            new = [np.frombuffer(x, np.int64) for x in new if x]
            if new:
                shared += np.bincount(np.concatenate(new), minlength=len(sets))
                looked += sum(map(len, new))
            del new  # arrays can't grow while they are looked at
            other = np.flatnonzero(shared >= matches)
            if not len(other):
                break
            # Looking further costs about the entries that the next shingle has; a check costs a set.
            other = other[group[other] != group[mine]]
            if int(size[other].sum()) <= 4 * looked:
                break
        if len(other):
            mark[own] = True
            each = size[other]
            common = np.add.reduceat(mark[token[spread(edges[other], each)]].astype(np.int64), np.cumsum(each) - each)
            mark[own] = False
            for x in other[(100 + percent) * common >= percent * (each + len(own))].tolist():
                if group[mine] != group[x]:
                    group[group == group[mine]] = group[x]
                    pairs.append((mine, x))
        for k, t in enumerate(reach):
            postings[max(1, k - base + 1)][t].append(mine)
    return pairs


def _join_islands(percent: int) -> Callable:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "cell", CELL_BYTES):
            lists = table.column("sets").combine_chunks()
            edges, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            doc = table.column("doc").to_numpy()
            pairs = linked([flat[a:b] for a, b in zip(edges[:-1], edges[1:])], percent)
            a, b = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(doc[a]), pa.array(doc[b])], ["a", "b"])
    return join


def similar_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents connected by Jaccard similarities of ``percent`` or more.

    Sets hold the distinct shingles of ``size`` words, split at white space, without ASCII
    case; a shorter text is one shingle. Gives (id, n_shingles, component_id) for each row,
    the least id of the group. Texts without words, and null texts, are linked with
    nothing. Rows with a null id are grouped among themselves last and keep a null id.
    Rows of one id count as linked, as groups are made of ids.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "jaccard")
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("doc"), F.hash(text_col).alias("version"), F.col(text_col).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = scratch.table(texts.mapInArrow(tidy(_pack(size, parts)), "block long, part int, codes binary, texts binary"))
    lonely = packed.where("part >= 0").groupBy("part").applyInArrow(_lonely, "block long, part int, texts binary")
    every = scratch.table(
        packed.where("part < 0").select("block", "part", "texts").union(lonely)
        .groupBy("block").applyInArrow(_sizes(percent), "doc long, version int, n long, one long, two long, maybe boolean")
    )
    kinds = every.where("n > 0").groupBy("one", "two").agg(F.min("doc").alias("first"), F.min_by("version", "doc").alias("version"), F.max("maybe").alias("maybe"))
    copies = every.where("n > 0").join(kinds.select("one", "two", "first"), ["one", "two"]).select("doc", "first")

    # Sets that may have partners: one document for each, with its shingles.
    chosen = kinds.where("maybe").select(F.col("first").alias("doc"), "version").distinct()
    sets = scratch.table(texts.join(chosen.hint("shuffle_hash"), ["doc", "version"]).dropDuplicates(["doc", "version"]).select("doc", _sets(size)("text").alias("sets")))
    each = sets.select("doc", F.size("sets").alias("n"), F.explode("sets").alias("code"))
    often = each.groupBy("code").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    # Unique shingles come first in every prefix, so only the rest of it can meet others.
    rest = each.join(often, "code").groupBy("doc", "n").agg(F.array_sort(F.collect_list(F.struct("often", "code"))).alias("known"))
    room = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1 - (F.col("n") - F.size("known"))
    prefix = scratch.table(rest.where(room > 0).select("doc", F.explode(F.slice("known", F.lit(1), room)["code"]).alias("code")))
    meet = prefix.join(prefix.groupBy("code").agg(F.min("doc").alias("first")), "code").where("doc <> first").select("doc", "first").distinct()
    islands = components(meet)

    # Islands too large for a task are joined in pairs of parts.
    pieces = islands.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / ISLAND_DOCUMENTS).cast("int").alias("pieces"))
    placed = islands.join(pieces, "component").withColumn("piece", F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int"))
    cells = placed.select(
        F.col("node").alias("doc"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("pieces") - 1),
                              lambda k: F.xxhash64("component", F.least(k, "piece"), F.greatest(k, "piece")))).alias("cell"))
    pairs = (
        sets.join(cells, "doc").select("cell", "doc", "sets").repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(tidy(_join_islands(percent)), "a long, b long")
    )
    groups = components(pairs.union(copies.where("doc <> first").select(F.col("doc").alias("a"), F.col("first").alias("b"))))
    found = every.join(groups, every["doc"] == groups["node"], "left").select("doc", "n", F.coalesce("component", "doc").alias("component"))
    null = lambda c: F.when(F.col(c) != last, F.col(c))
    return found.select(null("doc").alias(id_col), F.col("n").alias("n_shingles"), null("component").alias("component_id"))
