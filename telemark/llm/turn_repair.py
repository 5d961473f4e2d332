"""Conversations with missing, empty, repeated or cut turns, mended by the cheapest edits.

A mended conversation is an optional system turn and then pairs of a user and an assistant
turn. The edits form a lattice: a node is a number of turns read and the role that stood last,
and an edge keeps, changes or deletes the next turn or inserts an empty one. Two searches, from
the start and from the end, meet in it.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.session import Scratch

#: Turns that are searched at once; the lattice of a longer conversation is cut into pieces.
PIECE_TURNS = 512
#: Characters at which a piece ends, too.
PIECE_CHARACTERS = 1 << 22

NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)

#: What stood last: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What may follow, by its initial.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ENDS = (START, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}

CHANGE, DELETE, INSERT, SHORT = 2, 3, 2, 1

Node = tuple[int, int]


def _changed(state: int) -> int:
    """The only turn that can be put after a state."""
    return ASSISTANT if state == USER else USER


def edits(turns: Sequence[tuple[str, int]], node: Node) -> Iterator[tuple[str, int, Node]]:
    """Edges from a node: initial of the edit, cost, and the node it leads to.

    ``turns`` holds the initial of the role and the fault of each turn.
    """
    at, state = node
    yield "I", INSERT, (at, _changed(state))
    if at == len(turns):
        return
    initial, fault = turns[at]
    yield "D", DELETE, (at + 1, state)
    if fault not in (BLANK, DUPLICATE):
        short = SHORT if fault == TRUNCATED else 0
        yield "R", CHANGE + short, (at + 1, _changed(state))
        if (state, initial) in NEXT:
            yield "K", short, (at + 1, NEXT[state, initial])


def edits_into(turns: Sequence[tuple[str, int]], node: Node) -> Iterator[tuple[str, int, Node]]:
    """Edges to a node, with the nodes that they come from."""
    at, _ = node
    for before in ((row, state) for row in (at - 1, at) if row >= 0 for state in range(4)):
        for edit, cost, to in edits(turns, before):
            if to == node:
                yield edit, cost, before


@dataclass
class Search:
    """One side of the search: the cheapest way to each node, of equal ones that with the least edits."""

    turns: Sequence[tuple[str, int]]
    forward: bool
    heap: list = field(default_factory=list)
    ways: dict[Node, tuple[int, str]] = field(default_factory=dict)
    done: set[Node] = field(default_factory=set)

    def reach(self, node: Node, cost: int, audit: str) -> None:
        if node not in self.ways or (cost, audit) < self.ways[node]:
            if node not in self.ways or cost < self.ways[node][0]:
                # Only kept turns are free, and they lead on by one turn. So of equal costs, the
                # nodes nearest to this side's start are complete first.
                heapq.heappush(self.heap, (cost, node[0] if self.forward else -node[0], node[1]))
            self.ways[node] = cost, audit

    def least(self) -> float:
        while self.heap and (abs(self.heap[0][1]), self.heap[0][2]) in self.done:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def step(self) -> Iterator[tuple[int, Node]]:
        """Complete the cheapest node; gives its neighbours with the cost of the way to them."""
        _, at, state = heapq.heappop(self.heap)
        node = abs(at), state
        self.done.add(node)
        cost, audit = self.ways[node]
        for edit, more, other in (edits if self.forward else edits_into)(self.turns, node):
            self.reach(other, cost + more, audit + edit if self.forward else edit + audit)
            yield cost + more, other


def cheapest_edits(turns: Sequence[tuple[str, int]], start: int = START, ends: Sequence[int] = ENDS) -> tuple[int, str] | None:
    """Least cost and, of all edits at that cost, those whose initials come first; None if no edits lead there."""
    if not turns and start in ends:
        return 0, ""
    there, back = Search(turns, True), Search(turns, False)
    there.reach((0, start), 0, "")
    for end in ends:
        back.reach((len(turns), end), 0, "")
    best = float("inf")

    def step(side: Search, other: Search) -> None:
        nonlocal best
        for cost, node in side.step():
            if node in other.ways:
                best = min(best, cost + other.ways[node][0])

    for _ in ends:
        step(back, there)
    while (low := there.least() + back.least()) <= best and low < float("inf"):
        step(*((there, back) if there.least() <= back.least() else (back, there)))
    # Each of the cheapest ways crosses from a node complete on this side to one complete on that side.
    crossings = [
        there.ways[node][1] + edit + back.ways[to][1]
        for node in there.done for edit, cost, to in edits(turns, node)
        if to in back.done and there.ways[node][0] + cost + back.ways[to][0] == best
    ]
    return (int(best), min(crossings)) if crossings else None


def mended(audit: str, roles: Sequence[str], texts: Sequence[str], state: int = START) -> Iterator[str]:
    """The turns that edits leave, as ``role:text``."""
    at = 0
    for edit in audit:
        if edit == "I":
            state = _changed(state)
            yield f"{NAMES[state]}:"
            continue
        if edit == "R":
            state = _changed(state)
            yield f"{NAMES[state]}:{texts[at]}"
        elif edit == "K":
            state = NEXT[state, roles[at][:1]]
            yield f"{roles[at]}:{texts[at]}"
        at += 1


def _illegal(initials: Sequence[str]) -> int:
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:]))


PIECES = ("part int, piece int, whole boolean, illegal long, cost long, audit string, repaired_sha256 string, "
          "ways array<struct<enter: int, leave: int, cost: long, audit: string>>, roles array<string>, texts array<string>")


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve conversations from sorted turns. One at an edge of the partition, or too long, gives pieces.

    A piece holds its turns and the cheapest edits from each role that may stand before it
    to each that may stand last.
    """
    part, number = TaskContext.get().partitionId(), 0
    held: list[tuple] = []
    size, edge = 0, True

    def solved(whole: bool) -> dict:
        nonlocal number, held, size
        conversation, roles, texts, faults = (list(column) for column in zip(*held))
        initials = [role[:1] for role in roles]
        turns = list(zip(initials, faults))
        row = {"id": conversation[0], "part": part, "piece": number, "whole": whole, "illegal": _illegal(initials)}
        if whole:
            row["cost"], row["audit"] = cheapest_edits(turns)
            row["repaired_sha256"] = hashlib.sha256("\n".join(mended(row["audit"], roles, texts)).encode()).hexdigest()
        else:
            found = [(enter, leave, cheapest_edits(turns, enter, [leave])) for enter in range(4) for leave in range(4)]
            row["ways"] = [{"enter": a, "leave": b, "cost": way[0], "audit": way[1]} for a, b, way in found if way]
            row["roles"], row["texts"] = roles, texts
        number, held, size = number + 1, [], 0
        return row

    def packed(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = None
    for batch in batches:
        schema = schema or _arrow_schema(batch.schema.field(0).type)
        rows = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and row[0] != held[-1][0]:
                rows.append(solved(whole=not edge))
                edge = False
            elif len(held) >= PIECE_TURNS or size >= PIECE_CHARACTERS:
                rows.append(solved(whole=False))
                edge = True
            held.append(row)
            size += len(row[2])
        yield from packed(rows)
    if held:
        yield from packed([solved(whole=False)])


def _arrow_schema(id_type: pa.DataType) -> pa.Schema:
    way = pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    return pa.schema([("id", id_type), ("part", pa.int32()), ("piece", pa.int32()), ("whole", pa.bool_()), ("illegal", pa.int64()), ("cost", pa.int64()),
                      ("audit", pa.string()), ("repaired_sha256", pa.string()), ("ways", pa.list_(way)), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])


def _chosen(pieces: list[list[dict]]) -> list[dict]:
    """The way through each piece that makes the cheapest and then least edits of all pieces together."""
    best = {START: (0, "", [])}
    for ways in pieces:
        after: dict[int, tuple[int, str, list]] = {}
        for leave in range(4):
            costs = [(best[way["enter"]][0] + way["cost"], way) for way in ways if way["leave"] == leave and way["enter"] in best]
            least = min((cost for cost, _ in costs), default=None)
            equal = [(cost, best[way["enter"]][1] + way["audit"], way) for cost, way in costs if cost == least]
            if equal:
                cost, audit, way = min(equal, key=lambda found: found[1])
                after[leave] = cost, audit, (best[way["enter"]][2], way)
        best = after
    _, _, chain = min((best[end] for end in ENDS if end in best), key=lambda found: found[:2])
    out = []
    while chain:
        chain, way = chain
        out.append(way)
    return out[::-1]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _ways_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose a way for each piece of each conversation, from pieces in order."""
    names = ["id", "part", "piece", "enter", "cost", "audit"]

    def rows(held: list[tuple]) -> pa.RecordBatch:
        ways = _chosen([row[3] for row in held])
        columns = [*zip(*((*row[:3], way["enter"], way["cost"], way["audit"]) for row, way in zip(held, ways)))]
        types = [kind, pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(column, of) for column, of in zip(columns, types)], names)

    held, kind = [], None
    for batch in batches:
        kind = batch.schema.field(0).type
        for row in _groups(iter([batch])):
            if held and row[0] != held[-1][0]:
                yield rows(held)
                held = []
            held.append(row)
    if held:
        yield rows(held)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the pieces of each conversation together; its text is hashed as it streams by."""
    names = ["id", "illegal", "cost", "audit", "repaired_sha256"]
    kind, now, last, out, digest, begun = None, None, None, None, None, False

    def row() -> pa.RecordBatch:
        values = [now, out["illegal"], out["cost"], "".join(out["audit"]), digest.hexdigest()]
        return pa.RecordBatch.from_arrays([pa.array([value], of) for value, of in zip(values, [kind, pa.int64(), pa.int64(), pa.string(), pa.string()])], names)

    for batch in batches:
        kind = batch.schema.field(0).type
        for key, illegal, enter, cost, audit, roles, texts in _groups(iter([batch])):
            if out is None or key != now:
                if out is not None:
                    yield row()
                now, last, begun, digest = key, None, False, hashlib.sha256()
                out = {"illegal": 0, "cost": 0, "audit": []}
            out["illegal"] += illegal + (_illegal([last, roles[0][:1]]) if last is not None else 0)
            out["cost"] += cost
            out["audit"].append(audit)
            last = roles[-1][:1]
            for turn in mended(audit, roles, texts, enter):
                digest.update((f"\n{turn}" if begun else turn).encode())
                begun = True
    if out is not None:
        yield row()


def _fault(text: Column, later: Column) -> Column:
    """The first fault of a turn: no text, said before, or no sign that ends a sentence."""
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(later, DUPLICATE).when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(NO_FAULT)


def repaired_conversations(turns: DataFrame, *, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Mend every conversation: its id, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit``, ``repaired_sha256``.

    Turns are taken by number, null first; those of one number by role and then text. A
    turn may be kept, given the role that fits (cost 2) or deleted (3), and an empty one may be
    inserted (2). Turns without text and turns said before must go; keeping a truncated one costs
    1 more. ``audit`` holds the initials of the edits; of equally cheap ones, the first in
    alphabetical order. ``gaps`` counts missing numbers, ``illegal`` neighbours whose roles don't
    fit, and the hash is that of the mended turns as lines of ``role:text``.

    A null role or text is taken as empty, and a role whose initial is not s, u or a never fits. Ids
    in ``conversations`` without turns get a row of zeros. A conversation of any length is
    searched in pieces, in parallel; only its text is hashed in one stream.
    """
    spark = turns.sparkSession
    said = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    counted = said.groupBy("id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")).withColumn("known", F.coalesce("id", F.lit(0).cast(said.schema["id"].dataType)))
    first = counted.groupBy("known", "role", "text", F.col("id").isNull().alias("none")).agg(F.min(F.struct("turn")).alias("first"))
    rows = counted.withColumn("none", F.col("id").isNull()).join(first, ["known", "none", "role", "text"]) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    later = (F.col("copy") > 1) | ~F.struct("turn").eqNullSafe(F.col("first"))
    scratch = Scratch(spark, "turns")
    rows = scratch.table(rows.select("id", "turn", "role", "text", "copy", _fault(F.col("text"), later).alias("fault")))

    order = ["id", "turn", "role", "text", "copy"]
    id_type = rows.schema["id"].dataType.simpleString()
    pieces = scratch.table(
        rows.repartitionByRange("id", "turn", "role", F.substring("text", 1, 100), "copy").sortWithinPartitions(*order)
        .select("id", "role", "text", "fault").mapInArrow(_solved, f"id {id_type}, {PIECES}"))
    cut, place = pieces.where("not whole"), ["id", "part", "piece"]
    ways = cut.select(*place, "ways").repartition("id").sortWithinPartitions(*place).mapInArrow(_ways_through, f"id {id_type}, part int, piece int, enter int, cost long, audit string")
    joined = (
        cut.select("id", "part", "piece", "illegal", "roles", "texts").join(ways.drop("id"), ["part", "piece"])
        .repartition("id").sortWithinPartitions(*place).select("id", "illegal", "enter", "cost", "audit", "roles", "texts")
        .mapInArrow(_joined, f"id {id_type}, illegal long, cost long, audit string, repaired_sha256 string"))
    solved = pieces.where("whole").select(joined.columns).union(joined)

    count = lambda fault: F.count_if(F.col("fault") == fault)
    faults = rows.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"))
    every = (turns if conversations is None else conversations).select(F.col(id_col).alias("id")).distinct()
    same = lambda other: every["id"].eqNullSafe(other["id"])
    out = every.join(faults, same(faults), "left").drop(faults["id"]).join(solved, same(solved), "left").drop(solved["id"])
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return out.select(F.col("id").alias(id_col), *map(zero, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]),
                      F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
