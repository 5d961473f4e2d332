"""Set phrases of each language: words that stand together more often than apart.

Two passes read the texts. The first adds up fingerprints of all phrases in Misra-Gries
summaries, one for each range of fingerprints. A summary that may hold more counters than
its occurrences divided by the threshold can't lose a frequent phrase. What survives marks
a bitmap of fixed size. The second pass counts exactly the phrases that the bitmap lets
through; a phrase let through by chance costs time, but never changes a count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.batches import tidy
from telemark.llm.units import Block, Words, blocks, grams, mix, spread, words
from telemark.session import Scratch

#: Words of the longest phrase.
LONGEST = 3
#: Occurrences that a phrase needs.
LEAST = 10
#: Phrases given for each language.
TOP = 2000
#: The bitmap of surviving phrases has 2**FILTER_BITS bits (16 MB), however large the corpus is.
FILTER_BITS = 27
#: Text that one range of fingerprints is sized for.
RANGE_BYTES = 1 << 22
#: Counters that a task holds before it sends them on.
HELD = 1 << 20
#: Shares that the lookup of a single word is divided into, as some words are in very many phrases.
SALTS = 16

#: Characters that end a piece; no phrase goes beyond them.
BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
IN_WORD = ~BREAKS
IN_WORD[list(b" \t")] = False

Phrases = tuple[int, np.ndarray, np.ndarray]


def _phrases(block: Block, language: np.ndarray, longest: int) -> tuple[Words, np.ndarray, Iterator[Phrases]]:
    """The words of a block, the text of each, and for every length: first words and fingerprints of phrases."""
    found = words(block, IN_WORD, fold=True)
    row = np.repeat(np.arange(block.rows), np.diff(found.offsets))
    piece = np.append(0, np.cumsum(BREAKS[block.data]))[found.start]

    def every() -> Iterator[Phrases]:
        for size in range(1, longest + 1):
            codes, last = grams(found.code, size), slice(size - 1, None)
            room = len(codes)
            whole = np.flatnonzero((row[:room] == row[last]) & (piece[:room] == piece[last]))
            yield size, whole, mix(codes[whole] ^ language[row[whole]])

    return found, row, every()


def _languages(names: pa.Array) -> np.ndarray:
    """A fingerprint for each row's language."""
    coded = names.dictionary_encode()
    each = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in coded.dictionary.to_pylist()]
    return np.array(each, np.uint64)[coded.indices.to_numpy()]


def added(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct codes with their counts added up."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


class Summary:
    """Misra-Gries counters of fingerprints; summaries merge by adding counters.

    Beyond ``capacity`` counters, the largest count outside it is taken off all. No count
    is ever more than ``lost`` too low, and ``lost`` stays below occurrences / capacity.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.lost = capacity, 0
        self.codes, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.codes, self.counts = added(np.concatenate([self.codes, codes]), np.concatenate([self.counts, counts]))
        beyond = len(self.codes) - self.capacity
        if beyond > 0:
            least = int(np.partition(self.counts, beyond - 1)[beyond - 1])
            self.lost += least
            left = self.counts > least
            self.codes, self.counts = self.codes[left], self.counts[left] - least

    def frequent(self, least: int) -> np.ndarray:
        """All codes that may have occurred ``least`` times or more."""
        return self.codes[self.counts + self.lost >= least]


def _partial_summaries(range_bits: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counters of a task's texts, packed by range; for each range a row with its occurrences sorts first."""

    def packed(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part = (codes >> np.uint64(64 - range_bits)).astype(np.int32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        mass = np.add.reduceat(counts, first)
        offsets = pa.py_buffer((np.append(first, len(part)) * 4).astype(np.int32))
        inside = (codes << np.uint64(range_bits) >> np.uint64(32)).astype(np.uint32)
        lists = [pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(x)]) for x in (inside, counts.astype(np.uint32))]
        none = pa.nulls(len(first), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.tile(part[first], 2)), pa.array(np.append(mass, np.zeros_like(mass))), *(pa.concat_arrays([none, x]) for x in lists)],
            ["part", "mass", "codes", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            language = _languages(batch.column(0))
            for block in blocks(batch.column(1)):
                every = [codes for _, _, codes in _phrases(block, language[block.first_row :], longest)[2]]
                held.append(added(np.concatenate(every), np.ones(sum(map(len, every)), np.int64)))
                size += len(held[-1][0])
                if size > HELD:
                    held = [added(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
                    if size > HELD // 2:
                        yield packed(*held[0])
                        held, size = [], 0
        if size:
            yield packed(*added(*map(np.concatenate, zip(*held))))

    return tidy(run)


def _survivors(range_bits: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge the summaries of each range (rows sorted by range, occurrences first) into its slice of the bitmap."""
    slice_bits = max(FILTER_BITS - range_bits, 3)

    def marked(part: int, summary: Summary) -> pa.RecordBatch:
        bits = np.zeros(1 << slice_bits, bool)
        bits[summary.frequent(least) >> np.uint32(32 - slice_bits)] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["part", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary, held = None, 0, None, []

        def merge() -> None:
            if held:
                summary.merge(*map(np.concatenate, zip(*held)))
                held.clear()

        for batch in batches:
            for row in range(batch.num_rows):
                key, more, codes, counts = (column[row] for column in batch.columns)
                if key.as_py() != part:
                    if summary is not None:
                        merge()
                        yield marked(part, summary)
                    part, mass, summary = key.as_py(), 0, None
                if not codes.is_valid:
                    mass += more.as_py()
                    continue
                summary = summary or Summary(2 * mass // least + 1)
                held.append((np.frombuffer(codes.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32)))
                if sum(len(codes) for codes, _ in held) > HELD // 4:
                    merge()
            merge()
        if summary is not None:
            yield marked(part, summary)

    return tidy(run)


class Tally:
    """Exact counts of the phrases of a task, with the text of each kept once."""

    def __init__(self) -> None:
        self.codes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.rows: list[list[pa.Array]] = []

    def add(self, codes: np.ndarray, rows: Callable[[np.ndarray], list[pa.Array]]) -> None:
        """Count the codes; ``rows`` gives what to keep of new ones from their places among them."""
        codes, place, counts = np.unique(codes, return_index=True, return_counts=True)
        at = np.searchsorted(self.codes, codes)
        known = at < len(self.codes)
        known[known] = self.codes[at[known]] == codes[known]
        self.counts[self.number[at[known]]] += counts[known]
        fresh = np.arange(len(self.counts), len(self.counts) + int((~known).sum()))
        self.rows.append(rows(place[~known]))
        self.counts = np.append(self.counts, counts[~known])
        self.codes = np.insert(self.codes, at[~known], codes[~known])
        self.number = np.insert(self.number, at[~known], fresh)

    def batches(self) -> Iterator[pa.RecordBatch]:
        done = 0
        for rows in self.rows:
            counts = self.counts[done : done + len(rows[0])]
            done += len(counts)
            if len(counts):
                yield pa.RecordBatch.from_arrays([*rows, pa.array(counts)], COUNTED)


COUNTED = ["lang", "size", "phrase", "n"]


def _spelled(block: Block, found: Words, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """The phrases of ``size`` words from each first word on: A to Z in lower case, one space between words."""
    inside, until = spread(first, size), np.cumsum(size)
    length = found.end[inside] - found.start[inside] + 1
    last = until[size > 0] - 1
    length[last] -= 1
    data, ends = block.data[spread(found.start[inside], length)], np.cumsum(length)
    data[np.delete(ends, last) - 1] = 0x20
    data[(data >= 0x41) & (data <= 0x5A)] += 0x20
    offsets = np.append(0, ends)[np.append(0, until)].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _exact_counts(sent, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases that the bitmap lets through, and as phrases of no words all words of each language.

    A task sends a phrase once, not once for each of its blocks, unless it meets more than ``HELD`` phrases.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, tally = sent.value, Tally()
        for batch in batches:
            names, language = batch.column(0), _languages(batch.column(0))
            for block in blocks(batch.column(1)):
                found, row, every = _phrases(block, language[block.first_row :], longest)
                firsts, counted = [np.arange(len(row))], [language[block.first_row :][row]]
                for size, first, codes in every:
                    index = codes >> np.uint64(64 - FILTER_BITS)
                    fits = (marked[index >> np.uint64(3)] >> (index & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    if size > 1:  # a phrase is never more frequent than its parts, so these must have passed too
                        fits &= passed[first] & passed[first + 1]
                    passed = np.zeros(len(row), bool)
                    passed[first[fits]] = True
                    firsts.append(first[fits])
                    counted.append(codes[fits])
                sizes, first = np.repeat(np.arange(longest + 1), list(map(len, firsts))), np.concatenate(firsts)
                tally.add(np.concatenate(counted), lambda k: [
                    names.take(pa.array(block.first_row + row[first[k]])), pa.array(sizes[k], pa.int32()), _spelled(block, found, first[k], sizes[k])])
                if len(tally.codes) > HELD:
                    yield from tally.batches()
                    tally = Tally()
        yield from tally.batches()

    return tidy(run)


def frequent_phrases(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times: (lang, size, phrase, n).

    Words are told apart without the case of A to Z; a phrase lies between two of
    ``. , ; : ! ?`` or line ends. A row of size 0 holds the number of all words of a
    language. A null language is ``und``; null and empty texts have no words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = min(max(4, (size // RANGE_BYTES).bit_length()), 20)
    slices = (
        texts.mapInArrow(_partial_summaries(range_bits, longest), "part int, mass long, codes binary, counts binary")
        .repartition("part").sortWithinPartitions("part", F.desc("mass"))
        .mapInArrow(_survivors(range_bits, least), "part int, bits binary").collect()
    )
    marked = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    each = len(marked) >> range_bits
    for part, bits in slices:
        marked[part * each : (part + 1) * each] = np.frombuffer(bits, np.uint8)
    counted = texts.mapInArrow(_exact_counts(spark.sparkContext.broadcast(marked), longest), "lang string, size int, phrase string, n long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= least))


def _part(first: int, size: int) -> Column:
    """Words of a phrase from number ``first`` (from 1) on."""
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST,
                 top: int = TOP, inside_percent: int = 50) -> DataFrame:
    """The set phrases of each language, best first: (lang, rank, phrase, a, l, r, n, score).

    A phrase of two words or more that occurs ``a`` times is cut in two; with ``l`` and
    ``r`` occurrences of its parts, the cut scores ``1000000 * a * a / (l * r)``, rounded
    down. The lowest cut counts, of equal ones the first. A phrase is left out if a longer
    frequent one holds it in ``inside_percent`` of its places. Equal scores are ordered by
    ``a`` and then by the phrase. ``n`` counts all words of the language. Rows without text
    have no phrases; a repeated row counts again; an empty table gives an empty result.
    """
    known = Scratch(docs.sparkSession, "phrases").table(frequent_phrases(docs, text_col=text_col, lang_col=lang_col, longest=longest, least=least))
    split = known.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = [(cut, side) for cut in range(1, longest) for side in "lr"]
    parts = F.array(*[F.struct(F.lit(f"{side}{cut}").alias("cut"), (_part(1, cut) if side == "l" else _part(cut + 1, longest)).alias("part")) for cut, side in cuts])
    salt = lambda of, share: F.when(F.instr(of, " ") == 0, share).otherwise(0)
    wanted = split.select("lang", "phrase", F.explode(parts).alias("x")).select("lang", "phrase", "x.*").where("part != ''") \
        .withColumn("salt", salt("part", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int")))
    shares = known.where(f"size between 1 and {longest - 1}").select(
        "lang", F.col("phrase").alias("part"), "n", F.explode(F.when(F.col("size") == 1, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))).alias("salt"))
    within = F.array(*[F.when(F.size("words") >= first + size - 1, _part(first, size)) for size in range(2, longest) for first in range(1, longest - size + 2)])
    longer = split.select("lang", F.explode(within.cast("array<string>")).alias("phrase"), F.lit("longer").alias("cut"), "n", "size").where("phrase is not null and size > size(split(phrase, ' '))")
    facts = wanted.join(shares, ["lang", "part", "salt"]).select("lang", "phrase", "cut", "n") \
        .unionByName(longer.select("lang", "phrase", "cut", "n")).unionByName(split.select("lang", "phrase", F.lit("a").alias("cut"), "n"))
    of = lambda name: F.max(F.when(F.col("cut") == name, F.col("n"))).alias(name)
    phrases = facts.groupBy("lang", "phrase").agg(of("a"), of("longer"), *[of(f"{side}{cut}") for cut, side in cuts]) \
        .where(f"longer is null or 100 * longer < {inside_percent} * a")
    score = lambda cut: F.expr(f"cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * 1000000BD div (cast(l{cut} as decimal(16,0)) * cast(r{cut} as decimal(16,0)))")
    scored = [F.when(F.col(f"r{cut}").isNotNull(), F.struct(score(cut).alias("score"), F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")))
              for cut in range(1, longest)]
    lowest = reduce(F.least, scored) if len(scored) > 1 else scored[0]
    phrases = phrases.withColumn("x", lowest).select("lang", "phrase", "a", "x.l", "x.r", "x.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each share of a language keeps its own best, so that no language is sorted in one task.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    phrases = phrases.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return phrases.join(known.where("size = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
