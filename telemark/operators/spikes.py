"""The spike hold: an ordered scan whose every step depends on the last output.

A reading's rate is accepted when it lies within ``max_step`` of the last
accepted rate; otherwise, and for missing rates, the last accepted rate is
repeated. That feedback rules out ``lag``, and one home's history must not
become one task, so the scan runs in three exact steps:

1. Each (home, day) chunk is summarised without knowing the state it starts
   with: the ordered "candidate" rates that can be the first one accepted for
   some incoming state, each with the state the chunk ends in after it. Rates
   whose acceptance range is already covered by earlier rates of the chunk can
   never be accepted first, so the list stays short.
2. Per home, the chunk summaries (one row per day) are chained in time order
   to find the state each chunk starts with.
3. Each chunk is scanned again from its true starting state, in parallel.

Step 3 reproduces the plain sequential scan exactly, with the same
floating-point comparisons in the same order.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemark.operators.sequence import BUCKET, day_bucket, null_safe_keys

# Largest accepted change of power between accepted readings, in kW.
MAX_STEP_KW = 10.0

_PARTS = ["_k0n", "_k0v", BUCKET]


def _next_near(rates: np.ndarray, start: int, end: int, state: float, max_step: float) -> int:
    """Index of the first rate from ``start`` on that lies within ``max_step`` of ``state``; ``end`` if none does."""
    width = 8
    while start < end:
        near = np.abs(rates[start : min(start + width, end)] - state) <= max_step
        if near.any():
            return start + int(near.argmax())
        start, width = start + len(near), 2 * width
    return end


def hold(values: np.ndarray, first: np.ndarray, init: np.ndarray, max_step: float) -> np.ndarray:
    """Held values of chunks that lie end to end; chunk k starts at row ``first[k]`` in state ``init[k]`` (NaN for none).

    A rate close to the one before it is accepted whenever that one was. So only jumps are
    looked at one by one, each with the search for the rate that ends its hold.
    """
    chunk = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(values))))
    known = np.flatnonzero(~np.isnan(values))
    rates, of = values[known], chunk[known]
    before, begins = _before(rates, of, init)
    with np.errstate(invalid="ignore"):
        accepted = np.isnan(before) | (np.abs(rates - before) <= max_step)
        ends = np.append(np.flatnonzero(begins)[1:], len(rates))[np.cumsum(begins) - 1]
        done = 0
        for jump in np.flatnonzero(~accepted).tolist():
            if jump >= done:
                end = int(ends[jump])
                back = _next_near(rates, jump, end, before[jump], max_step)
                accepted[jump:back] = False
                accepted[back:min(back + 1, end)] = True
                done = min(back + 1, end)
    last = np.full(len(values), -1)
    last[known[accepted]] = known[accepted]
    last = np.maximum.accumulate(last)
    return np.where(last >= first[chunk], values[last], init[chunk])


def _before(rates: np.ndarray, chunk: np.ndarray, init: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rate before each one, at a chunk's first its initial state; and which are first."""
    begins = np.ones(len(rates), dtype=bool)
    begins[1:] = chunk[1:] != chunk[:-1]
    before = np.roll(rates, 1)
    before[begins] = init[chunk[begins]]
    return before, begins


def scan(values: np.ndarray, state: float, max_step: float) -> tuple[np.ndarray, float]:
    """Run the hold over ``values`` from ``state`` (NaN for none); return outputs and end state."""
    if not len(values):
        return values, state
    out = hold(values, np.array([0]), np.array([state]), max_step)
    return out, float(out[-1])


def _covered(intervals: list[list[float]], lo: float, hi: float) -> bool:
    for a, b in intervals:
        if a <= lo and hi <= b:
            return True
    return False


def _add(intervals: list[list[float]], lo: float, hi: float) -> list[list[float]]:
    merged: list[list[float]] = []
    for a, b in sorted(intervals + [[lo, hi]]):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    return merged


def chunk_candidates(values: np.ndarray, max_step: float) -> tuple[list[float], list[float]]:
    """Candidate first-accepted rates of a chunk and the end state following each.

    A rate is dropped only when a margin-widened acceptance range is inside the
    union of margin-narrowed ranges of earlier rates, so rounding never drops
    a rate that could be accepted first.
    """
    vals = values.tolist()
    cover: list[list[float]] = []
    starts: list[int] = []
    for i, v in enumerate(vals):
        if v != v:
            continue
        if math.isinf(v):
            starts.append(i)
            continue
        margin = 1e-9 * (1.0 + abs(v))
        if not _covered(cover, v - max_step - margin, v + max_step + margin):
            starts.append(i)
        cover = _add(cover, v - max_step + margin, v + max_step - margin)
    # Follow every candidate's trajectory in one pass; equal states merge.
    start_at = {idx: j for j, idx in enumerate(starts)}
    active: dict[float, list[int]] = {}
    for i, v in enumerate(vals):
        if v == v and active:
            moved: dict[float, list[int]] = {}
            for s, ids in active.items():
                nxt = v if abs(v - s) <= max_step else s
                moved.setdefault(nxt, []).extend(ids)
            active = moved
        if i in start_at:
            active.setdefault(v, []).append(start_at[i])
    ends = [0.0] * len(starts)
    for s, ids in active.items():
        for j in ids:
            ends[j] = s
    return [vals[i] for i in starts], ends


def summaries(values: np.ndarray, first: np.ndarray, max_step: float) -> list[tuple[list[float], list[float]]]:
    """:func:`chunk_candidates` of chunks that lie end to end.

    In a chunk without jumps, whatever is accepted first, all later rates are too. There only a
    rate above or below all earlier ones can be the first, as the rates between leave no gap.
    """
    bounds = np.append(first, len(values))
    chunk = np.repeat(np.arange(len(first)), np.diff(bounds))
    known = ~np.isnan(values)
    rates, of = values[known], chunk[known]
    before, begins = _before(rates, of, np.full(len(first), np.nan))
    with np.errstate(invalid="ignore"):
        jumps = ~(np.isnan(before) | (np.abs(rates - before) <= max_step))
    runs = pd.Series(rates).groupby(of)
    highest, lowest = np.roll(runs.cummax().to_numpy(), 1), np.roll(runs.cummin().to_numpy(), 1)
    record = begins | (rates > highest) | (rates < lowest)
    jumpy = np.zeros(len(first), dtype=bool)
    jumpy[of[jumps]] = True
    starts, ends = np.searchsorted(of, np.arange(len(first))), np.searchsorted(of, np.arange(len(first)), side="right")
    out = []
    for k, (lo, hi) in enumerate(zip(starts.tolist(), ends.tolist())):
        if jumpy[k]:
            out.append(chunk_candidates(rates[lo:hi], max_step))
        else:
            firsts = rates[lo:hi][record[lo:hi]].tolist()
            out.append((firsts, [float(rates[hi - 1])] * len(firsts) if firsts else []))
    return out


def chain(cand_x: list[float], cand_t: list[float], state: float, max_step: float) -> float:
    """End state of a chunk given its starting state, from its candidate summary."""
    if not cand_x:
        return state
    if state != state:
        return cand_t[0]
    for x, t in zip(cand_x, cand_t):
        if abs(x - state) <= max_step:
            return t
    return state


def _keys(pdf: pd.DataFrame, names: list[str]) -> list[tuple]:
    return list(zip(*[pdf[n].tolist() for n in names]))


def _first_rows(pdf: pd.DataFrame) -> np.ndarray:
    """Where chunks begin in sorted rows."""
    begins = np.ones(len(pdf), dtype=bool)
    begins[1:] = False
    for name in _PARTS:
        column = pdf[name].to_numpy()
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def _rates(pdf: pd.DataFrame, name: str) -> np.ndarray:
    return pdf[name].to_numpy(dtype=float, na_value=np.nan)


def _summaries(max_step: float):
    """Per partition sorted by (key, bucket, ts, seq): one summary row per chunk."""

    def summarise(pdf, first):
        found = summaries(_rates(pdf, "raw_kw"), first, max_step)
        return pdf[_PARTS].iloc[first].assign(cand_x=[xs for xs, _ in found], cand_t=[ts for _, ts in found])

    def run(batches):
        # The last chunk of a batch may go on in the next one.
        rest = []
        for pdf in batches:
            if not len(pdf):
                continue
            pdf = pdf[[*_PARTS, "raw_kw"]]
            if rest and len(_first_rows(pd.concat([rest[-1].tail(1), pdf]))) == 1:
                rest.append(pdf)
                continue
            pdf = pd.concat([*rest, pdf], ignore_index=True)
            first = _first_rows(pdf)
            if len(first) > 1:
                yield summarise(pdf.iloc[: first[-1]], first[:-1])
            rest = [pdf.iloc[first[-1] :]]
        if rest:
            yield summarise(pd.concat(rest, ignore_index=True), np.array([0]))

    return run


def _starts(max_step: float):
    """Per partition sorted by (key, bucket): the state each chunk starts in."""

    def run(batches):
        key, state = None, float("nan")
        for pdf in batches:
            init = []
            for k, xs, ts in zip(_keys(pdf, ["_k0n", "_k0v"]), pdf["cand_x"], pdf["cand_t"]):
                if k != key:
                    key, state = k, float("nan")
                init.append(state)
                state = chain(list(xs), list(ts), state, max_step)
            yield pdf[["_k0n", "_k0v", BUCKET]].assign(init=init)

    return run


def _final(max_step: float, columns: list[str]):
    """Per partition sorted by (key, bucket, ts, seq): the held power of every row."""

    def run(batches):
        key, state = None, float("nan")
        for pdf in batches:
            if not len(pdf):
                continue
            first = _first_rows(pdf)
            init = _rates(pdf, "init")[first]
            if key == tuple(pdf[name].iat[0] for name in _PARTS):
                init[0] = state
            held = hold(_rates(pdf, "raw_kw"), first, init, max_step)
            key, state = tuple(pdf[name].iat[-1] for name in _PARTS), held[-1]
            yield pdf.assign(p_kw=held)[columns]

    return run


def chunk_keys(power: DataFrame) -> DataFrame:
    """Add the columns that name each row's (home, day) chunk, if they are not there yet."""
    if set(_PARTS) <= set(power.columns):
        return power
    return null_safe_keys(power, ["home_id"])[0].withColumn(BUCKET, day_bucket(F.col("ts")))


def summarise_chunks(keyed: DataFrame, max_step: float = MAX_STEP_KW) -> DataFrame:
    """One row per chunk: the rates that can be accepted first, and the state that the chunk ends in after each."""
    schema = "_k0n boolean, _k0v string, _bucket long, cand_x array<double>, cand_t array<double>"
    return keyed.repartition(*_PARTS).sortWithinPartitions(*_PARTS, "ts", "seq").mapInPandas(_summaries(max_step), schema)


def chunk_starts(summarised: DataFrame, max_step: float = MAX_STEP_KW) -> DataFrame:
    """The state ``init`` that each chunk starts in, from the summaries of all chunks of its home."""
    rows = summarised.repartition("_k0n", "_k0v").sortWithinPartitions("_k0n", "_k0v", BUCKET)
    return rows.mapInPandas(_starts(max_step), "_k0n boolean, _k0v string, _bucket long, init double")


def hold_chunks(keyed: DataFrame, starts: DataFrame, max_step: float = MAX_STEP_KW) -> DataFrame:
    """Add ``p_kw`` to the rows of whole chunks, each scanned from the state it starts in."""
    fields = [*keyed.schema.fields, T.StructField("p_kw", T.DoubleType())]
    joined = keyed.repartition(*_PARTS).join(starts, on=_PARTS, how="left").sortWithinPartitions(*_PARTS, "ts", "seq")
    return joined.mapInPandas(_final(max_step, [f.name for f in fields]), T.StructType(fields))


def hold_spikes(power: DataFrame, max_step: float = MAX_STEP_KW) -> DataFrame:
    """Add ``p_kw``: ``raw_kw`` with spikes held, per ``home_id`` in (ts, seq) order.

    Leading nulls stay null, the first rate is always accepted, the bound is
    inclusive, and no row is dropped. Each step streams hash-partitioned rows
    sorted by key and time through one Python call per partition.
    """
    # The summary pass takes the same columns as the final pass, so both read
    # one shuffle of the rows (the exchange is reused) instead of two.
    keyed = chunk_keys(power)
    held = hold_chunks(keyed, chunk_starts(summarise_chunks(keyed, max_step), max_step), max_step)
    return held.drop(*[c for c in _PARTS if c not in power.columns])
